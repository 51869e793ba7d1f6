"""Tests for the star schema's business rules, using minimal input data."""

from datetime import date
from decimal import Decimal

from larder.models.calendar import Calendar
from larder.models.item_logs import parse_logs, get_rejected_logs
from larder.models.legacy_lines import LEGACY_BASKET_ENTRIES
from larder.models.order_items import join_entry_versions
from larder.models.star import Star
from tests.support.compare import sorted_tuples
from tests.support.rows import (
    parse_datetime,
    make_feeds,
    make_item_log,
    make_promo,
    make_purchase,
)

JAN, FEB, MAR, APR = (f"2024-0{month}-01" for month in (1, 2, 3, 4))
VALIDITY = ("log_item_id", "record_valid_from", "record_valid_to")


def make_star(spark, **feed_rows) -> Star:
    return Star(make_feeds(spark, **feed_rows))


def test_log_without_price_leaves_gap_in_history(spark):
    star = make_star(
        spark,
        logs=[
            make_item_log("1", "A", JAN),
            make_item_log("2", "A", FEB, None),
            make_item_log("3", "A", MAR),
        ],
    )
    assert sorted_tuples(star.item_history, *VALIDITY) == [
        ("1", parse_datetime(JAN), parse_datetime(FEB)),
        ("3", parse_datetime(MAR), None),
    ]


def test_current_items_excludes_item_whose_latest_price_is_null(spark):
    star = make_star(
        spark,
        logs=[
            make_item_log("1", "A", JAN),
            make_item_log("2", "A", FEB, None),
            make_item_log("3", "B", JAN),
        ],
    )
    assert sorted_tuples(star.current_items, "item_key") == [("B",)]


def test_log_deduplication_breaks_timestamp_ties_by_highest_id(spark):
    logs = [
        make_item_log("2", "A", JAN),
        make_item_log("1", "A", JAN),
        make_item_log("2", "A", JAN),
    ]
    assert sorted_tuples(make_star(spark, logs=logs).item_history, *VALIDITY) == [
        ("2", parse_datetime(JAN), None)
    ]


def test_net_price_is_forward_filled_across_gap_for_one_version_only(spark):
    logs = [
        make_item_log("1", "A", JAN, price=5),
        make_item_log("2", "A", FEB, price=None),
        make_item_log("3", "A", MAR, vat=None),
        make_item_log("4", "A", APR, vat=-100),
    ]
    history_df = make_star(spark, logs=logs).item_history
    net_prices = dict(
        sorted_tuples(history_df, "log_item_id", "product_base_price_ex_vat")
    )
    assert net_prices == {"1": 4.0, "3": 4.0, "4": None}


def test_parse_logs_takes_absolute_price_and_trims_currency(spark):
    parsed_df = parse_logs(
        make_feeds(spark, logs=[make_item_log("1", "A", JAN, price="-2.5")]).item_logs
    )
    assert sorted_tuples(parsed_df, "product_base_price", "currency") == [
        (Decimal("2.5"), "EUR")
    ]


def test_english_name_is_preferred_only_within_first_two_entries(spark):
    languages_by_case = dict(
        first="en fi", second="fi en", third="fi de en", upper="fi EN", none=""
    )
    logs = [
        make_item_log(
            case,
            "A",
            JAN,
            name=[{"lang": lang, "value": lang} for lang in languages.split()],
        )
        for case, languages in languages_by_case.items()
    ]
    parsed_df = parse_logs(make_feeds(spark, logs=logs).item_logs)
    names = dict(sorted_tuples(parsed_df, "log_item_id", "product_name"))
    assert names == {
        "first": "en",
        "second": "en",
        "third": "fi",
        "upper": "fi",
        "none": None,
    }


def test_logs_without_item_key_or_timestamp_are_rejected(spark):
    logs = [
        make_item_log("1", None, JAN),
        make_item_log("2", "A", None, arrived=JAN),
        make_item_log("3", "A", JAN),
    ]
    rejected_df = get_rejected_logs(make_feeds(spark, logs=logs).item_logs)
    assert sorted_tuples(rejected_df, "log_item_id", "reason") == [
        ("1", "no_item_key"),
        ("2", "no_time"),
    ]


def test_order_deduplication_prefers_latest_order_time_then_latest_arrival(spark):
    purchases = [
        make_purchase("o", FEB, customer="first", arrived=FEB),
        make_purchase("o", FEB, customer="corrected", arrived=MAR),
        make_purchase("o", JAN, customer="earlier time", arrived=APR),
        make_purchase("o", None, customer="no time", arrived="2025-01-01"),
    ]
    customers_df = make_star(spark, purchases=purchases * 2).customer_dim
    assert sorted_tuples(customers_df) == [
        ("corrected", date(2024, 2, 1), 1, False, Decimal("10.00"))
    ]


def test_order_at_version_boundary_gets_new_price_but_matches_both_versions(spark):
    logs = [
        make_item_log("1", "A", JAN, price=1),
        make_item_log("2", "A", FEB, price=2),
    ]
    star = make_star(spark, logs=logs, purchases=[make_purchase("o", FEB, "A")])
    assert sorted_tuples(star.order_item_fact, "product_price") == [(2,)]
    matched_df = join_entry_versions(
        star.basket_lines, star.item_history, star.item_slices
    )
    assert sorted_tuples(matched_df, "product_base_price") == [(1,), (2,)]


def test_line_without_item_version_is_retained_without_promotion(spark):
    star = make_star(
        spark,
        promos=[make_promo("A", JAN, MAR)],
        purchases=[make_purchase("o", FEB, "AA")],
    )
    columns = (
        "item_id",
        "item_count",
        "product_price",
        "had_promotion",
        "promo_id",
        "discount",
    )
    assert sorted_tuples(star.order_item_fact, *columns) == [
        ("A", 2, None, False, None, 0)
    ]


def test_highest_discount_active_on_order_date_is_applied(spark):
    promos = [
        make_promo("A", "2024-02-01", "2024-02-20", 5),
        make_promo("A", "2024-02-05", "2024-02-06", 30),
        make_promo("A", "2024-02-10", "2024-02-25", None),
    ]
    expected = {
        "2024-01-31 23:59:59": (False, 0),
        "2024-02-01 00:00:00": (True, 5),
        "2024-02-06 23:59:59": (True, 30),
        "2024-02-07 00:00:00": (True, 5),
        "2024-02-15 12:00:00": (True, 5),
        "2024-02-21 00:00:00": (True, None),
        "2024-02-26 00:00:00": (False, 0),
    }
    purchases = [make_purchase(time, time, "A") for time in expected]
    star = make_star(
        spark, logs=[make_item_log("1", "A", JAN)], promos=promos, purchases=purchases
    )
    actual = sorted_tuples(
        star.order_item_fact, "order_id", "had_promotion", "discount", "product_price"
    )
    assert actual == [(time, *outcome, 2) for time, outcome in expected.items()]


def test_promotion_can_span_min_to_max_date(spark):
    promos = [make_promo("A", "0001-01-01", "9999-12-31")]
    purchases = [make_purchase("o", FEB, "A")]
    star = make_star(
        spark, logs=[make_item_log("1", "A", JAN)], promos=promos, purchases=purchases
    )
    assert sorted_tuples(star.order_item_fact, "discount") == [(10,)]


def test_legacy_rules_cross_join_entries_and_products_within_order(spark):
    logs = [make_item_log("1", "A", JAN), make_item_log("2", "B", JAN)]
    star = make_star(spark, logs=logs, purchases=[make_purchase("o", FEB, "AB")])
    columns = ("item_id", "product_name")
    all_pairs = [("A", "A"), ("A", "B"), ("B", "A"), ("B", "B")]
    assert sorted_tuples(star.legacy_lines("order"), *columns) == all_pairs
    assert sorted_tuples(star.legacy_lines("item"), *columns) == [
        ("A", "A"),
        ("B", "B"),
    ]


def test_only_legacy_rules_truncate_baskets(spark):
    star = make_star(spark, purchases=[make_purchase("o", FEB, "ABCDEFGHIJKL")])
    assert star.order_item_fact.count() == 12
    assert star.legacy_lines("item").count() == 12
    truncated_df = star.legacy_lines("order", LEGACY_BASKET_ENTRIES)
    assert sorted_tuples(truncated_df, "had_promotion", "discount") == [(False, 0)] * 9


def test_empty_and_null_item_keys_are_grouped_into_one_line(spark):
    star = make_star(
        spark,
        logs=[make_item_log("1", "", JAN)],
        purchases=[make_purchase("o", FEB, ["", None])],
    )
    assert sorted_tuples(star.order_item_fact, "item_id", "item_count", "currency") == [
        (None, 2, None)
    ]


def test_promo_id_ignores_end_date_and_discount(spark):
    star = make_star(
        spark, promos=[make_promo("A", JAN, FEB, 5), make_promo("A", JAN, MAR, 10)]
    )
    first, second = sorted_tuples(star.promotion_dim, "promo_id")
    assert first == second


def test_calendar_bounds_are_inclusive_and_week_starts_on_sunday(spark):
    assert Calendar().dimension(spark).count() == 1826
    calendar_df = Calendar(date(2022, 12, 31), date(2023, 1, 1)).dimension(spark)
    assert sorted_tuples(calendar_df) == [
        (date(2022, 12, 31), 2022, 12, 31, 6),
        (date(2023, 1, 1), 2023, 1, 1, 0),
    ]
