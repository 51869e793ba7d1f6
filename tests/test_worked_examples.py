"""Tests for reports and feed checks against hand-calculated results for a four-order dataset."""

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from larder.models.star import Star
from larder.quality.load_audits import overlapping_versions, skipped_purchases
from larder.queries import QUERIES
from larder.reports.promotions import prior_prices
from larder.sources.feeds import ITEM_LOGS, PROMOS, PURCHASE_LOGS
from tests.support.compare import sorted_tuples
from tests.support.messy_shop import write_table
from tests.support.rows import (
    parse_datetime,
    make_feeds,
    make_df,
    make_item_log,
    make_promo,
    make_purchase,
)

JAN, FEB, MAR = (f"2024-0{month}-01" for month in (1, 2, 3))
FEBRUARY_MICROS = 29 * 86_400 * 10**6

# Item A's price doubles in February. B has a price in February only, and C never has one.
LOGS = [
    make_item_log("a1", "A", JAN, 10, item_category="Nuts", brand_name="Acme"),
    make_item_log("a2", "A", "2024-02-11", 20, item_category="Nuts", brand_name="Acme"),
    make_item_log("b1", "B", JAN, None),
    make_item_log("b2", "B", FEB, 5, item_category="Crisps", brand_name="Bolt"),
    make_item_log("b3", "B", MAR, None),
    make_item_log("c1", "C", JAN, None),
    make_item_log("c2", "C", "2024-01-10", None),
]
PROMOTIONS = [
    make_promo("A", "2024-02-12", "2024-02-13", 50),
    make_promo("A", "2024-02-13", "2024-02-14", 10),
    make_promo("B", "2024-01-08", "2024-01-08", 20, "bundle"),
]
# o1 is resent unchanged, o2 is duplicated within one delivery, o3 is corrected three days late,
# and o4 has an event time later than its arrival time (clock skew).
PURCHASES = [
    make_purchase("o1", "2024-01-15 10:00", "AAB", "ann", "20.00"),
    make_purchase(
        "o1", "2024-01-15 10:00", "AAB", "ann", "20.00", arrived="2024-03-20"
    ),
    make_purchase("o2", "2024-02-12 10:30", "AB", "ann", "15.00"),
    make_purchase("o2", "2024-02-12 10:30", "AB", "ann", "15.00"),
    make_purchase("o3", "2024-02-14 17:00", "AAAA", "bob", "99.00"),
    make_purchase(
        "o3", "2024-02-14 18:00", "A", "bob", "20.00", arrived="2024-02-17 18:00"
    ),
    make_purchase("o4", "2024-03-05 09:00", "BC", "bob", "7.00", arrived="2024-03-04"),
]

# Maps each query name to a SQL statement over its `result`, followed by the expected rows.
EXAMPLES = {
    "daily_sales": (
        "SELECT * FROM {result} WHERE orders > 0 OR calendar_date = '2024-02-19'",
        ("2024-01-15", 1, 1, 1, 20, 1, 2, 20),
        ("2024-02-12", 1, 1, 0, 15, 1, 2, 15),
        ("2024-02-14", 1, 1, 1, 20, 1, 2, 35),
        ("2024-02-19", 0, 0, 0, 0, 0, 0, 20),
        ("2024-03-05", 1, 1, 0, 7, 1, 2, 7),
    ),
    "delivery_distance_fees": (
        "SELECT * FROM {result}",
        (JAN, 1, 1, 20, 1, 2, 3 / 20),
        (FEB, 1, 2, 35, 2, 4, 6 / 35),
        (MAR, 1, 1, 7, 1, 2, 3 / 7),
    ),
    "weekday_hour_demand": (
        "SELECT * FROM {result} WHERE orders > 0",
        (1, 10, 2, 2 / 8, 17.5),
        (2, 9, 1, 1 / 8, 7),
        (3, 18, 1, 1 / 7, 20),
    ),
    "category_sales_rollup": (
        "SELECT * FROM {result} WHERE level IN ('month', 'total') OR brand_name IS NOT NULL",
        ("brand", JAN, "Nuts", "Acme", 1, 2, 20, 0),
        ("brand", FEB, "Crisps", "Bolt", 1, 1, 5, 0),
        ("brand", FEB, "Nuts", "Acme", 2, 2, 40, 12),
        ("month", JAN, None, None, 1, 3, 20, 0),
        ("month", FEB, None, None, 2, 3, 45, 12),
        ("month", MAR, None, None, 1, 2, 0, 0),
        ("total", None, None, None, 4, 8, 65, 12),
    ),
    "top_items_per_month": (
        "SELECT * FROM {result}",
        (JAN, 1, "A", "A", 2, 1),
        (JAN, 2, "B", None, 1, 1),
        (FEB, 1, "A", "A", 2, 2),
        (FEB, 2, "B", None, 1, 1),
        (MAR, 1, "B", None, 1, 1),
        (MAR, 2, "C", None, 1, 1),
    ),
    "vat_by_month": (
        "SELECT * FROM {result}",
        (JAN, "EUR", 25, 1, 20, 16, 0),
        (FEB, "EUR", 25, 3, 10 + 5 + 18, 26.4, 0),
    ),
    "basket_value_reconciliation": (
        "SELECT * FROM {result}",
        ("o1", 20, 2, None, None, "incomplete"),
        ("o2", 15, 2, 15, 0, "match"),
        ("o3", 20, 1, 18, 2, "mismatch"),
        ("o4", 7, 2, None, None, "incomplete"),
    ),
    "price_elasticity": (
        "SELECT * FROM {result}",
        ("Crisps", 1, 1, None),
        ("Nuts", 3, 1, round(-math.log(2) / 2 / math.log(18 / 10), 6)),
    ),
    "catalog_month_snapshots": (
        "SELECT * FROM {result} WHERE snapshot_date <= '2024-03-01'",
        (JAN, "A", "a1", "A", "Nuts", 10),
        (FEB, "A", "a1", "A", "Nuts", 10),
        (FEB, "B", "b2", "B", "Crisps", 5),
        (MAR, "A", "a2", "A", "Nuts", 20),
    ),
    "item_time_weighted_price": (
        "SELECT * FROM {result} WHERE price_month = '2024-02-01'",
        ("A", FEB, 2, FEBRUARY_MICROS, (10 * 10 + 19 * 20) / 29, 10, 20),
        ("B", FEB, 1, FEBRUARY_MICROS, 5, 5, 5),
    ),
    "item_attribute_changes": (
        "SELECT * FROM {result}",
        ("A", "a2", "2024-02-11", "product_base_price", "10.0000", "20.0000"),
    ),
    "item_sale_gaps": (
        "SELECT * FROM {result}",
        ("B", JAN, FEB, 1, 1),
        ("B", MAR, None, 1, 1),
        ("C", JAN, None, 1, 1),
    ),
    "migration_differences": (
        "SELECT * FROM {result}",
        (JAN, 2, 2, 2, 3, 0, 0, 20, 20, 1),
        (FEB, 5, 3, 5, 3, 3, 2, 70, 45, 70 / 45),
        (MAR, 2, 2, 2, 2, 0, 0, 0, 0, None),
    ),
    "promotion_performance": (
        "SELECT * FROM {result}",
        ("A", "2024-02-12", "2024-02-13", 50, 2, 1, 2, 7),
        ("A", "2024-02-13", "2024-02-14", 10, 2, 1, 1, 14),
        ("B", "2024-01-08", "2024-01-08", 20, 1, 0, 0, None),
    ),
    "promotion_periods": (
        "SELECT * FROM {result}",
        ("A", "2024-02-12", "2024-02-14", 3, 2, 50),
        ("B", "2024-01-08", "2024-01-08", 1, 1, 20),
    ),
    "promotion_prior_price": (
        "SELECT prior_price, start_price, price_raised, promo_price, real_saving FROM {result}",
        (None, None, None, None, None),
        (10, 20, True, 10, 0),
        (10, 20, True, 18, -8),
    ),
    "customer_promotion_use": (
        "SELECT * FROM {result}",
        ("ann", 2, 1, 5, 1, 10, False),
        ("bob", 2, 1, 3, 1, 2, True),
    ),
    "cohort_retention": (
        "SELECT * FROM {result}",
        (JAN, 0, 1, 1, 1, 20),
        (JAN, 1, 1, 1, 1, 15),
        (FEB, 0, 1, 1, 1, 20),
        (FEB, 1, 1, 1, 1, 7),
    ),
    "customer_order_sequence": (
        "SELECT * FROM {result}",
        ("o1", "ann", 1, None, 20),
        ("o2", "ann", 2, 28, 35),
        ("o3", "bob", 1, None, 20),
        ("o4", "bob", 2, 20, 27),
    ),
    "rolling_active_customers": (
        "SELECT * FROM {result} WHERE calendar_date RLIKE '2024-(01-21|01-22|02-14|03-11)'",
        ("2024-01-21", 1, 1, 0),
        ("2024-01-22", 0, 1, 0),
        ("2024-02-14", 2, 2, 0),
        ("2024-03-11", 1, 1, 1),
    ),
    "check_order_grain": (
        "SELECT purchase_key, row_count, deliveries, states, kind FROM {result}",
        ("o1", 2, 2, 1, "resent"),
        ("o2", 2, 1, 1, "copied"),
        ("o3", 2, 2, 2, "corrected"),
    ),
    "check_order_dates": (
        "SELECT * FROM {result}",
        ("o4", "after_arrival", "2024-03-05 09:00:00"),
    ),
    "check_promotion_overlaps": (
        "SELECT item_key, discount_in_percentage, rivals FROM {result}",
        ("A", 10, 1),
        ("A", 50, 1),
    ),
    "check_accepted_values": ("SELECT * FROM {result}", ("promo_type", "bundle", 1, 1)),
    "check_identifier_format": (
        "SELECT * FROM {result} WHERE identifier IN ('A', 'ann', 'a1', 'o4')",
        ("basket_lines.item_key", "A", 4),
        ("item_logs.item_key", "A", 2),
        ("item_logs.log_item_id", "a1", 1),
        ("promos.item_key", "A", 2),
        ("purchase_logs.customer_key", "ann", 4),
        ("purchase_logs.purchase_key", "o4", 1),
    ),
    "feed_arrival_delays": (
        "SELECT * FROM {result}",
        ("item_logs", False, 0, 7, 1),
        ("purchase_logs", False, 0, 3, 3 / 4),
        ("purchase_logs", False, 168, 1, 1),
        ("purchase_logs", True, None, 1, None),
    ),
}


def as_written(value):
    """Normalize a result value for comparison with the expected rows in `EXAMPLES`."""
    if isinstance(value, date):
        return str(value).removesuffix(" 00:00:00")
    return pytest.approx(float(value)) if isinstance(value, Decimal | float) else value


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    folder = tmp_path_factory.mktemp("worked")
    for feed, rows in (
        (ITEM_LOGS, LOGS),
        (PROMOS, PROMOTIONS),
        (PURCHASE_LOGS, PURCHASES),
    ):
        write_table(folder / f"{feed.name}.parquet", feed.columns, rows)

    def run_query(name: str) -> list[tuple]:
        return sorted_tuples(
            spark.sql(EXAMPLES[name][0], result=QUERIES[name](spark, str(folder)))
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(run_query, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    _, *expected = EXAMPLES[name]
    assert [tuple(map(as_written, row)) for row in results[name].result()] == expected


def test_rows_at_or_below_high_water_mark_are_reported_as_skipped(spark):
    order_times = {
        "early": JAN,
        "tied": FEB,
        "untimed": None,
        "next": MAR,
        "first": FEB,
    }
    second_batch = [
        make_purchase(order_id, time, arrived=MAR)
        for order_id, time in order_times.items()
    ]
    staged_df = Star(
        make_feeds(spark, purchases=[make_purchase("first", FEB), *second_batch])
    ).staged_orders
    skipped_df = skipped_purchases(staged_df, [parse_datetime(MAR)])
    assert sorted_tuples(skipped_df, "purchase_key", "reason", "order_missing") == [
        ("early", "late", True),
        ("first", "same_instant", False),
        ("tied", "same_instant", True),
        ("untimed", "no_time", True),
    ]


def test_versions_overlap_only_if_one_starts_before_another_ends(spark):
    columns = {"item_key": "string"}
    columns |= dict.fromkeys(("record_valid_from", "record_valid_to"), "timestamp_ntz")
    intervals = [
        ("A", JAN, None),
        ("A", FEB, MAR),
        ("A", MAR, None),
        ("B", JAN, FEB),
        ("B", FEB, None),
    ]
    history_df = make_df(
        spark,
        columns,
        [
            (item, parse_datetime(start), parse_datetime(end))
            for item, start, end in intervals
        ],
    )
    assert sorted_tuples(overlapping_versions(history_df)) == [
        ("A", 3, 2, 2, parse_datetime(FEB))
    ]


def test_prior_price_lookback_is_exactly_thirty_days(spark):
    price_end_times = {"just in": "2024-01-31 00:00:01", "just out": "2024-01-31"}
    logs = [
        make_item_log(f"{item} {price}", item, time, price)
        for item, end in price_end_times.items()
        for time, price in ((JAN, 2), (end, 3), (MAR, 1))
    ]
    star = Star(
        make_feeds(
            spark,
            logs=logs,
            promos=[make_promo(item, MAR, MAR) for item in price_end_times],
        )
    )
    actual_df = prior_prices(star.promotion_dim, star.item_history)
    expected = [("just in", 2, 1), ("just out", 3, 1)]
    assert (
        sorted_tuples(actual_df, "item_key", "prior_price", "start_price") == expected
    )
