"""Tests that data quality checks detect defects the build itself never produces."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, expr, from_json, lit

from larder import tables
from larder.models.star import StoredStar
from larder.plans.build import build_core_only
from larder.quality import feed_checks, integrity, rules
from larder.storage.table import LOAD_TIME, SchemaMismatch, schema_ddl
from larder.storage.warehouse import Warehouse
from tests.support.compare import sorted_tuples
from tests.support.rows import (
    make_feeds,
    make_df,
    make_item_log,
    make_promo,
    make_purchase,
)


@pytest.fixture
def sound(spark, warehouse) -> Warehouse:
    """Return a warehouse with no data quality violations."""
    feeds = make_feeds(
        spark,
        logs=[make_item_log("1", "A", "2024-01-01", weight_in_grams=100)],
        promos=[make_promo("A", "2024-02-01", "2024-02-07")],
        purchases=[make_purchase("o", "2024-02-02", "A")],
    )
    build_core_only(warehouse, feeds)
    return warehouse


def test_rules_flag_future_load_times_and_negative_or_missing_prices(sound):
    tomorrow = expr("current_timestamp() + INTERVAL 1 DAY")
    orders_df = sound.read(tables.ORDER_FACT).withColumn(LOAD_TIME, tomorrow)
    assert sorted_tuples(rules.violations(orders_df, rules.ORDER_RULES), "rule") == [
        ("loaded_in_future",)
    ]

    prices = explode(lit([Decimal(-1), None]))
    versions_df = sound.read(tables.ITEM_HISTORY).withColumn(
        "product_base_price", prices
    )
    assert sorted_tuples(
        rules.violations(versions_df, rules.ITEM_VERSION_RULES), "rule"
    ) == [
        ("ex_vat_not_below_price",),
        ("price_missing",),
        ("price_negative",),
    ]


def test_integrity_checks_detect_invalid_keys_orphans_and_type_mismatches(sound):
    ids = explode(lit(["x", "x", None]))
    orders_df = sound.read(tables.ORDER_FACT).withColumn("order_id", ids)
    sound.replace(tables.ORDER_FACT, orders_df, enforce_key=False)
    failed_df = integrity.primary_keys(StoredStar(sound)).filter("NOT passed")
    assert sorted_tuples(failed_df) == [("order_fact", "order_id", 3, 1, 1, 1, False)]
    orphans_df = integrity.referential_integrity(StoredStar(sound)).filter(
        "orphan_rows > 0"
    )
    assert sorted_tuples(orphans_df) == [("line_order", 1, 1, 1)]

    downcast_df = sound.read(tables.CALENDAR_DIM).withColumn("year", expr("int(year)"))
    sound.replace(tables.CALENDAR_DIM.with_columns({"year": "int"}), downcast_df)
    with pytest.raises(SchemaMismatch, match="year is int, not bigint"):
        integrity.column_profile(sound)


# Each case is (column, last valid value, first invalid value, violated rule).
ITEM_LIMITS = [
    ("product_base_price", 0.0001, 0, "price_zero"),
    ("product_base_price", 1000, 1000.0001, "price_high"),
    ("product_base_price_ex_vat", 4.999999, 5, "ex_vat_not_below_price"),
    ("weight_in_grams", 1, 0, "weight_low"),
    ("weight_in_grams", 10_000, 10_001, "weight_high"),
    ("vat_rate", 0, -0.01, "vat_negative"),
    ("vat_rate", 50, 50.01, "vat_high"),
    ("currency", "EUR", "eur", "currency"),
]
ORDER_BOUNDARY_CASES = [
    ("total_basket_value", 0, -0.01, "basket_value_negative"),
    ("service_fee", 0, -0.01, "service_fee_negative"),
    ("courier_base_fee", 0, -0.01, "courier_fee_negative"),
    ("delivery_distance_line_meters", 0, -1, "distance_negative"),
    ("delivery_distance_line_meters", 250_000, 250_001, "distance_high"),
]
LINE_BOUNDARY_CASES = [
    ("item_count", 0, -1, "count_negative"),
    ("item_count", 1000, 1001, "count_high"),
    ("product_price", 0, -0.0001, "price_negative"),
    ("product_price", 10_000, 10_000.0001, "price_high"),
    ("product_price_ex_vat", 5, 5.000001, "ex_vat_above_price"),
    ("weight_in_grams", 0, -1, "weight_negative"),
    ("weight_in_grams", 10_000, 10_001, "weight_high"),
    ("currency", "EUR", "USD", "currency"),
    ("discount", 0, -1, "discount_negative"),
    ("discount", 100, 101, "discount_high"),
]


@pytest.mark.parametrize(
    ("table", "checks", "limits"),
    [
        (tables.CURRENT_ITEMS, rules.CURRENT_ITEM_RULES, ITEM_LIMITS),
        (tables.ORDER_FACT, rules.ORDER_RULES, ORDER_BOUNDARY_CASES),
        (tables.ORDER_ITEM_FACT, rules.ORDER_ITEM_RULES, LINE_BOUNDARY_CASES),
    ],
)
def test_rules_accept_boundary_values_and_flag_out_of_range_values(
    spark, table, checks, limits
):
    def make_case(column: str, value, expected_rule: str | None) -> tuple:
        """Build a case with only `column` set, plus a gross price of 5 if it is a net price."""
        return (
            json.dumps({column.removesuffix("_ex_vat"): 5} | {column: value}),
            expected_rule,
        )

    cases = [
        make_case(column, valid_value, None) for column, valid_value, _, _ in limits
    ]
    cases += [
        make_case(column, invalid_value, rule)
        for column, _, invalid_value, rule in limits
    ]
    json_df = make_df(spark, {"text": "string", "expected": "string"}, cases)
    parsed_df = json_df.withColumn(
        "row", from_json("text", schema_ddl(table.stored_columns))
    )
    result_df = rules.violations(parsed_df.select("expected", "row.*"), checks)
    assert sorted_tuples(result_df, "expected", "rule") == sorted(
        (rule, rule) for *_, rule in limits
    )


def test_unparseable_documents_are_reported_with_reason(spark):
    # Synthetic bad JSON inputs. The last one exceeds a parser limit but is valid JSON.
    texts = [
        None,
        "",
        '{"a": 1',
        "{} {}",
        "null",
        '"{}"',
        "[]",
        "{}",
        f'{{"a": {"9" * 2000}}}',
    ]
    logs = [(str(n), "A", None, text, None) for n, text in enumerate(texts)]
    purchases = [
        (None, str(n), *[None] * 5, text, None) for n, text in enumerate(texts)
    ]
    result_df = feed_checks.unparseable_documents(
        make_feeds(spark, logs=logs * 2, purchases=purchases)
    )
    common_reasons = dict(enumerate(["missing", *["invalid"] * 3, *["wrong_kind"] * 2]))
    log_reasons = common_reasons | {6: "wrong_kind"}
    basket_reasons = common_reasons | {7: "wrong_kind", 8: "wrong_kind"}
    payload_column = "item_logs.payload"
    basket_column = "purchase_logs.item_basket_description"
    assert sorted_tuples(result_df) == [
        *[(payload_column, str(n), reason, 2) for n, reason in log_reasons.items()],
        *[(basket_column, str(n), reason, 1) for n, reason in basket_reasons.items()],
    ]
