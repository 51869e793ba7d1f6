"""End-to-end tests for the CLI."""

import pytest

from larder import tables
from larder.cli import main
from larder.queries import QUERIES
from larder.sources.feeds import ITEM_LOGS, PROMO_LOG_COLUMNS, PROMOS, PURCHASE_LOGS
from larder.storage.table import Table
from tests.support.compare import assert_same_rows, run_reference_sql, sorted_tuples
from tests.support.messy_shop import DirtyFeedGenerator, write_table
from tests.support.rows import parse_datetime, make_item_log, make_promo, make_purchase

# Synthetic CSV exports with one item and one order.
EXPORTS = {
    "item_logs.csv": """LOG_ITEM_ID,ITEM_KEY,TIME_LOG_CREATED_UTC,PAYLOAD
1,nuts,2025-01-01T00:00:00Z,"{""price_attributes"":[{""product_base_price"":2.5}]}"
""",
    "shop_promos.csv": """PROMO_START_DATE,PROMO_END_DATE,SKU,PROMO_TYPE,DISCOUNT_IN_PERCENTAGE
2025-01-06,2025-01-12,nuts,discount,10
""",
    "purchase_logs.csv": """TIME_ORDER_RECEIVED_UTC,PURCHASE_KEY,CUSTOMER_KEY,\
DELIVERY_DISTANCE_LINE_METERS,SERVICE_FEE,COURIER_BASE_FEE,TOTAL_BASKET_VALUE,\
ITEM_BASKET_DESCRIPTION
2025-01-07T12:00:00Z,o,ann,900,0.50,3,4.50,"[{""item_count"":2,""item_key"":""nuts""}]"
""",
}


@pytest.fixture
def larder(spark, warehouse):
    """Provide a function that runs a CLI command on the test warehouse and returns its exit code."""
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root], spark)


def test_build_from_csv_files_then_test_compact_and_query(spark, larder, tmp_path):
    for name, text in EXPORTS.items():
        (tmp_path / name).write_text(text)
    options = "--csv --rename sku item_key --calendar 2025-01-01 2025-12-31"
    assert larder("build", "--feeds", tmp_path, *options.split()) == 0
    assert larder("test") == 0
    assert larder("compact") == 0
    assert larder("expired", "--keep", 1) == 0
    statement = """SELECT day_of_week, item_count * product_price, discount, line_no
                   FROM order_item_fact
                   JOIN calendar_dim ON order_date = calendar_date
                   JOIN raw_purchase_logs ON order_id = purchase_key"""
    assert larder("sql", statement, "--out", tmp_path / "result") == 0
    assert sorted_tuples(spark.read.parquet(str(tmp_path / "result"))) == [
        (2, 5, 10, 2)
    ]


def test_strict_rebuild_rejects_bad_data_and_csv_load_is_idempotent(
    larder, warehouse, tmp_path
):
    for name, text in EXPORTS.items():
        (tmp_path / name).write_text(text)
    csv_args = ["--feeds", tmp_path, "--csv", "--rename", "sku", "item_key"]
    assert larder("build", *csv_args, "--strict") == 0

    next_day_csv = EXPORTS["purchase_logs.csv"].replace(
        "07T12:00:00Z,o,ann,", "08T12:00:00Z,p,bob,-"
    )
    (tmp_path / "purchase_logs_2.csv").write_text(f"{next_day_csv}cut off")
    assert larder("build", *csv_args, "--strict") == 1
    assert sorted_tuples(warehouse.read(tables.CUSTOMER_DIM), "customer_id") == [
        ("ann",)
    ]

    (tmp_path / "purchase_logs_3.csv").write_text(next_day_csv.replace(",p,", ",q,"))
    for run_id in (1, 1):
        assert larder("load", *csv_args, "--run", run_id) == 0
    assert sorted_tuples(warehouse.read(tables.ORDER_ITEM_FACT), "order_id") == [
        ("o",),
        ("p",),
        ("q",),
    ]
    assert warehouse.read(tables.raw_table(PURCHASE_LOGS, {})).count() == 3
    assert sorted_tuples(
        warehouse.read(tables.rejected_lines_table(PURCHASE_LOGS)), "line"
    ) == [("cut off",)]


def test_load_then_restate_matches_reference_and_fails_quality_checks(
    larder, warehouse, messy_dir
):
    assert (
        larder("load", "--feeds", messy_dir, "--run", 1, "--before", "2024-01-01") == 0
    )
    assert larder("restate", "--feeds", messy_dir) == 0
    assert_same_rows(
        warehouse.read(tables.ORDER_ITEM_FACT),
        run_reference_sql(messy_dir, "order_item_fact"),
    )
    assert larder("test") == 1


def test_merge_then_stream_matches_reference(larder, warehouse, messy_dir):
    assert (
        larder("merge", "--feeds", messy_dir, "--run", 1, "--before", "2024-01-01") == 0
    )
    for stream in ("orders", "items"):
        assert (
            larder("stream", stream, "--feeds", messy_dir, "--since", "2024-01-01") == 0
        )
    for table in tables.CORE_TABLES:
        assert_same_rows(
            warehouse.read(table), run_reference_sql(messy_dir, table.name)
        )


def test_withdrawn_and_restored_promotions_reprice_existing_order_lines(
    larder, warehouse, tmp_path
):
    week = "2024-01-08", "2024-01-14"
    item_logs = [make_item_log(item, item, "2024-01-01") for item in "AB"]
    promo_logs = [
        (1, *make_promo("A", *week, 10), None, parse_datetime("2024-01-01")),
        (1, *[None] * 5, True, parse_datetime("2024-02-01")),
        (2, *make_promo("B", *week, 20), True, parse_datetime("2024-01-01")),
        (2, *make_promo("B", *week, 25), False, parse_datetime("2024-02-01")),
    ]
    purchases = [make_purchase("o", "2024-01-14 23:00", "AB")]
    write_table(tmp_path / "item_logs.parquet", ITEM_LOGS.columns, item_logs)
    write_table(tmp_path / "promo_logs.parquet", PROMO_LOG_COLUMNS, promo_logs * 2)
    write_table(tmp_path / "purchase_logs.parquet", PURCHASE_LOGS.columns, purchases)

    def merge_and_get_discounts(*batch_args) -> list[tuple]:
        assert larder("merge", "--feeds", tmp_path, "--promo-logs", *batch_args) == 0
        return sorted_tuples(
            warehouse.read(tables.ORDER_ITEM_FACT), "item_id", "discount"
        )

    assert merge_and_get_discounts("--run", 1, "--before", "2024-02-01") == [
        ("A", 10),
        ("B", 0),
    ]
    assert merge_and_get_discounts("--run", 2, "--since", "2024-02-01") == [
        ("A", 0),
        ("B", 25),
    ]


def test_missing_table_or_feed_type_mismatch_fails_with_message(
    larder, tmp_path, caplog
):
    assert larder("test") == 2
    assert "has not been built" in caplog.text

    DirtyFeedGenerator(orders=4).write(tmp_path)
    write_table(tmp_path / "promos.parquet", PROMOS.columns | {"item_key": "int"}, [])
    assert larder("load", "--feeds", tmp_path, "--run", 1) == 2
    assert "item_key is int, not string" in caplog.text


def test_queries_are_listed_and_run_by_name(spark, messy_dir, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert main(["query", "check_promotions", "--data", messy_dir], spark) == 0
    assert "end_before_start" in capsys.readouterr().out
