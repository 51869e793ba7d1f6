"""Tests for full builds, incremental loads and merges, including crash recovery."""

from datetime import datetime, timedelta

import pytest

from larder import tables
from larder.models.star import Star
from larder.plans.build import build_report, build_warehouse, land_new_arrivals
from larder.plans.incremental import ScheduledRun
from larder.plans.merge import (
    read_lines_in_periods,
    merge_delivery,
    restate_order_items,
)
from larder.plans.merge_items import affected_time_ranges, merge_item_history
from larder.sources.feeds import ALL_FEEDS, Feeds
from larder.storage.table import LOAD_TIME, RUN_NO, SchemaMismatch
from larder.storage.warehouse import Batch
from tests.support.compare import assert_same_rows, run_reference_sql, sorted_tuples
from tests.support.crashes import Crash, CrashingWarehouse
from tests.support.rows import (
    parse_datetime,
    make_feeds,
    make_item_log,
    make_promo,
    make_purchase,
)

JAN, FEB, MAR, APR, MAY = (f"2024-0{month}-01" for month in (1, 2, 3, 4, 5))


def test_rerun_completes_interrupted_build(spark, warehouse, messy_dir):
    feeds = Feeds.in_folder(spark, messy_dir)
    with pytest.raises(Crash):
        build_warehouse(CrashingWarehouse(warehouse, tables.ORDER_FACT), feeds)
    assert not warehouse.exists(tables.ORDER_FACT)

    build_warehouse(warehouse, feeds)
    assert_same_rows(
        build_report(warehouse), run_reference_sql(messy_dir, "warehouse_build")
    )
    for table in tables.CORE_TABLES:
        assert_same_rows(
            warehouse.read(table), run_reference_sql(messy_dir, table.name)
        )
    assert (
        warehouse.read(tables.ORDER_ITEM_FACT, LOAD_TIME)
        .filter(f"{LOAD_TIME} IS NULL")
        .isEmpty()
    )
    assert set(sorted_tuples(warehouse.read(tables.KEY_VIOLATIONS), "table_name")) == {
        ("promotion_dim",)
    }
    assert not warehouse.read(tables.QUARANTINED_ITEM_LOGS).isEmpty()


def test_extracts_land_exactly_once_in_any_order(spark, warehouse, messy_dir):
    feeds = Feeds.in_folder(spark, messy_dir)
    land_new_arrivals(warehouse, feeds.arrived(since=datetime(2024, 7, 1)))
    for cutoff in (datetime(2000, 1, 1), datetime(2024, 1, 1), None, None):
        land_new_arrivals(warehouse, feeds.arrived(before=cutoff))
    for feed in ALL_FEEDS:
        landed_df = warehouse.read(tables.raw_table(feed, feed.arrival))
        assert_same_rows(landed_df.select(*feed.columns), feeds[feed])


@pytest.mark.parametrize(
    ("lookback", "expected"),
    [
        (timedelta(0), {"first": 1, "new": 2}),
        (timedelta(microseconds=1), {"first": 2, "same instant": 2, "new": 2}),
        (timedelta(days=40), {"first": 2, "late": 2, "same instant": 2, "new": 2}),
    ],
)
def test_orders_at_or_before_watermark_load_only_within_lookback(
    spark, warehouse, lookback, expected
):
    first_batch = [make_purchase("first", FEB)]
    later_arrivals = {"late": JAN, "same instant": FEB, "no time": None, "new": MAR}
    second_batch = first_batch + [
        make_purchase(order_id, time, arrived=MAR)
        for order_id, time in later_arrivals.items()
    ]
    for run_number, purchases in enumerate((first_batch, second_batch), start=1):
        run = ScheduledRun(
            warehouse, make_feeds(spark, purchases=purchases), run_number
        )
        run.load_order_fact(lookback)
    assert (
        dict(
            sorted_tuples(warehouse.read(tables.ORDER_FACT, RUN_NO), "order_id", RUN_NO)
        )
        == expected
    )


def test_table_with_only_null_timestamps_is_fully_reloaded(spark, warehouse):
    purchases = [
        make_purchase("no time", None, arrived=JAN),
        make_purchase("timed", FEB),
    ]
    for run_number in (1, 2):
        feeds = make_feeds(spark, purchases=purchases[:run_number])
        ScheduledRun(warehouse, feeds, run_number).load_staged_orders()
    staged_df = warehouse.read(tables.STAGED_ORDERS, RUN_NO)
    assert sorted_tuples(staged_df, "purchase_key", RUN_NO) == [
        ("no time", 2),
        ("timed", 2),
    ]


def test_interrupted_or_repeated_run_does_not_lose_or_duplicate_rows(
    spark, warehouse, messy_dir
):
    feeds = Feeds.in_folder(spark, messy_dir)
    ScheduledRun(warehouse, feeds.arrived(before=datetime(2024, 1, 1)), 1).load_all()
    midyear_feeds = feeds.arrived(before=datetime(2024, 7, 1))
    for failing_table in (tables.STAGED_ITEM_LOGS, tables.ITEM_HISTORY):
        crashing_warehouse = CrashingWarehouse(
            warehouse, failing_table, after_commit=True
        )
        with pytest.raises(Crash):
            ScheduledRun(crashing_warehouse, midyear_feeds, 2).load_all()
    for run_number, run_feeds in (
        (2, midyear_feeds),
        (3, feeds),
        (3, feeds),
        (2, midyear_feeds),
    ):
        ScheduledRun(warehouse, run_feeds, run_number).load_all()

    for table, query_name in (
        (tables.STAGED_ORDERS, "staged_orders_append"),
        (tables.ORDER_FACT, "order_fact_upsert"),
        (tables.ORDER_ITEM_FACT, "order_item_fact_upsert"),
        (tables.STAGED_ITEM_LOGS, "item_history_incremental"),
        (tables.ITEM_HISTORY, "item_history_incremental"),
    ):
        assert_same_rows(
            warehouse.read(table, RUN_NO), run_reference_sql(messy_dir, query_name)
        )


def test_schema_mismatch_fails_run_before_any_write(spark, warehouse):
    feeds = make_feeds(spark, purchases=[make_purchase("o", JAN)])
    with_tip_df = Star(feeds).order_fact.selectExpr("*", "0 AS tip")
    warehouse.replace(tables.ORDER_FACT.with_columns({"tip": "int"}), with_tip_df)
    with pytest.raises(SchemaMismatch, match="tip"):
        ScheduledRun(warehouse, feeds, 1).load_all()
    assert list(filter(warehouse.exists, tables.CORE_TABLES)) == [tables.ORDER_FACT]


def test_merge_closes_splits_and_supersedes_versions(spark, warehouse):
    deliveries = [
        [
            make_item_log("a", "A", JAN, price=5),
            make_item_log("b", "A", FEB, vat=None),
            make_item_log("x", "B", JAN),
        ],
        [
            make_item_log("e", "A", MAY, vat=None),
            make_item_log("y", "B", JAN, price=None),
        ],
        [make_item_log("c", "A", MAR, price=10), make_item_log("w", "B", JAN)],
    ]
    for batch_number, logs in enumerate(deliveries, start=1):
        merge_item_history(
            warehouse,
            make_feeds(spark, logs=logs).item_logs,
            Batch("merge", batch_number),
        )
    columns = ("log_item_id", "record_valid_to", "product_base_price_ex_vat", RUN_NO)
    assert sorted_tuples(warehouse.read(tables.ITEM_HISTORY, RUN_NO), *columns) == [
        ("a", parse_datetime(FEB), 4.0, 1),
        ("b", parse_datetime(MAR), 4.0, 3),
        ("c", parse_datetime(MAY), 8.0, 3),
        ("e", None, 8.0, 3),
    ]


def test_merge_rejects_history_not_built_by_merging(spark, warehouse):
    feeds = make_feeds(spark, logs=[make_item_log("1", "A", JAN)])
    ScheduledRun(warehouse, feeds, 1).load_item_history()
    with pytest.raises(ValueError, match="not built by merging"):
        merge_item_history(warehouse, feeds.item_logs, Batch("merge", 1))


def test_late_logs_and_changed_promotions_reprice_stored_lines(spark, warehouse):
    first_delivery = make_feeds(
        spark,
        logs=[make_item_log(item, item, JAN) for item in "ABCD"],
        promos=[make_promo("B", MAR, APR), make_promo("D", MAR, APR)],
        purchases=[make_purchase("o", MAR, "ABCD")],
    )
    second_delivery = make_feeds(
        spark,
        logs=[make_item_log("late", "A", FEB, price=3)],
        promos=[make_promo("C", MAR, APR, 20), make_promo("D", MAR, APR)],
    )
    for batch_number, delivery in enumerate((first_delivery, second_delivery), start=1):
        merge_delivery(warehouse, delivery, Batch("merge", batch_number))
    lines_df = warehouse.read(tables.ORDER_ITEM_FACT, RUN_NO)
    assert sorted_tuples(lines_df, "item_id", "product_price", "discount", RUN_NO) == [
        ("A", 3, 0, 2),
        ("B", 2, 0, 2),
        ("C", 2, 20, 2),
        ("D", 2, 10, 1),
    ]


def test_late_log_affects_only_adjacent_versions_and_their_lines(spark, warehouse):
    months = [f"2024-{month:02}" for month in range(1, 13)]
    logs = [
        make_item_log(month, "A", f"{month}-01", vat=None if "07" in month else 25)
        for month in months
    ]
    purchases = [
        make_purchase(f"{m}-{day}", f"{m}-{day}", "A")
        for m in months
        for day in (10, 20)
    ]
    build_warehouse(warehouse, make_feeds(spark, logs=logs, purchases=purchases))
    late_feeds = make_feeds(
        spark, logs=[make_item_log("late", "A", "2024-06-15", price=5)]
    )
    ranges_df = affected_time_ranges(
        warehouse.read(tables.ITEM_HISTORY), late_feeds.item_logs
    )
    assert sorted_tuples(ranges_df) == [
        (
            "A",
            parse_datetime(MAY),
            parse_datetime("2024-06-01"),
            parse_datetime("2024-08-01"),
        )
    ]

    merge_delivery(warehouse, late_feeds, Batch("merge", 1))
    repriced_df = read_lines_in_periods(
        warehouse, warehouse.read(tables.revised_periods_table("merge"))
    )
    assert sorted_tuples(
        repriced_df, "order_id", "product_price", "product_price_ex_vat"
    ) == [
        ("2024-06-20", 5, 4.0),
        ("2024-07-10", 2, 4.0),
        ("2024-07-20", 2, 4.0),
    ]
    assert all(
        "month=2024-06" in file or "month=2024-07" in file
        for file in repriced_df.inputFiles()
    )


def test_merge_matches_full_rebuild_after_crash_at_each_table(
    spark, warehouse, messy_dir
):
    feeds = Feeds.in_folder(spark, messy_dir)
    cutoff = datetime(2024, 1, 1)
    # Merge out of order, so every row in the second batch is older than the stored rows.
    merge_delivery(warehouse, feeds.arrived(since=cutoff), Batch("merge", 1))
    older_feeds = feeds.arrived(before=cutoff)
    batch = Batch("merge", 2)
    for failing_table in (
        tables.CURRENT_ITEMS,
        tables.ITEM_HISTORY,
        tables.ORDER_ITEM_FACT,
        tables.PROMOTION_DIM,
        tables.CUSTOMER_DIM,
        tables.ORDER_FACT,
    ):
        with pytest.raises(Crash):
            merge_delivery(
                CrashingWarehouse(warehouse, failing_table), older_feeds, batch
            )
    merge_delivery(warehouse, older_feeds, batch)
    merge_delivery(warehouse, older_feeds, batch)
    assert_same_rows(
        build_report(warehouse), run_reference_sql(messy_dir, "warehouse_build")
    )
    for table in tables.CORE_TABLES:
        assert_same_rows(
            warehouse.read(table), run_reference_sql(messy_dir, table.name)
        )


def test_restatement_repairs_order_item_fact_and_is_idempotent(
    spark, warehouse, messy_dir
):
    feeds = Feeds.in_folder(spark, messy_dir)
    ScheduledRun(
        warehouse, feeds.arrived(before=datetime(2024, 1, 1)), 1
    ).load_order_item_fact()
    correct_df = Star(feeds).priced_lines
    actions = sorted_tuples(
        restate_order_items(warehouse, correct_df).select("action").distinct()
    )
    assert actions == [("delete",), ("insert",), ("update",)]
    assert_same_rows(
        warehouse.read(tables.ORDER_ITEM_FACT),
        run_reference_sql(messy_dir, "order_item_fact"),
    )
    assert restate_order_items(warehouse, correct_df).isEmpty()
