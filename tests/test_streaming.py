"""Tests that streams match batch results regardless of row order, micro-batching and restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from larder import tables
from larder.definitions import get_sql_definition
from larder.models.star import Star
from larder.plans.build import build_report, build_warehouse
from larder.plans.merge import merge_delivery
from larder.queries import QUERIES
from larder.sources.csv_files import stream_csv_lines
from larder.sources.feeds import ITEM_LOGS, PROMOS, PURCHASE_LOGS, Feeds, stream_feed
from larder.storage.warehouse import Batch
from larder.streaming import core_tables, landing, monitors
from tests.support.compare import assert_same_rows, run_reference_sql, run_sql
from tests.support.crashes import CrashingWarehouse
from tests.support.messy_shop import DirtyFeedGenerator, write_table


@pytest.fixture
def bumpy_run(spark, warehouse, tmp_path):
    """Return a runner that streams the shuffled dirty feed in three micro-batches.

    The stream crashes during the second micro-batch and is then restarted.
    """

    def run(start_stream, feed, failing_table, after_commit=False):
        rows = DirtyFeedGenerator().rows[feed.name]

        def write_part(part: int) -> None:
            path = tmp_path / f"{feed.name}.parquet" / f"part-{part}.parquet"
            write_table(path, feed.columns, rows[part::3])

        def run_stream(target) -> None:
            start_stream(
                stream_feed(spark, str(tmp_path), feed, batch_bytes=1), target
            ).awaitTermination()

        write_part(0)
        run_stream(warehouse)
        write_part(1)
        write_part(2)
        with pytest.raises(StreamingQueryException, match="Crash"):
            run_stream(CrashingWarehouse(warehouse, failing_table, after_commit))
        run_stream(warehouse)
        run_stream(warehouse)

    return run


def test_order_stream_updates_orders_lines_and_customers(
    spark, warehouse, messy_dir, bumpy_run
):
    star = Star.in_folder(spark, messy_dir)
    warehouse.replace(tables.ITEM_HISTORY, star.item_history)
    warehouse.replace(tables.PROMOTION_DIM, star.promotion_dim, enforce_key=False)
    start_stream = partial(core_tables.keep_orders, lines=True, customers=True)
    bumpy_run(start_stream, PURCHASE_LOGS, tables.ORDER_FACT)
    for table in (tables.ORDER_FACT, tables.ORDER_ITEM_FACT, tables.CUSTOMER_DIM):
        assert_same_rows(
            warehouse.read(table), run_reference_sql(messy_dir, table.name)
        )


def test_build_then_merge_then_stream_matches_full_rebuild(
    spark, warehouse, messy_dir, tmp_path
):
    rows_by_feed = DirtyFeedGenerator().rows

    def write_feeds(folder: str, part: int) -> Feeds:
        write_table(
            tmp_path / folder / "promos.parquet",
            PROMOS.columns,
            rows_by_feed[PROMOS.name],
        )
        for feed in (ITEM_LOGS, PURCHASE_LOGS):
            path = tmp_path / folder / f"{feed.name}.parquet" / "part.parquet"
            write_table(path, feed.columns, rows_by_feed[feed.name][part::3])
        return Feeds.in_folder(spark, str(tmp_path / folder))

    def run_stream(target) -> None:
        streams = Feeds(spark, partial(stream_feed, spark, str(tmp_path / "streamed")))
        core_tables.keep_warehouse(
            streams.item_logs, streams.purchase_logs, target
        ).awaitTermination()

    build_warehouse(warehouse, write_feeds("built", 0))
    merge_delivery(warehouse, write_feeds("merged", 1), Batch("merge", 1))
    write_feeds("streamed", 2)
    with pytest.raises(StreamingQueryException, match="Crash"):
        run_stream(CrashingWarehouse(warehouse, tables.ITEM_HISTORY, after_commit=True))
    run_stream(warehouse)

    assert_same_rows(
        build_report(warehouse), run_reference_sql(messy_dir, "warehouse_build")
    )
    for table in tables.CORE_TABLES:
        assert_same_rows(
            warehouse.read(table), run_reference_sql(messy_dir, table.name)
        )
    for name in ("basket_sizes", "vat_by_month", "top_items_per_month"):
        assert_same_rows(
            QUERIES[name](spark, warehouse.root), run_reference_sql(messy_dir, name)
        )


def test_item_stream_updates_history_and_current_items(warehouse, messy_dir, bumpy_run):
    bumpy_run(core_tables.keep_item_dimensions, ITEM_LOGS, tables.CURRENT_ITEMS)
    for table in (tables.ITEM_HISTORY, tables.CURRENT_ITEMS):
        assert_same_rows(
            warehouse.read(table), run_reference_sql(messy_dir, table.name)
        )


@pytest.mark.parametrize("after_commit", [False, True])
def test_hourly_totals_count_each_event_once(
    warehouse, messy_dir, bumpy_run, after_commit
):
    table = monitors.HOURLY_ORDERS
    bumpy_run(monitors.monitor_hourly_orders, PURCHASE_LOGS, table, after_commit)
    assert_same_rows(
        warehouse.read(table), run_reference_sql(messy_dir, "stream_hourly_orders")
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_each_invalid_row_is_quarantined_once(
    warehouse, messy_dir, bumpy_run, after_commit
):
    bumpy_run(
        monitors.monitor_feed_quality,
        PURCHASE_LOGS,
        monitors.FEED_QUALITY,
        after_commit,
    )
    expected = run_reference_sql(messy_dir, "stream_feed_quality")
    assert_same_rows(warehouse.read(monitors.FEED_QUALITY), expected)
    faults = [
        row.faults for row in warehouse.read(monitors.QUARANTINED_PURCHASES).collect()
    ]
    assert len(faults) == sum(expected["bad_rows"].to_pylist())
    assert all(faults)


def test_csv_files_are_ingested_exactly_once(spark, warehouse, messy_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    file_names = ("a.csv", "b.csv", "extra.csv", "only_header.csv")
    contents_sql = (
        "SELECT file_name, string_agg(line || chr(10), '' ORDER BY line_no) AS text"
    )
    files = run_sql(
        messy_dir, f"{contents_sql} FROM purchase_log_csv GROUP BY ALL"
    ).to_pydict()

    def write_csv_files(*selected_names: str) -> None:
        for name, text in zip(files["file_name"], files["text"]):
            if name in selected_names:
                (input_dir / f"purchase_logs_{name}").write_text(text, encoding="utf-8")

    def run_stream(target) -> None:
        lines_df = stream_csv_lines(spark, str(input_dir), PURCHASE_LOGS)
        landing.land_purchase_files(lines_df, target).awaitTermination()

    write_csv_files(file_names[0])
    run_stream(warehouse)
    write_csv_files(*file_names[1:])
    with pytest.raises(StreamingQueryException, match="Crash"):
        run_stream(CrashingWarehouse(warehouse, landing.REJECTED_PURCHASES))
    run_stream(warehouse)

    rename_sql = "SELECT * REPLACE ('purchase_logs_' || file_name AS file_name)"
    for table, name in (
        (landing.LANDED_PURCHASES, "load_purchase_log_csv"),
        (landing.LANDED_FILES, "stream_csv_landing"),
    ):
        expected_sql = f"{rename_sql} FROM ({get_sql_definition(name)}) WHERE file_name IN {file_names}"
        assert_same_rows(warehouse.read(table), run_sql(messy_dir, expected_sql))
