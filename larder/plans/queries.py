"""Standalone entry points that run each job on the feeds in `data_dir` in a new scratch warehouse.

Results are read back from the stored tables. The incremental and merge jobs replay the feeds as
three deliveries, split by arrival time at `DELIVERY_CUTOFFS`.
"""

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from larder import tables
from larder.functions.times import timestamp_ntz_literal, parse_timestamp
from larder.models.legacy_lines import LEGACY_BASKET_ENTRIES, LEGACY_LINES
from larder.models.promotions import get_latest_promotions
from larder.models.star import Star
from larder.operators.lookup import Lookup
from larder.operators.stack import union_all
from larder.plans import build, csv_load, merge
from larder.plans.incremental import ScheduledRun, mark_figure
from larder.plans.merge_items import merge_item_history
from larder.plans.merge_orders import merge_purchases
from larder.session import materialize
from larder.sources.csv_files import validate_lines, loadable_records, read_line_table
from larder.sources.feeds import (
    ITEM_LOGS,
    PROMOS,
    PURCHASE_LOGS,
    Feed,
    Feeds,
    read_promo_logs,
)
from larder.storage.table import RUN_NO, Table
from larder.storage.warehouse import Batch, Warehouse

DELIVERY_CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 7, 1))


def load_item_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw item logs from their CSV exports."""
    return _load_csv(spark, data_dir, ITEM_LOGS)


def load_promo_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw promotions from their CSV exports."""
    return _load_csv(spark, data_dir, PROMOS)


def load_purchase_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw purchases from their CSV exports."""
    return _load_csv(spark, data_dir, PURCHASE_LOGS)


def staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and stage all purchase rows, parsing the order time as a timestamp."""
    warehouse = Warehouse.scratch(spark)
    raw = build.land(
        warehouse, PURCHASE_LOGS, Feeds.in_folder(spark, data_dir).purchase_logs
    )
    return tables.STAGED_ORDERS.project(build.stage_orders(warehouse, raw))


def staged_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and stage all promotion rows."""
    warehouse = Warehouse.scratch(spark)
    raw = build.land(warehouse, PROMOS, Feeds.in_folder(spark, data_dir).promos)
    return build.stage_promotions(warehouse, raw)


def item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 item history, with every item version and its validity interval."""
    warehouse = Warehouse.scratch(spark)
    staged, _ = build.stage_item_logs(
        warehouse, Feeds.in_folder(spark, data_dir).item_logs
    )
    return warehouse.replace(tables.ITEM_HISTORY, staged)


def current_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each item."""
    return _build_table(spark, data_dir, tables.CURRENT_ITEMS)


def promotion_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the promotion dimension with hashed ids. Duplicate ids are reported but not removed."""
    rows = Star.in_folder(spark, data_dir).promotion_dim
    return _store_and_report_key_violations(spark, tables.PROMOTION_DIM, rows)


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact, deduplicated to the latest state of each order."""
    orders = tables.ORDER_FACT.storable(Star.in_folder(spark, data_dir).orders)
    return Warehouse.scratch(spark).replace(tables.ORDER_FACT, orders)


def order_item_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order item fact with the item version and promotion in effect at order time."""
    lines = Star.in_folder(spark, data_dir).priced_lines
    return Warehouse.scratch(spark).replace(tables.ORDER_ITEM_FACT, lines)


def order_item_fact_order_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy order item fact and report its duplicate line ids."""
    rows = Star.in_folder(spark, data_dir).legacy_lines("order", LEGACY_BASKET_ENTRIES)
    return _store_and_report_key_violations(spark, LEGACY_LINES, rows)


def order_item_fact_item_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy order item fact from complete baskets, without mismatched products."""
    rows = Star.in_folder(spark, data_dir).legacy_lines("item")
    return _store_and_report_key_violations(spark, LEGACY_LINES, rows)


def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first order date, order count and total spend."""
    return _build_table(spark, data_dir, tables.CUSTOMER_DIM)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all thirteen tables and report their row counts and control totals."""
    warehouse = Warehouse.scratch(spark)
    build.build_warehouse(warehouse, Feeds.in_folder(spark, data_dir))
    return build.build_report(warehouse)


def warehouse_build_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and report like `warehouse_build`, using the CSV exports as the source."""
    warehouse = Warehouse.scratch(spark)
    csv_load.build_from_csv(warehouse, partial(read_line_table, spark, data_dir))
    return build.build_report(warehouse)


def staged_orders_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders after three appends of rows newer than the high-water mark."""
    warehouse = replay_loads(
        Feeds.in_folder(spark, data_dir), ScheduledRun.load_staged_orders
    )
    return warehouse.read(tables.STAGED_ORDERS, RUN_NO)


def order_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact after three upserts of rows newer than the high-water mark."""
    warehouse = replay_loads(
        Feeds.in_folder(spark, data_dir), ScheduledRun.load_order_fact
    )
    return warehouse.read(tables.ORDER_FACT, RUN_NO)


def order_fact_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact after three incremental loads with a seven-day lookback window."""
    load = partial(ScheduledRun.load_order_fact, lookback=timedelta(days=7))
    return replay_loads(Feeds.in_folder(spark, data_dir), load).read(
        tables.ORDER_FACT, RUN_NO
    )


def order_item_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order item fact after three upserts of rows newer than the high-water mark."""
    warehouse = replay_loads(
        Feeds.in_folder(spark, data_dir), ScheduledRun.load_order_item_fact
    )
    return warehouse.read(tables.ORDER_ITEM_FACT, RUN_NO)


def item_history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item history after three loads of versions newer than the high-water mark."""
    warehouse = replay_loads(
        Feeds.in_folder(spark, data_dir), ScheduledRun.load_item_history
    )
    return warehouse.read(tables.ITEM_HISTORY, RUN_NO)


def warehouse_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and high-water marks after each of three scheduled runs.

    The second run simulates an interruption after the order fact is written, followed by a retry.
    """
    reports = []
    for run in _scheduled_runs(
        Warehouse.scratch(spark), Feeds.in_folder(spark, data_dir)
    ):
        if run.number == 2:
            run.load_staged_orders()
            run.load_order_fact()
        run.load_all()
        reports.append(run.report())
    return union_all(reports)


def warehouse_incremental_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, control totals and high-water marks after each of three CSV loads.

    Each file is assigned to a delivery by its last parseable timestamp, or to the first delivery
    if it has none.
    """
    warehouse, reports = Warehouse.scratch(spark), []
    exports = Feeds(spark, partial(read_line_table, spark, data_dir))
    file_dates = Feeds.made_by(
        spark, lambda feed: materialize(_assign_file_dates(exports[feed], feed))
    )

    def list_files_before(cutoff: datetime | None, feed: Feed) -> DataFrame:
        has_arrived = coalesce(col("dated") < timestamp_ntz_literal(cutoff), lit(True))
        return file_dates[feed].filter(has_arrived).select("file_name")

    def read_file_lines(feed: Feed, files: DataFrame) -> DataFrame:
        return Lookup(files, "file_name").joined_to(exports[feed])

    for run_no, cutoff in enumerate((*DELIVERY_CUTOFFS, None), start=1):
        csv_load.load_from_csv(
            warehouse, partial(list_files_before, cutoff), read_file_lines, run_no
        )
        report = build.build_report(warehouse, mark_figure)
        reports.append(report.selectExpr(f"{run_no} AS run_no", "*"))
    return union_all(reports)


def item_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item history after merging three deliveries, including late-arriving logs."""
    warehouse = Warehouse.scratch(spark)
    for batch, delivery in _deliveries(Feeds.in_folder(spark, data_dir)):
        merge_item_history(warehouse, delivery.item_logs, batch)
    return warehouse.read(tables.ITEM_HISTORY, RUN_NO)


def order_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact after three merges, including late-arriving orders and corrections."""
    warehouse = Warehouse.scratch(spark)
    for batch, delivery in _deliveries(Feeds.in_folder(spark, data_dir)):
        merge_purchases(warehouse, delivery.purchase_logs, batch)
    return warehouse.read(tables.ORDER_FACT, RUN_NO)


def order_item_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order item fact after three merges into the star schema, repricing as needed."""
    warehouse = Warehouse.scratch(spark)
    for batch, delivery in _deliveries(Feeds.in_folder(spark, data_dir)):
        merge.merge_delivery(warehouse, delivery, batch)
    return warehouse.read(tables.ORDER_ITEM_FACT)


def order_item_fact_promotion_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order item fact after three merges that update, remove and reinstate promotions.

    Each merge uses a promotion snapshot built from the change log as of its cutoff.
    """
    warehouse = Warehouse.scratch(spark)
    deliveries = _deliveries(Feeds.in_folder(spark, data_dir))
    for (batch, delivery), cutoff in zip(deliveries, (*DELIVERY_CUTOFFS, None)):
        promotions = get_latest_promotions(read_promo_logs(spark, data_dir, cutoff))
        merge.merge_delivery(
            warehouse, delivery.with_promos(materialize(promotions)), batch
        )
    return warehouse.read(tables.ORDER_ITEM_FACT)


def order_item_fact_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the incrementally loaded order item fact and return the changes."""
    feeds = Feeds.in_folder(spark, data_dir)
    warehouse = replay_loads(feeds, ScheduledRun.load_order_item_fact)
    return merge.restate_order_items(warehouse, Star(feeds).priced_lines)


def replay_loads(feeds: Feeds, load: Callable[[ScheduledRun], None]) -> Warehouse:
    """Run an incremental load after each delivery, and return the populated warehouse."""
    warehouse = Warehouse.scratch(feeds.spark)
    for run in _scheduled_runs(warehouse, feeds):
        load(run)
    return warehouse


def _scheduled_runs(warehouse: Warehouse, feeds: Feeds) -> Iterator[ScheduledRun]:
    """Yield one run per delivery, each with all the data that arrived before its cutoff."""
    for run_no, cutoff in enumerate((*DELIVERY_CUTOFFS, None), start=1):
        yield ScheduledRun(warehouse, feeds.arrived(before=cutoff), run_no)


def _deliveries(feeds: Feeds) -> Iterator[tuple[Batch, Feeds]]:
    """Yield each run's batch with only the data that arrived since the previous run."""
    for run_no, period in enumerate(pairwise((None, *DELIVERY_CUTOFFS, None)), start=1):
        yield Batch("merge", run_no), feeds.arrived(*period)


def _assign_file_dates(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return each file with the last parseable timestamp among its loadable records as `dated`."""
    files = lines.select("file_name").distinct()
    if feed.time is None:
        return files.withColumn("dated", timestamp_ntz_literal(None))
    records = loadable_records(validate_lines(lines, feed), feed)
    timestamped = records.withColumn("time", parse_timestamp(feed.time))
    last_timestamp = expr("max_by(time, nvl2(time, line_no, NULL)) AS dated")
    return files.join(
        timestamped.groupBy("file_name").agg(last_timestamp), "file_name", "left"
    )


def _load_csv(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return csv_load.load_csv(
        Warehouse.scratch(spark), feed, read_line_table(spark, data_dir, feed)
    )


def _build_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return Warehouse.scratch(spark).replace(
        table, Star.in_folder(spark, data_dir).read(table)
    )


def _store_and_report_key_violations(
    spark: SparkSession, table: Table, rows: DataFrame
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    stored = warehouse.replace(table, rows, enforce_key=False)
    build.report_key_violations(warehouse, [table])
    return stored
