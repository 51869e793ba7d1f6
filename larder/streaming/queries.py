"""Queries that stream all available feed data in `data_dir` into a scratch warehouse."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder import tables
from larder.models.star import Star
from larder.operators.stack import union_all
from larder.plans.build import build_report, build_warehouse
from larder.plans.merge import merge_delivery
from larder.plans.queries import DELIVERY_CUTOFFS
from larder.session import run_concurrently
from larder.sources.csv_files import LINE_COLUMNS
from larder.sources.feeds import (
    ITEM_LOGS,
    PURCHASE_LOGS,
    Feeds,
    stream_feed,
    stream_parquet,
)
from larder.storage.table import Table
from larder.storage.warehouse import Batch, Warehouse
from larder.streaming import core_tables, landing, monitors


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the purchase CSV files as a stream and return one audit row per file."""
    lines = stream_parquet(spark, data_dir, PURCHASE_LOGS.csv_name, LINE_COLUMNS)
    return _run_stream_to_completion(
        landing.land_purchase_files, lines, landing.LANDED_FILES
    )


def stream_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact from the purchase stream."""
    purchases = stream_feed(spark, data_dir, PURCHASE_LOGS)
    return _run_stream_to_completion(
        core_tables.keep_orders, purchases, tables.ORDER_FACT
    )


def stream_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both item dimensions from the item log stream and return the item history."""
    logs = stream_feed(spark, data_dir, ITEM_LOGS)
    return _run_stream_to_completion(
        core_tables.keep_item_dimensions, logs, tables.ITEM_HISTORY
    )


def stream_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order item fact from the purchase stream, with items and promotions preloaded."""
    star = Star.in_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.replace(
            tables.ITEM_HISTORY, star.item_history, enforce_key=False
        ),
        lambda: warehouse.replace(
            tables.PROMOTION_DIM, star.promotion_dim, enforce_key=False
        ),
    )
    purchases = stream_feed(spark, data_dir, PURCHASE_LOGS)
    core_tables.keep_orders(purchases, warehouse, lines=True).awaitTermination()
    return warehouse.read(tables.ORDER_ITEM_FACT)


def stream_customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the purchase stream."""
    start = partial(core_tables.keep_orders, customers=True)
    return _run_stream_to_completion(
        start, stream_feed(spark, data_dir, PURCHASE_LOGS), tables.CUSTOMER_DIM
    )


def stream_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warehouse's control totals after each phase: full build, merge and streaming."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds.in_folder(spark, data_dir)
    build_cutoff, merge_cutoff = DELIVERY_CUTOFFS

    def get_control_totals(phase: str) -> DataFrame:
        return build_report(warehouse, _paid_value_sql).selectExpr(
            f"'{phase}' AS phase", "*"
        )

    build_warehouse(warehouse, feeds.arrived(before=build_cutoff))
    build_totals = get_control_totals("build")
    merge_delivery(
        warehouse, feeds.arrived(build_cutoff, merge_cutoff), Batch("merge", 1)
    )
    merge_totals = get_control_totals("merge")
    streams = Feeds(spark, partial(stream_feed, spark, data_dir)).arrived(
        since=merge_cutoff
    )
    core_tables.keep_warehouse(
        streams.item_logs, streams.purchase_logs, warehouse
    ).awaitTermination()
    return union_all([build_totals, merge_totals, get_control_totals("stream")])


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly count and value of deduplicated order events."""
    purchases = stream_feed(spark, data_dir, PURCHASE_LOGS)
    return _run_stream_to_completion(
        monitors.monitor_hourly_orders, purchases, monitors.HOURLY_ORDERS
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of invalid and late purchase rows by arrival date."""
    purchases = stream_feed(spark, data_dir, PURCHASE_LOGS)
    return _run_stream_to_completion(
        monitors.monitor_feed_quality, purchases, monitors.FEED_QUALITY
    )


def _run_stream_to_completion(
    start: Callable[[DataFrame, Warehouse], StreamingQuery],
    stream: DataFrame,
    result: Table,
) -> DataFrame:
    warehouse = Warehouse.scratch(stream.sparkSession)
    start(stream, warehouse).awaitTermination()
    return warehouse.read(result)


def _paid_value_sql(table: Table) -> str:
    paid_expr = (
        "coalesce(sum(item_count * (100L - discount) * 0.01 * product_price), 0)"
    )
    is_order_item_fact = table is tables.ORDER_ITEM_FACT
    return f"CAST({paid_expr if is_order_item_fact else 'NULL'} AS decimal(38,6)) AS paid_value"
