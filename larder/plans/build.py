"""Full warehouse build, from the raw layer to the star schema.

Every table is overwritten in a single commit, so a build can be interrupted and safely rerun.
"""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from larder import tables
from larder.models import customers, item_logs, items, order_items, orders, promotions
from larder.models.calendar import Calendar
from larder.models.star import Star
from larder.operators.lookup import Lookup
from larder.operators.slices import Slices
from larder.operators.stack import union_all
from larder.session import run_concurrently, materialize
from larder.sources.feeds import (
    ITEM_LOGS,
    PROMOS,
    PURCHASE_LOGS,
    Feed,
    Feeds,
    arrival_columns,
)
from larder.storage.table import Table
from larder.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each built table, with the expression that is summed to reconcile one layer against the next.
CONTROL_TOTALS = (
    (tables.raw_table(ITEM_LOGS, {}), "0"),
    (tables.raw_table(PROMOS, {}), "discount_in_percentage"),
    (tables.raw_table(PURCHASE_LOGS, {}), "total_basket_value"),
    (tables.STAGED_ITEM_LOGS, "product_base_price"),
    (tables.STAGED_PROMOTIONS, "discount_in_percentage"),
    (tables.STAGED_ORDERS, "total_basket_value"),
    (tables.ITEM_HISTORY, "product_base_price"),
    (tables.CURRENT_ITEMS, "product_base_price"),
    (tables.PROMOTION_DIM, "discount_in_percentage"),
    (tables.CALENDAR_DIM, "day_of_week"),
    (tables.ORDER_FACT, "total_basket_value"),
    (tables.ORDER_ITEM_FACT, "item_count"),
    (tables.CUSTOMER_DIM, "total_spent"),
)


def require_compatible_schemas(
    warehouse: Warehouse, arrival_schema: dict[str, str]
) -> None:
    """Raise `SchemaMismatch` unless every table is compatible with these arrival columns."""
    raw_tables = [
        tables.raw_table(feed, arrival_schema) for feed in (ITEM_LOGS, PURCHASE_LOGS)
    ]
    staged_orders = tables.STAGED_ORDERS.with_columns(arrival_schema)
    staging_tables = tables.STAGED_ITEM_LOGS, tables.STAGED_PROMOTIONS, staged_orders
    for table in (*raw_tables, *staging_tables, *tables.CORE_TABLES):
        warehouse.require_unchanged(table)


def land(warehouse: Warehouse, feed: Feed, df: DataFrame) -> DataFrame:
    """Overwrite the feed's raw table, adding a load timestamp to each row."""
    return warehouse.replace(tables.raw_table(feed, arrival_columns(df)), df)


def land_new_arrivals(warehouse: Warehouse, feeds: Feeds) -> None:
    """Append new extracts to the raw layer and overwrite the promotions.

    Extracts are identified by arrival time, so they can be redelivered or arrive out of order.
    """

    def append_new_extracts(feed: Feed) -> None:
        table = tables.raw_table(feed, feed.arrival)
        df = feeds[feed]
        if warehouse.exists(table):
            landed = (
                warehouse.read(table)
                .selectExpr("arrived_at", "true AS landed")
                .distinct()
            )
            flagged = Lookup(landed, "arrived_at").joined_to(df, "left")
            df = flagged.filter("landed IS NULL").drop("landed")
        warehouse.append(table, df)

    run_concurrently(
        warehouse.spark,
        lambda: append_new_extracts(ITEM_LOGS),
        lambda: append_new_extracts(PURCHASE_LOGS),
        lambda: land(warehouse, PROMOS, feeds.promos),
    )


def stage_orders(warehouse: Warehouse, purchase_logs: DataFrame) -> DataFrame:
    """Overwrite the staged orders, keeping the arrival columns to break ties between versions."""
    table = tables.STAGED_ORDERS.with_columns(arrival_columns(purchase_logs))
    return warehouse.replace(table, orders.stage_orders(purchase_logs))


def stage_promotions(warehouse: Warehouse, promos: DataFrame) -> DataFrame:
    """Overwrite the staged promotions."""
    return warehouse.replace(
        tables.STAGED_PROMOTIONS, tables.STAGED_PROMOTIONS.project(promos)
    )


def stage_item_logs(warehouse: Warehouse, logs: DataFrame) -> tuple[DataFrame, Slices]:
    """Overwrite the staged item versions and return them with the slices for skewed items.

    Parsed logs are stored for later merges. Logs missing an item key or timestamp are quarantined.
    """
    valid_logs = item_logs.parse_logs(logs).filter(items.HAS_KEY_AND_TIME)
    parsed_logs, _, slices = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(tables.PARSED_ITEM_LOGS, valid_logs),
        lambda: warehouse.replace(
            tables.QUARANTINED_ITEM_LOGS, item_logs.get_rejected_logs(logs)
        ),
        lambda: items.log_slices(logs),
    )
    versions = items.item_history(parsed_logs, slices)
    return (
        warehouse.replace(tables.STAGED_ITEM_LOGS, versions, enforce_key=False),
        slices,
    )


def build_warehouse(
    warehouse: Warehouse, feeds: Feeds, calendar: Calendar = Calendar()
) -> None:
    """Build the raw, staging and core layers from the feeds."""
    raw_feeds = Feeds.made_by(
        feeds.spark, lambda feed: land(warehouse, feed, feeds[feed])
    )
    build_from_raw(warehouse, raw_feeds, calendar)


def build_from_raw(
    warehouse: Warehouse, raw_feeds: Feeds, calendar: Calendar = Calendar()
) -> None:
    """Build the staging and core layers, and record any null or duplicate keys."""
    (versions, log_slices), promos, (latest_orders, order_slices) = run_concurrently(
        warehouse.spark,
        lambda: stage_item_logs(warehouse, raw_feeds.item_logs),
        lambda: stage_promotions(warehouse, raw_feeds.promos),
        lambda: _deduplicate_orders(stage_orders(warehouse, raw_feeds.purchase_logs)),
    )
    _build_core(
        warehouse, versions, promos, latest_orders, log_slices | order_slices, calendar
    )
    report_key_violations(warehouse, tables.CORE_TABLES)


def build_core_only(
    warehouse: Warehouse, feeds: Feeds, calendar: Calendar = Calendar()
) -> None:
    """Build the core layer directly from the feeds, when raw and staging tables are not needed."""
    star = Star(feeds, calendar).sharing_inputs()
    _build_core(
        warehouse,
        star.item_history,
        feeds.promos,
        star.orders,
        star.item_slices,
        calendar,
    )


def report_key_violations(
    warehouse: Warehouse, tables_to_check: Iterable[Table]
) -> DataFrame:
    """Store the tables' null and duplicate keys for inspection, and log the count per table."""
    detected = union_all(
        table.key_violations(warehouse.read(table)) for table in tables_to_check
    )
    violations = warehouse.replace(tables.KEY_VIOLATIONS, detected)
    for name, count in violations.groupBy("table_name").count().collect():
        log.warning(
            "%s: %d null or repeated keys, see %s", name, count, tables.KEY_VIOLATIONS
        )
    return violations


def build_report(
    warehouse: Warehouse, *extra_metrics: Callable[[Table], str]
) -> DataFrame:
    """Return the row count and control total of each built table, as read back from storage.

    Each function in `extra_metrics` returns an additional SQL aggregate expression for a table.
    """
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.layer}' AS layer",
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"CAST(coalesce(sum({amount_expr}), 0) AS decimal(38,4)) AS control_total",
            *[metric(table) for metric in extra_metrics],
        )
        for table, amount_expr in CONTROL_TOTALS
    )


def _deduplicate_orders(staged_orders: DataFrame) -> tuple[DataFrame, Slices]:
    """Deduplicate orders once for both fact tables, and plan slices for their skewed items."""
    return run_concurrently(
        staged_orders.sparkSession,
        lambda: materialize(orders.orders_in_place(staged_orders)),
        lambda: order_items.basket_slices(staged_orders),
    )


def _build_core(
    warehouse: Warehouse,
    versions: DataFrame,
    promos: DataFrame,
    latest_orders: DataFrame,
    slices: Slices,
    calendar: Calendar,
) -> None:
    """Write all core tables concurrently from stored or checkpointed item versions and orders."""

    def write(table: Table, df: DataFrame) -> None:
        warehouse.replace(table, table.storable(df), enforce_key=False)

    promotion_dim = promotions.promotion_dim(promos)
    pricing_inputs = orders.build_order_lines(latest_orders), versions, promotion_dim
    run_concurrently(
        warehouse.spark,
        lambda: write(
            tables.ORDER_ITEM_FACT, order_items.priced_lines(*pricing_inputs, slices)
        ),
        lambda: write(tables.ITEM_HISTORY, versions),
        lambda: write(tables.PROMOTION_DIM, promotion_dim),
        lambda: write(tables.ORDER_FACT, latest_orders),
        lambda: write(tables.CUSTOMER_DIM, customers.customer_dim(latest_orders)),
        lambda: write(tables.CURRENT_ITEMS, items.current_items(versions)),
        lambda: write(tables.CALENDAR_DIM, calendar.dimension(warehouse.spark)),
    )
