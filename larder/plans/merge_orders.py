"""Merge purchases, including late-arriving ones, into the fact tables and customer dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder import tables
from larder.models import items, order_items, orders
from larder.models.customers import customer_dim
from larder.operators.lookup import (
    Lookup,
    prefilter_by_keys,
    excluded_by_prefilter,
    with_join_hint,
)
from larder.session import run_concurrently, materialize
from larder.storage.warehouse import Batch, Warehouse


def merge_purchases(
    warehouse: Warehouse,
    purchases: DataFrame,
    batch: Batch,
    *,
    lines: bool = False,
    customers: bool = False,
) -> None:
    """Upsert orders, replacing an existing order only if the incoming state is newer.

    With `lines`, each changed order's lines are rebuilt and priced from the stored item history and
    promotions. With `customers`, each customer with an added, removed or updated order is
    recomputed. If either table already exists, it is kept in sync regardless of its flag.
    """
    if warehouse.holds(tables.ORDER_FACT, batch):
        return
    lines = lines or warehouse.exists(tables.ORDER_ITEM_FACT)
    customers = customers or warehouse.exists(tables.CUSTOMER_DIM)
    staged = orders.stage_orders(purchases)
    if not warehouse.exists(tables.ORDER_FACT):
        _backfill(warehouse, staged, batch, lines, customers)
        return

    upserts = _find_orders_to_upsert(warehouse, staged)
    upserts = materialize(upserts if lines else upserts.drop("basket_items"))
    run_concurrently(
        warehouse.spark,
        lambda: lines and _replace_lines(warehouse, upserts, batch),
        lambda: customers and _recompute_customers(warehouse, upserts, batch),
    )
    # Commit the orders last so that retrying an interrupted batch computes the same upserts.
    fact_rows = tables.ORDER_FACT.storable(upserts)
    warehouse.upsert(
        tables.ORDER_FACT, fact_rows, superseded=_replaced_orders(upserts), batch=batch
    )


def price_batch(
    order_lines: DataFrame, history: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Build order item fact rows from the checkpointed output of `build_order_lines`.

    A batch may be small relative to the dimensions, so versions and promotions are first filtered
    to the ordered items and to the range between each item's earliest and latest order. The other
    dimension rows are scanned but never shuffled.
    """
    order_ranges = order_lines.groupBy("item_key").agg(
        expr("min(order_timestamp) AS since"), expr("max(order_timestamp) AS until")
    )
    range_lookup, order_slices, version_slices = run_concurrently(
        order_lines.sparkSession,
        lambda: Lookup(order_ranges, "item_key"),
        lambda: order_items.entry_slices(order_lines),
        lambda: items.version_slices(history),
    )
    version_overlaps = "record_valid_from <= until AND (record_valid_to IS NULL OR record_valid_to > since)"
    promotion_overlaps = (
        "promo_start_date <= to_date(until) AND promo_end_date >= to_date(since)"
    )
    return order_items.priced_lines(
        order_lines,
        range_lookup.joined_to(history).filter(version_overlaps),
        range_lookup.joined_to(promotions).filter(promotion_overlaps),
        order_slices | version_slices,
    )


def _backfill(
    warehouse: Warehouse, staged: DataFrame, batch: Batch, lines: bool, customers: bool
) -> None:
    """Create the tables from the initial batch, when there are no existing rows to compare."""
    latest_orders = orders.orders_in_place(staged)
    if lines or customers:
        latest_orders = materialize(
            latest_orders if lines else latest_orders.drop("basket_items")
        )
    if lines:
        history, promotions = _read_dimensions(warehouse)
        slices = order_items.basket_slices(staged) | items.version_slices(history)
        priced_lines = order_items.priced_lines(
            orders.build_order_lines(latest_orders), history, promotions, slices
        )
        warehouse.replace(tables.ORDER_ITEM_FACT, priced_lines, batch=batch)
    if customers:
        warehouse.replace(tables.CUSTOMER_DIM, customer_dim(latest_orders), batch=batch)
    warehouse.replace(
        tables.ORDER_FACT, tables.ORDER_FACT.storable(latest_orders), batch=batch
    )


def _find_orders_to_upsert(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Return new orders and newer order states, with any stored customer and timestamps.

    This is the only lookup across all month partitions. Later steps use it for partition pruning.
    """
    stored = warehouse.read(tables.ORDER_FACT, "arrived_at").selectExpr(
        "order_id",
        "customer_id AS stored_customer",
        "struct(order_timestamp, arrived_at) AS stored_recency",
    )
    # Prefilter by the incoming keys to avoid shuffling the whole fact table for each batch.
    stored = materialize(
        prefilter_by_keys(stored, staged.selectExpr("purchase_key AS order_id"))
    )
    incoming = orders.orders_in_place(staged)
    stored_keys = stored.select("order_id")
    return (
        prefilter_by_keys(incoming, stored_keys)
        .join(stored.hint("merge"), "order_id", "left")
        .filter(
            "stored_recency IS NULL OR struct(order_timestamp, arrived_at) > stored_recency"
        )
        .unionByName(
            excluded_by_prefilter(incoming, stored_keys), allowMissingColumns=True
        )
    )


def _replace_lines(warehouse: Warehouse, upserts: DataFrame, batch: Batch) -> None:
    if not warehouse.holds(tables.ORDER_ITEM_FACT, batch):
        lines = price_batch(
            materialize(orders.build_order_lines(upserts)), *_read_dimensions(warehouse)
        )
        replaced = _replaced_orders(upserts)
        warehouse.upsert(
            tables.ORDER_ITEM_FACT, lines, superseded=replaced, batch=batch
        )


def _recompute_customers(
    warehouse: Warehouse, upserts: DataFrame, batch: Batch
) -> None:
    """Recompute the affected customers from all of their orders.

    Sums could be updated incrementally, but retracting a first order date needs the other orders.
    """
    customer_ids = upserts.selectExpr(
        "explode(array(customer_id, stored_customer)) AS customer_id"
    )
    affected_customers = Lookup(customer_ids.dropna().distinct(), "customer_id")
    customer_orders = affected_customers.joined_to(warehouse.read(tables.ORDER_FACT))
    unchanged_orders = customer_orders.join(
        with_join_hint(_replaced_orders(upserts)), "order_id", "left_anti"
    )
    customer_rows = customer_dim(
        unchanged_orders.unionByName(tables.ORDER_FACT.project(upserts))
    )
    warehouse.upsert(
        tables.CUSTOMER_DIM,
        customer_rows,
        superseded=affected_customers.rows,
        batch=batch,
    )


def _read_dimensions(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return warehouse.read(tables.ITEM_HISTORY), warehouse.read(tables.PROMOTION_DIM)


def _replaced_orders(upserts: DataFrame) -> DataFrame:
    """Return the id and stored timestamp of each existing order that `upserts` replaces."""
    updates = upserts.filter("stored_recency IS NOT NULL")
    return updates.select("order_id", "stored_recency.order_timestamp")
