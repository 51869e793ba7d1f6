"""Streaming merges that keep core tables equal to a full rebuild, regardless of arrival order.

Corrections can arrive months late and must not be dropped, so a watermark could never evict state.
The stored tables therefore serve as the state, and each micro-batch is merged into them.
If the warehouse was populated by a build or merge, each micro-batch also lands in its raw layer.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from larder.plans import merge
from larder.plans.merge_items import merge_item_dimensions
from larder.plans.merge_orders import merge_purchases
from larder.storage.warehouse import Batch, Warehouse
from larder.streaming.sink import write_batches


def keep_warehouse(
    item_logs: DataFrame,
    purchases: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates all tables from both feeds, using the stored promotions.

    Both feeds update the order item fact, which allows only one writer at a time, so they share
    a single query.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, batch: Batch) -> None:
        for feed, merge_batch in (
            ("log", _merge_item_log_batch),
            ("purchase", _merge_purchase_batch),
        ):
            feed_df = batch_df.filter(f"feed = '{feed}'").select(f"{feed}.*")
            if not feed_df.isEmpty():
                merge_batch(warehouse, feed_df, batch)

    combined_df = item_logs.selectExpr("'log' AS feed", "struct(*) AS log").unionByName(
        purchases.selectExpr("'purchase' AS feed", "struct(*) AS purchase"),
        allowMissingColumns=True,
    )
    return write_batches(
        combined_df, warehouse, "warehouse_stream", process_batch, every
    )


def keep_orders(
    purchases: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    *,
    lines: bool = False,
    customers: bool = False,
) -> StreamingQuery:
    """Start a stream that updates the order fact, handling duplicates, resends and corrections.

    The order item fact and customer dimension are also updated if they exist. In an empty
    warehouse, set `lines` and `customers` to create them. Order lines are priced as of order time,
    using the item history and promotions stored when their batch is processed.
    """
    process_batch = partial(_merge_purchase_batch, lines=lines, customers=customers)
    return write_batches(purchases, warehouse, "order_stream", process_batch, every)


def keep_item_dimensions(
    item_logs: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates item history and current items, and reprices order lines."""
    return write_batches(
        item_logs, warehouse, "item_stream", _merge_item_log_batch, every
    )


def _merge_item_log_batch(warehouse: Warehouse, logs: DataFrame, batch: Batch) -> None:
    if warehouse.exists(merge.RAW_ITEM_LOGS):
        logs = merge.land_item_logs(warehouse, logs, batch)
    merge_item_dimensions(warehouse, logs, batch)
    merge.reprice(warehouse, batch)


def _merge_purchase_batch(
    warehouse: Warehouse, purchases: DataFrame, batch: Batch, **wanted
) -> None:
    if warehouse.exists(merge.RAW_PURCHASES):
        purchases = merge.land_purchases(warehouse, purchases, batch)
    merge_purchases(warehouse, purchases, batch, **wanted)
