"""Merge each delivery into the star schema so that it matches a full rebuild.

Unlike the loads in `incremental`, merging handles late-arriving rows. It recomputes only the
items, lines, orders and customers that a delivery affects. Commits are ordered so that a batch
interrupted between any two tables can safely be retried.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, concat, explode, expr, lit

from larder import tables
from larder.models import item_logs, orders
from larder.models.calendar import Calendar
from larder.models.promotions import IS_VALID_PROMOTION, promotion_dim
from larder.operators.changes import (
    any_column_differs_sql,
    prune_unchanged_rows,
    diff_rows,
)
from larder.operators.lookup import Lookup
from larder.operators.stack import union_all
from larder.plans.build import require_compatible_schemas
from larder.plans.merge_items import merge_item_dimensions
from larder.plans.merge_orders import merge_purchases, price_batch
from larder.session import run_concurrently, materialize, materialize_as_parquet
from larder.sources.feeds import (
    EXTRACT_ARRIVAL,
    ITEM_LOGS,
    PROMOS,
    PURCHASE_LOGS,
    Feeds,
)
from larder.storage.table import month_name
from larder.storage.warehouse import Batch, Warehouse

RAW_ITEM_LOGS = tables.raw_table(ITEM_LOGS, EXTRACT_ARRIVAL)
RAW_PURCHASES = tables.raw_table(PURCHASE_LOGS, EXTRACT_ARRIVAL)

# Net prices are floating point, so they are compared with this relative tolerance.
ORDER_ITEM_TOLERANCES = {"product_price_ex_vat": 1e-9}


def merge_delivery(
    warehouse: Warehouse, delivery: Feeds, batch: Batch, calendar: Calendar = Calendar()
) -> None:
    """Merge new item logs, new purchases and a full snapshot of promotions into all layers.

    Existing order lines affected by a late item log or a changed promotion are repriced.
    Deliveries may arrive out of order. Rows repeated across deliveries are treated as duplicates.
    """
    delivery.open_all()
    require_compatible_schemas(warehouse, EXTRACT_ARRIVAL)
    merge_item_dimensions(warehouse, delivery.item_logs, batch)
    if not warehouse.exists(tables.STAGED_ITEM_LOGS):
        warehouse.replace(
            tables.STAGED_ITEM_LOGS, warehouse.read(tables.ITEM_HISTORY), batch=batch
        )
    promotions = promotion_dim(delivery.promos)
    # Repricing compares against the previous promotions, so it must run before they are replaced.
    if not warehouse.holds(tables.PROMOTION_DIM, batch):
        reprice(warehouse, batch, promotions)
    warehouse.replace(tables.PROMOTION_DIM, promotions, enforce_key=False, batch=batch)
    purchases = delivery.purchase_logs
    dates = calendar.dimension(warehouse.spark)
    run_concurrently(
        warehouse.spark,
        lambda: merge_purchases(
            warehouse, purchases, batch, lines=True, customers=True
        ),
        lambda: land_purchases(warehouse, purchases, batch),
        lambda: land_item_logs(warehouse, delivery.item_logs, batch),
        lambda: warehouse.replace(
            tables.raw_table(PROMOS, {}), delivery.promos, batch=batch
        ),
        lambda: warehouse.replace(
            tables.STAGED_PROMOTIONS, delivery.promos, batch=batch
        ),
        lambda: warehouse.replace(
            tables.CALENDAR_DIM, dates, enforce_key=False, batch=batch
        ),
    )


def land_item_logs(warehouse: Warehouse, logs: DataFrame, batch: Batch) -> DataFrame:
    """Append and return a batch of raw item logs. Quarantine those with no item key or time."""
    landed = warehouse.append(RAW_ITEM_LOGS, logs, batch=batch)
    warehouse.append(
        tables.QUARANTINED_ITEM_LOGS, item_logs.get_rejected_logs(landed), batch=batch
    )
    return landed


def land_purchases(
    warehouse: Warehouse, purchases: DataFrame, batch: Batch
) -> DataFrame:
    """Append a batch of purchases to the raw and staging tables, and return the raw rows."""
    landed = warehouse.append(RAW_PURCHASES, purchases, batch=batch)
    staging_table = tables.STAGED_ORDERS.with_columns(EXTRACT_ARRIVAL)
    warehouse.append(staging_table, orders.stage_orders(landed), batch=batch)
    return landed


def reprice(
    warehouse: Warehouse, batch: Batch, promotions: DataFrame | None = None
) -> None:
    """Reprice stored lines affected by the batch's merged item logs or by changed promotions."""
    table = tables.ORDER_ITEM_FACT
    repricing_batch = Batch(f"{batch.job} repricing", batch.number)
    if not warehouse.exists(table) or warehouse.holds(table, repricing_batch):
        return
    periods_table = tables.revised_periods_table(batch.job)
    periods = []
    if warehouse.holds(periods_table, batch):
        periods.append(warehouse.read(periods_table))
    if promotions is None:
        promotions = warehouse.read(tables.PROMOTION_DIM)
    else:
        periods.append(
            _promotion_changes(warehouse.read(tables.PROMOTION_DIM), promotions)
        )
    if (
        not periods
        or (
            stored_lines := materialize(
                read_lines_in_periods(warehouse, union_all(periods))
            )
        ).isEmpty()
    ):
        return
    order_lines = stored_lines.selectExpr(
        "order_id",
        "customer_id",
        "order_timestamp",
        "item_id AS item_key",
        "item_count",
    )
    repriced_lines = price_batch(
        order_lines, warehouse.read(tables.ITEM_HISTORY), promotions
    )
    warehouse.apply(
        table,
        _line_changes(stored_lines, materialize(repriced_lines)),
        batch=repricing_batch,
    )


def read_lines_in_periods(warehouse: Warehouse, periods: DataFrame) -> DataFrame:
    """Read order lines in the (`item_key`, `since`, `until`) periods, pruning month partitions.

    An item's periods within a month are merged into one, from the earliest start to the latest end.
    """
    table = tables.ORDER_ITEM_FACT
    stored_months = lit(warehouse.months(table)).cast("array<string>")
    first_month = month_name("since")
    last_month = month_name("until - INTERVAL 1 MICROSECOND")
    affected_months = F.filter(
        stored_months, lambda month: month.between(first_month, last_month)
    )
    monthly_periods = (
        periods.withColumn("month", explode(affected_months))
        .groupBy("month", concat("month", "item_key").alias("item_month"))
        .agg(
            expr("min(since) AS since"),
            expr("if(count(until) = count(*), max(until), NULL) AS until"),
        )
    )
    period_lookup = Lookup(monthly_periods, "item_month")
    [months] = period_lookup.rows.select(collect_set("month")).first()
    lines = warehouse.read(table, *table.carried, months=months)
    lines = lines.withColumn(
        "item_month", concat(month_name(table.month_of), "item_id")
    )
    is_in_period = (
        "order_timestamp >= since AND (until IS NULL OR order_timestamp < until)"
    )
    return table.storable(period_lookup.joined_to(lines).filter(is_in_period))


def restate_order_items(warehouse: Warehouse, expected_lines: DataFrame) -> DataFrame:
    """Restate the order item fact to match `expected_lines` in one commit, and return the changes.

    `expected_lines` is the output of `priced_lines`. A line that differs only in its VAT rate is
    also corrected, but is omitted from the result.
    """
    table = tables.ORDER_ITEM_FACT
    stored_lines = warehouse.read(table, *table.carried)
    changes = _line_changes(stored_lines, materialize_as_parquet(expected_lines))
    warehouse.apply(table, changes)
    return changes.filter(
        any_column_differs_sql(table.columns, ORDER_ITEM_TOLERANCES)
    ).selectExpr(
        "order_item_id",
        "action",
        "coalesce(new.order_id, old.order_id) AS order_id",
        "if(new IS NULL, old.item_id, new.item_id) AS item_id",
        "old.item_count AS old_count",
        "new.item_count AS new_count",
        "old.product_price AS old_price",
        "new.product_price AS new_price",
    )


def _line_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the checkpointed `diff_rows` of two sets of lines. Both should be cheap to rescan."""
    key = tables.ORDER_ITEM_FACT.key
    return materialize(
        diff_rows(*prune_unchanged_rows(old, new, key), key, ORDER_ITEM_TOLERANCES)
    )


def _promotion_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the `item_key` and active period of each promotion found in only one of the inputs."""
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    return (
        combined.filter(IS_VALID_PROMOTION)
        .groupBy(*old.columns)
        .agg(expr("min(is_new) = max(is_new) AS one_sided"))
        .filter("one_sided")
        .selectExpr(
            "item_key",
            "CAST(promo_start_date AS timestamp_ntz) AS since",
            "CAST(nullif(promo_end_date, DATE '9999-12-31') + 1 AS timestamp_ntz) AS until",
        )
    )
