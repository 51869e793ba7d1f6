"""Merge item logs, including late-arriving ones, into the item dimensions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from larder import tables
from larder.functions.times import parse_timestamp
from larder.models import item_logs, items
from larder.operators.changes import diff_rows
from larder.operators.latest import top_per_key
from larder.operators.lookup import Lookup
from larder.operators.slices import Slices
from larder.plans import incremental
from larder.session import run_concurrently, materialize
from larder.storage.table import SchemaMismatch
from larder.storage.warehouse import Batch, Warehouse


def merge_item_history(warehouse: Warehouse, logs: DataFrame, batch: Batch) -> None:
    """Close, split, replace and insert SCD Type 2 versions so the history matches a full rebuild.

    The parsed logs are persisted too, because the versions alone don't record when unpriced logs
    occurred or which log id took precedence at a timestamp. Only the time range that the new logs
    can affect is recomputed, and only changed versions are written.

    The staged versions and current items are kept in sync if those tables exist. If the order item
    fact exists, the revised periods are stored so that its lines can be repriced.
    """
    if warehouse.holds(tables.ITEM_HISTORY, batch):
        return
    if not warehouse.exists(tables.ITEM_HISTORY):
        versions = items.item_history(*_append_parsed_logs(warehouse, logs, batch))
        warehouse.replace(tables.ITEM_HISTORY, versions, batch=batch)
        return
    was_loaded_incrementally = (
        warehouse.last_batch(tables.ITEM_HISTORY, incremental.JOB) >= 0
    )
    if was_loaded_incrementally or not warehouse.exists(tables.PARSED_ITEM_LOGS):
        raise SchemaMismatch(
            f"{tables.ITEM_HISTORY} was not built by merging or in full"
        )

    history = warehouse.read(tables.ITEM_HISTORY)
    (all_logs, slices), range_lookup = run_concurrently(
        warehouse.spark,
        lambda: _append_parsed_logs(warehouse, logs, batch),
        lambda: Lookup(affected_time_ranges(history, logs), "item_key"),
    )
    logs_in_range = range_lookup.joined_to(all_logs).filter(
        "log_time BETWEEN read_from AND nvl(read_to, log_time)"
    )
    recomputed = items.item_history(logs_in_range, slices, "revise_from", "read_to")
    is_in_range = (
        "record_valid_from >= revise_from AND nvl(record_valid_from < read_to, true)"
    )
    old, new = (
        df.filter(is_in_range) for df in (range_lookup.joined_to(history), recomputed)
    )
    changes = materialize(
        diff_rows(tables.ITEM_HISTORY.project(old), new, "log_item_id")
    )

    dependent_updates = (
        (tables.STAGED_ITEM_LOGS, partial(warehouse.apply, tables.STAGED_ITEM_LOGS)),
        (tables.CURRENT_ITEMS, partial(_update_catalogue, warehouse)),
        (tables.ORDER_ITEM_FACT, partial(_store_revised_periods, warehouse)),
    )
    jobs = [
        partial(job, changes, batch=batch)
        for table, job in dependent_updates
        if warehouse.exists(table)
    ]
    run_concurrently(warehouse.spark, *jobs)
    # Commit the history last so that retrying an interrupted batch computes the same changes.
    warehouse.apply(tables.ITEM_HISTORY, changes, batch=batch)


def merge_item_dimensions(warehouse: Warehouse, logs: DataFrame, batch: Batch) -> None:
    """Run `merge_item_history`, then create the current items table if it does not exist."""
    merge_item_history(warehouse, logs, batch)
    if not warehouse.exists(tables.CURRENT_ITEMS):
        current_items = items.current_items(warehouse.read(tables.ITEM_HISTORY))
        warehouse.replace(tables.CURRENT_ITEMS, current_items, batch=batch)


def affected_time_ranges(history: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the time ranges of logs to read and versions to revise for each item in `logs`.

    The last version before the new logs may get a new end time, so `revise_from` is its start. It
    may have inherited its net price, so `read_from` is one version earlier. The first version after
    the new logs may inherit a different net price, so `read_to` is its end. Later versions cannot
    change.
    """
    log_times = logs.select(
        "item_key", parse_timestamp("time_log_created_utc").alias("log_time")
    )
    bounds = F.min("log_time").alias("since"), F.max("log_time").alias("until")
    range_lookup = Lookup(
        log_times.filter(items.HAS_KEY_AND_TIME).groupBy("item_key").agg(*bounds),
        "item_key",
    )
    versions_outside_range = range_lookup.joined_to(history).filter(
        "record_valid_from NOT BETWEEN since AND until"
    )
    version_distances = versions_outside_range.selectExpr(
        "item_key",
        "record_valid_from AS start",
        "record_valid_to AS end",
        "record_valid_from > until AS is_later",
        "abs(record_valid_from - since) AS distance",
    )
    nearest_versions = top_per_key(
        version_distances, ["item_key", "is_later"], ["distance"], 2, "steps"
    )
    range_starts = range_lookup.rows.selectExpr(
        "item_key", "since AS start", "0 AS steps"
    )
    return (
        nearest_versions.unionByName(range_starts, allowMissingColumns=True)
        .groupBy("item_key")
        .agg(
            expr("min(start) AS read_from"),
            expr("min(start) FILTER (WHERE steps < 2) AS revise_from"),
            expr("min(end) FILTER (WHERE is_later AND steps = 1) AS read_to"),
        )
    )


def _append_parsed_logs(
    warehouse: Warehouse, logs: DataFrame, batch: Batch
) -> tuple[DataFrame, Slices]:
    """Append the batch to the parsed logs, and return the full table and its slice boundaries."""
    parsed_logs = item_logs.parse_logs(logs).filter(items.HAS_KEY_AND_TIME)
    warehouse.append(tables.PARSED_ITEM_LOGS, parsed_logs, batch=batch)
    all_logs = warehouse.read(tables.PARSED_ITEM_LOGS)
    return all_logs, items.parsed_log_slices(all_logs)


def _update_catalogue(warehouse: Warehouse, changes: DataFrame, batch: Batch) -> None:
    old, new = (
        items.current_items(changes.filter(f"{side} IS NOT NULL").select(f"{side}.*"))
        for side in ("old", "new")
    )
    warehouse.upsert(
        tables.CURRENT_ITEMS, new, superseded=old.select("item_key"), batch=batch
    )


def _store_revised_periods(
    warehouse: Warehouse, changes: DataFrame, batch: Batch
) -> None:
    """Store the periods to reprice.

    If only a version's end time changed, its period is the range between the old and new ends.
    """
    same_net_price = "old.product_base_price_ex_vat <=> new.product_base_price_ex_vat"
    valid_to_cols = "old.record_valid_to, new.record_valid_to"
    is_open = "exists(array_compact(array(old, new)), version -> version.record_valid_to IS NULL)"
    periods = changes.selectExpr(
        "coalesce(old, new).item_key AS item_key",
        f"""if(action = 'update' AND {same_net_price}, least({valid_to_cols}),
               coalesce(old, new).record_valid_from) AS since""",
        f"if({is_open}, NULL, greatest({valid_to_cols})) AS until",
    )
    warehouse.replace(tables.revised_periods_table(batch.job), periods, batch=batch)
