"""The item dimensions: the full version history (SCD Type 2) and the current versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from larder.functions.times import parse_timestamp
from larder.models.item_logs import parse_logs
from larder.operators.running import (
    lead_value,
    last_non_null_before,
    sum_before,
    with_running_measures,
)
from larder.operators.slices import Slices, plan_slices
from larder.tables import CURRENT_ITEMS, ITEM_HISTORY

HAS_KEY_AND_TIME = "item_key IS NOT NULL AND log_time IS NOT NULL"


def log_slices(item_logs: DataFrame) -> Slices:
    """Plan slice boundaries for skewed items that have too many logs for one task."""
    log_time = parse_timestamp("time_log_created_utc").alias("log_time")
    return plan_slices(
        item_logs,
        lambda logs: logs.select("item_key", log_time).filter(HAS_KEY_AND_TIME),
    )


def parsed_log_slices(parsed_logs: DataFrame) -> Slices:
    """Plan slice boundaries like `log_slices`, from stored logs that are already parsed."""
    return plan_slices(parsed_logs, lambda logs: logs.select("item_key", "log_time"))


def version_slices(history: DataFrame) -> Slices:
    """Plan slice boundaries like `log_slices`, from a stored item history."""
    return plan_slices(
        history, lambda versions: versions.select("item_key", "record_valid_from")
    )


def item_history(
    parsed_logs: DataFrame, slices: Slices, *extra_columns: str
) -> DataFrame:
    """Build the SCD Type 2 history: one version per priced log, valid until the item's next log.

    Logs with the same timestamp are deduplicated by keeping the highest id. A log without a price
    closes the previous version without opening a new one, so the item is off sale until its next
    priced log. A null net price falls back to the one logged with the previous version.
    `extra_columns` lists additional log columns to keep.
    """
    # Wrap the net price in a struct so the lookback stops at the previous version even if it's null.
    net_price = expr(
        "if(product_base_price IS NULL, NULL, struct(product_base_price_ex_vat))"
    )
    windowed = with_running_measures(
        parsed_logs.filter(HAS_KEY_AND_TIME),
        "item_key",
        ["log_time"],
        slices,
        {
            "record_valid_to": lead_value(col("log_time")),
            "previous": last_non_null_before(net_price),
        },
        keep_greatest="log_item_id",
    )
    versions = windowed.filter("product_base_price IS NOT NULL").withColumns(
        {
            "record_valid_from": col("log_time"),
            "product_base_price_ex_vat": coalesce(
                "product_base_price_ex_vat", "previous.product_base_price_ex_vat"
            ),
        }
    )
    return versions.selectExpr(*ITEM_HISTORY.columns, *extra_columns)


def build_history_from_logs(item_logs: DataFrame, slices: Slices) -> DataFrame:
    """Parse raw item logs and build their `item_history`."""
    return item_history(parse_logs(item_logs), slices)


def current_items(history: DataFrame) -> DataFrame:
    """Return the current (open-ended) version of each item that has one."""
    return CURRENT_ITEMS.project(history.filter("record_valid_to IS NULL"))


def number_versions(aggregated_logs: DataFrame, slices: Slices) -> DataFrame:
    """Return each version with its per-item log number, version number and price change.

    `aggregated_logs` is the output of `item_logs.aggregate_by_log_time`. The previous price is
    carried forward across gaps in the history.
    """
    measures = {
        "earlier_logs": sum_before(col("logs")),
        "earlier_versions": sum_before(expr("if(product_base_price IS NULL, 0, 1)")),
        "previous_price": last_non_null_before(col("product_base_price")),
    }
    windowed = with_running_measures(
        aggregated_logs.filter(HAS_KEY_AND_TIME),
        "item_key",
        ["log_time"],
        slices,
        measures,
    )
    return windowed.filter("product_base_price IS NOT NULL").selectExpr(
        "log_item_id",
        "item_key",
        "log_time AS record_valid_from",
        "earlier_logs + logs AS log_no",
        "earlier_versions + 1 AS version_no",
        "product_base_price",
        "previous_price",
        "product_base_price - previous_price AS price_change",
    )


def build_lifecycles(aggregated_logs: DataFrame) -> DataFrame:
    """Summarize when each item was created and logged, and whether it is still on sale.

    `aggregated_logs` is the output of `item_logs.aggregate_by_log_time`. The item history is not
    needed: each priced timestamp is a version, and the latest timestamp determines whether the
    item has a current one.
    """
    return aggregated_logs.groupBy("item_key").agg(
        expr("min(created_in_source) AS created_in_source"),
        expr("sum(logs) AS logs"),
        expr("min(log_time) AS first_log"),
        expr("max(log_time) AS last_log"),
        expr("count(log_time, product_base_price) AS versions"),
        expr("max_by(product_base_price, log_time) IS NOT NULL AS is_current"),
    )
