"""Reports on catalogue and price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, struct

from larder.functions.amounts import total
from larder.functions.times import micros_between, months_apart
from larder.models.calendar import Calendar
from larder.models.items import HAS_KEY_AND_TIME
from larder.models.order_items import ENTRY_ASOF_COLUMNS
from larder.operators.asof import Timeline, asof_join
from larder.operators.running import (
    lead_value,
    last_non_null_before,
    with_running_measures,
)
from larder.operators.slices import Slices
from larder.session import materialize

# Attributes recorded in the item logs. The net price is derived from these.
LOGGED_ATTRIBUTES = (
    "brand_name",
    "item_category",
    "product_name",
    "number_of_units",
    "weight_in_grams",
    "currency",
    "product_base_price",
    "vat_rate",
)


def month_snapshots(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the version of each item that was valid at the start of each calendar month."""
    at_month_start = "part_start = CAST(month AS timestamp_ntz)"
    return (
        _monthly_parts(history, calendar)
        .filter(at_month_start)
        .selectExpr(
            "month AS snapshot_date",
            "item_key",
            "log_item_id",
            "product_name",
            "item_category",
            "product_base_price",
        )
    )


def time_weighted_prices(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute each item's time-weighted average price per month, ignoring gaps between versions."""
    intervals = _monthly_parts(history, calendar).withColumn(
        "micros", micros_between(col("part_start"), col("part_end"))
    )
    return intervals.groupBy("item_key", expr("month AS price_month")).agg(
        expr("count(*) AS versions"),
        expr("sum(micros) AS covered_micros"),
        expr("double(sum(product_base_price * micros)) / sum(micros) AS avg_price"),
        expr("min(product_base_price) AS min_price"),
        expr("max(product_base_price) AS max_price"),
    )


def attribute_changes(history: DataFrame, slices: Slices) -> DataFrame:
    """Return one row per version and attribute that changed from the item's previous version.

    Old and new values are cast to strings. An item's first version produces no rows.
    """
    measures = {"previous": last_non_null_before(struct(*LOGGED_ATTRIBUTES))}
    lagged = with_running_measures(
        history, "item_key", ["record_valid_from"], slices, measures
    )
    stack_rows = [
        f"'{name}', string(previous.{name}), string({name})"
        for name in LOGGED_ATTRIBUTES
    ]
    unpivoted = lagged.filter("previous IS NOT NULL").selectExpr(
        "item_key",
        "log_item_id",
        "record_valid_from AS changed_at",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (attribute, old_value, new_value)",
    )
    return unpivoted.filter("NOT old_value <=> new_value")


def sale_gaps(
    aggregated_logs: DataFrame, basket_lines: DataFrame, slices: Slices
) -> DataFrame:
    """Return each period in which an item had no logged price, with its order and unit counts.

    `aggregated_logs` is the output of `item_logs.aggregate_by_log_time`. A period starts at a log
    with a null price, which may be the item's first. `back_on_sale` is null if it is still open.
    """
    states = materialize(
        aggregated_logs.filter(HAS_KEY_AND_TIME).selectExpr(
            "item_key", "log_time", "product_base_price IS NOT NULL AS on_sale"
        )
    )
    window_args = {"key": "item_key", "order": ["log_time"], "slices": slices}
    lagged = with_running_measures(
        states,
        measures={"was_on_sale": last_non_null_before(col("on_sale"))},
        **window_args,
    )
    transitions = materialize(lagged.filter("NOT on_sale <=> was_on_sale"))
    gaps = materialize(
        with_running_measures(
            transitions,
            measures={"back_on_sale": lead_value(col("log_time"))},
            **window_args,
        )
        .filter("NOT on_sale")
        .selectExpr("item_key", "log_time AS off_sale_from", "back_on_sale")
    )
    lines = basket_lines.groupBy(*ENTRY_ASOF_COLUMNS.values()).agg(
        F.sum("item_count").alias("units")
    )
    timelines = {"gap": Timeline(gaps, "off_sale_from", "back_on_sale")}
    lines_in_gaps = (
        asof_join(lines, timelines, slices=slices, **ENTRY_ASOF_COLUMNS)
        .filter("gap IS NOT NULL")
        .select("item_key", "gap.*", "order_id", "units")
    )
    return (
        lines_in_gaps.unionByName(gaps, allowMissingColumns=True)
        .groupBy(*gaps.columns)
        .agg(count("order_id").alias("orders"), total("units", "bigint").alias("units"))
    )


def _monthly_parts(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Clip each version to the calendar range and split it into non-empty monthly intervals.

    Exploding each version into its months avoids a range join against the calendar.
    """
    clipped = history.selectExpr(
        "*",
        f"greatest(record_valid_from, TIMESTAMP_NTZ '{calendar.first_day}') AS since",
        f"least(record_valid_to, TIMESTAMP_NTZ '{calendar.end}') AS until",
    ).filter("since < until")
    version_months = clipped.withColumn(
        "offset", explode(sequence(lit(0), months_apart("since", "until")))
    ).selectExpr("*", "add_months(trunc(to_date(since), 'month'), offset) AS month")
    return version_months.selectExpr(
        "*",
        "greatest(since, CAST(month AS timestamp_ntz)) AS part_start",
        "least(until, CAST(add_months(month, 1) AS timestamp_ntz)) AS part_end",
    ).filter("part_start < part_end")
