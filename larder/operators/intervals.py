"""Join and merge inclusive, possibly overlapping date ranges."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from larder.operators.lookup import materialize_lookup
from larder.operators.slices import Slices

WEEKS_IN_CYCLE = 256


def interval_join(
    points: DataFrame,
    ranges: DataFrame,
    *,
    key: str,
    at: str,
    start: str,
    end: str,
    how: Literal["inner", "left"] = "inner",
    slices: Slices = Slices(),
) -> DataFrame:
    """Join each point to every range with the same key where `start <= at <= end`.

    The week is added to the join key, so a point is compared only with nearby ranges and a hot key
    is spread across tasks. Week buckets wrap around after about five years, which bounds the
    replication of a range that ends in the far future. The exact dates still determine the match.

    One week of a best seller can still be too large for one task, so keys split in `slices` are
    salted: their points are hashed into one bucket per slice and their ranges replicated to each.
    """
    first_week = _week_index_sql(start)
    last_week = _week_index_sql(end)
    weeks = f"sequence({first_week}, least({last_week}, {first_week} + {WEEKS_IN_CYCLE - 1}))"
    exploded_ranges = (
        ranges.filter(f"{start} <= {end}")
        .withColumnRenamed(key, "_range_key")
        .withColumn("_week", expr(f"explode({weeks})"))
    )
    condition = expr(
        f"{key} = _range_key"
        f" AND pmod({_week_index_sql(at)}, {WEEKS_IN_CYCLE}) = pmod(_week, {WEEKS_IN_CYCLE})"
        f" AND {at} >= {start} AND {at} <= {end}"
    )
    if slices:
        points = points.withColumn(
            "_group", pmod(F.hash(*points.columns), slices.count(key))
        )
        salts = sequence(lit(0), slices.count("_range_key") - 1)
        exploded_ranges = exploded_ranges.withColumn("_range_group", explode(salts))
        condition &= expr("_group = _range_group")
    return points.join(exploded_ranges, condition, how).drop(
        "_range_key", "_week", "_group", "_range_group"
    )


def with_period_start(
    ranges: DataFrame, *, key: str, start: str, end: str
) -> DataFrame:
    """Add `period_start`, the first day of the range's contiguous period (gaps and islands).

    Aggregate to one row per key and start first. A key then has at most one row per date, so its
    window partition fits in one task.
    """
    window = Window.partitionBy(key).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_period_start = coalesce(datediff(start, previous_max_end) > 1, lit(True))
    return ranges.withColumn(
        "period_start", when(is_period_start, col(start))
    ).withColumn("period_start", F.max("period_start").over(window))


def with_overlap_count(
    ranges: DataFrame, *, key: str, start: str, end: str, name: str
) -> DataFrame:
    """Add column `name` with the number of other ranges of the same key that overlap each range.

    Counts the ranges that start by its end and subtracts those that end before its start, avoiding
    a pairwise self-join. The running counts have one row per key and date. Ranges must not be empty.
    """
    window = Window.partitionBy(key).orderBy("day")
    running_counts = materialize_lookup(
        ranges.selectExpr(
            key, f"stack(2, {start}, 1, 0, {end}, 0, 1) AS (day, starts, ends)"
        )
        .groupBy(key, "day")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .select(
            key,
            "day",
            F.sum("starts").over(window).alias("_started"),
            (F.sum("ends").over(window) - col("ends")).alias("_ended_before"),
        )
    )
    return (
        ranges.join(
            running_counts.selectExpr(key, f"day AS {end}", "_started"), [key, end]
        )
        .join(
            running_counts.selectExpr(key, f"day AS {start}", "_ended_before"),
            [key, start],
        )
        .selectExpr(*ranges.columns, f"_started - _ended_before - 1 AS {name}")
    )


def _week_index_sql(date_col: str) -> str:
    return f"(unix_date({date_col}) div 7)"
