"""Audits of high-water mark incremental loads: skipped purchases and unclosed SCD versions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    when,
)

from larder.functions.evaluation import with_pushdown_barrier
from larder.functions.times import MAX_TIMESTAMP, timestamp_ntz_literal, parse_timestamp
from larder.models.items import version_slices
from larder.operators.lookup import Lookup
from larder.operators.running import max_before, with_running_measures
from larder.operators.stack import union_all
from larder.session import materialize
from larder.sources.feeds import ITEM_LOGS, PURCHASE_LOGS, Feeds, state_digest

# Bucket upper bounds: no delay, 1 hour, 6 hours, 1 day, 7 days, 30 days and 90 days.
DELAY_LIMITS_HOURS = (0, 1, 6, 24, 168, 720, 2160)


def skipped_purchases(
    staged_orders: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return the purchase rows that loads at `cutoffs`, plus a final load, would never write.

    A run's high-water mark is the latest order time that arrived before the previous cutoff, since
    that row is always written. Skipped rows can therefore be found without replaying the loads.
    `order_missing` is true if no other row of the same purchase was loaded either.
    """
    order_time = with_pushdown_barrier(col("time_order_received_utc")).alias(
        "order_time"
    )
    orders = staged_orders.select("purchase_key", "arrived_at", order_time)
    before_cutoffs = [
        col("arrived_at") < timestamp_ntz_literal(cutoff) for cutoff in cutoffs
    ]
    watermarks = orders.select(
        [F.max(when(cond, col("order_time"))) for cond in before_cutoffs]
    ).first()
    run_no = sum(((~cond).cast("int") for cond in before_cutoffs), start=lit(1))
    watermark = element_at(
        array(*[timestamp_ntz_literal(watermark) for watermark in (None, *watermarks)]),
        run_no,
    )
    classified = orders.select(
        "*", run_no.alias("run_no"), watermark.alias("high_water_mark")
    ).selectExpr(
        "*",
        """CASE WHEN high_water_mark IS NULL OR order_time > high_water_mark THEN NULL
                WHEN order_time IS NULL THEN 'no_time'
                WHEN order_time = high_water_mark THEN 'same_instant'
                ELSE 'late' END AS reason""",
    )
    affected_purchases = (
        classified.groupBy("purchase_key")
        .agg(
            expr("count(reason) AS skipped"),
            expr("count(reason) = count(*) AS order_missing"),
        )
        .filter("skipped > 0")
        .drop("skipped")
    )
    skipped = materialize(
        classified.filter("reason IS NOT NULL")
        .select(
            "purchase_key",
            "arrived_at",
            "run_no",
            "high_water_mark",
            "order_time",
            "reason",
        )
        .distinct()
    )
    return Lookup(affected_purchases, "purchase_key").joined_to(skipped)


def arrival_delays(
    feeds: Feeds, limits_hours: Sequence[int] = DELAY_LIMITS_HOURS
) -> DataFrame:
    """Bucket each feed's delays from event time to first arrival, for sizing a lookback window.

    Duplicates and unchanged resends need no lookback, so each distinct state is counted once, under
    the smallest of `limits_hours` that covers its delay, or under null if none does.
    `share_arrived` is the cumulative share up to that limit. An event time after arrival indicates
    clock skew rather than delay, so those states are counted in a separate `dated_ahead` row.
    States without a parseable event time are excluded.
    """
    delays = union_all(
        feeds[feed]
        .groupBy(lit(feed.name).alias("feed"), state_digest(feed).alias("state"))
        .agg(F.min(col("arrived_at") - parse_timestamp(feed.time)).alias("delay"))
        for feed in (ITEM_LOGS, PURCHASE_LOGS)
    )
    bucket_cases = " ".join(
        f"WHEN delay <= INTERVAL {n} HOURS THEN {n}" for n in sorted(limits_hours)
    )
    window = Window.partitionBy("feed", "dated_ahead")
    running_total = F.sum("states").over(window.orderBy(asc_nulls_last("within_hours")))
    cumulative_share = when(
        ~col("dated_ahead"), running_total / F.sum("states").over(window)
    )
    return (
        delays.filter("delay IS NOT NULL")
        .withColumn("dated_ahead", expr("delay < INTERVAL 0 HOURS"))
        .withColumn(
            "within_hours", expr(f"CASE WHEN dated_ahead THEN NULL {bucket_cases} END")
        )
        .groupBy("feed", "dated_ahead", "within_hours")
        .agg(expr("count(*) AS states"))
        .withColumn("share_arrived", cumulative_share)
    )


def overlapping_versions(history: DataFrame) -> DataFrame:
    """Return the items in a stored history whose versions have overlapping validity intervals."""
    version_starts = history.groupBy("item_key", "record_valid_from").agg(
        expr("count(*) AS versions"),
        expr("count_if(record_valid_to IS NULL) AS open_versions"),
        F.max(coalesce("record_valid_to", timestamp_ntz_literal(MAX_TIMESTAMP))).alias(
            "lasts_until"
        ),
    )
    with_prior_max_end = with_running_measures(
        version_starts,
        "item_key",
        ["record_valid_from"],
        version_slices(history),
        {"taken_until": max_before(col("lasts_until"))},
    )
    overlap_filter = "FILTER (WHERE taken_until > record_valid_from)"
    return (
        with_prior_max_end.groupBy("item_key")
        .agg(
            expr("sum(versions) AS versions"),
            expr("sum(open_versions) AS open_versions"),
            expr(f"sum(versions) {overlap_filter} AS overlapping_versions"),
            expr(f"min(record_valid_from) {overlap_filter} AS first_overlap"),
        )
        .filter("overlapping_versions > 0")
    )
