"""As-of join: look up the record that was valid for a key at the time of each event.

Joining on the key and filtering on time compares every event of a key with every one of its
ranges, which is quadratic for a hot key. Instead, events and range starts are unioned and sorted
per key, and each event takes the most recent start. This costs one shuffle and one sort,
regardless of how many timelines are joined.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from larder.functions.keys import identifier_columns, pack_keys, unpack_keys
from larder.functions.times import MAX_TIMESTAMP, timestamp_ntz_literal
from larder.operators.slices import Slices


@dataclass(frozen=True)
class Timeline:
    """Validity ranges per key, with `timestamp_ntz` bounds.

    A null end means the range is open-ended. A range with a later start supersedes earlier ones.
    """

    rows: DataFrame
    start: str
    end: str


def asof_join(
    events: DataFrame,
    timelines: dict[str, Timeline],
    *,
    key: str,
    at: str,
    event_id: str,
    slices: Slices,
    closed: Literal["left", "both"] = "left",
) -> DataFrame:
    """Add one struct column per timeline, holding the row valid at event time `at`, or null.

    With `closed="left"`, range ends are exclusive and each event produces exactly one row. With
    `"both"`, an event on the boundary between two ranges produces a row for each.

    `slices` defines boundaries over (key, at, event_id). Including the id allows many events with
    the same timestamp to be split across slices.
    """
    if closed not in ("left", "both"):
        raise ValueError(f"closed must be 'left' or 'both', not {closed!r}")

    combined = events.withColumns(
        {"_slice": slices.number(events, key, at, event_id), "_is_event": lit(True)}
    )
    for name, timeline in timelines.items():
        range_starts = _range_start_events(name, timeline, key, at, slices)
        combined = combined.unionByName(range_starts, allowMissingColumns=True)
    id_columns = identifier_columns(events)
    combined = pack_keys(combined, *id_columns)

    def latest_range_sql(name: str, frame_end: str) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"last({name}, true) OVER (PARTITION BY {key}, _slice ORDER BY {at} {frame})"

    candidate_exprs = [
        f"{latest_range_sql(name, 'CURRENT ROW')} AS {name}" for name in timelines
    ]
    if closed == "both":
        prior_frame_end = "INTERVAL '0.000001' SECOND PRECEDING"
        candidate_exprs += [
            f"{latest_range_sql(name, prior_frame_end)} AS _prior_{name}"
            for name in timelines
        ]
    matched = combined.selectExpr(
        *events.columns, "_is_event", *candidate_exprs
    ).filter("_is_event")

    for name, timeline in timelines.items():
        match_sql = f"if({name}.{timeline.end} <= {at}, NULL, {name})"
        if closed == "both":
            prior_match_sql = (
                f"if(_prior_{name}.{timeline.end} = {at}, _prior_{name}, NULL)"
            )
            match_sql = (
                f"explode_outer(array_compact(array({prior_match_sql}, {match_sql})))"
            )
        matched = matched.withColumn(name, expr(match_sql))
    return unpack_keys(matched, *id_columns).selectExpr(*events.columns, *timelines)


def _range_start_events(
    name: str, timeline: Timeline, key: str, at: str, slices: Slices
) -> DataFrame:
    """Emit a start event for each range, replicated to every slice of its key that it overlaps."""
    struct_fields = ", ".join(
        column for column in timeline.rows.columns if column != key
    )
    ranges = timeline.rows.filter(f"{key} IS NOT NULL AND {timeline.start} IS NOT NULL")
    ranges = ranges.withColumn(
        "_until", coalesce(timeline.end, timestamp_ntz_literal(MAX_TIMESTAMP))
    )
    return ranges.select(
        key,
        expr(f"{timeline.start} AS {at}"),
        expr(f"struct({struct_fields}) AS {name}"),
        slices.spanned(ranges, key, timeline.start, "_until").alias("_slice"),
    )
