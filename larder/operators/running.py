"""Skew-tolerant lead/lag values and running aggregates over each key's ordered rows.

Each measure is computed within a slice (see `slices`) and then combined with the carryover from
the key's other slices. The carryover is the same window function applied to per-slice summaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from larder.operators.latest import latest_per_key
from larder.operators.slices import Slices


@dataclass(frozen=True)
class WindowMeasure:
    """A window function in three steps: scan rows, summarise each slice, combine the results."""

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    complete: Callable[[Column, Column], Column]


def lead_value(value: Column) -> WindowMeasure:
    """Build a measure for the next row's value (must be non-null); null on the key's last row."""
    return WindowMeasure(
        value,
        scan=lambda col, window: lead(col).over(window),
        summarise=min_by,
        complete=coalesce,
    )


def last_non_null_before(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null value in the preceding rows."""
    return WindowMeasure(
        value,
        scan=lambda col, window: last(col, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarise=lambda col, order: max_by(col, when(isnotnull(col), order)),
        complete=coalesce,
    )


def max_before(value: Column) -> WindowMeasure:
    """Build a measure for the maximum over all preceding rows."""
    return WindowMeasure(
        value,
        scan=lambda col, window: F.max(col).over(_preceding_rows_frame(window)),
        summarise=lambda col, order: F.max(col),
        complete=greatest,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Build a measure for the sum over all preceding rows; 0 if there are none."""
    return WindowMeasure(
        value,
        scan=lambda col, window: coalesce(
            F.sum(col).over(_preceding_rows_frame(window)), lit(0)
        ),
        summarise=lambda col, order: F.sum(col),
        complete=lambda partial_sum, carryover: partial_sum
        + coalesce(carryover, lit(0)),
    )


def with_running_measures(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    slices: Slices,
    measures: dict[str, WindowMeasure],
    keep_greatest: str | None = None,
) -> DataFrame:
    """Add one column per measure, computed over each key's ordered rows.

    `order` must be unique within a key unless `keep_greatest` names a tiebreaker column. Tied rows
    are then deduplicated, keeping the one with the greatest value in that column.
    """
    sliced = rows.withColumn("_slice", slices.number(rows, key, *order))
    partition_cols = [key, "_slice"] if slices else [key]
    if keep_greatest:
        # Both windows share one shuffle, unless a large group of ties must be reduced before it.
        dedup_input = (
            sliced if slices.piled else slices.distribute(sliced, *partition_cols)
        )
        sliced = latest_per_key(dedup_input, [*partition_cols, *order], [keep_greatest])
    slice_window = Window.partitionBy(*partition_cols).orderBy(*order)
    partials = sliced.withColumns(
        {name: m.scan(m.value, slice_window) for name, m in measures.items()}
    )
    if not slices:
        return partials.drop("_slice")

    # Safe to broadcast: at most two rows per split point, whose count is bounded at any data size.
    carryover = broadcast(
        _compute_slice_carryover(
            sliced.filter(slices.is_cut(key)), key, order, measures
        )
    )
    final_columns = {
        name: m.complete(F.col(name), F.col(f"_carry.{name}"))
        for name, m in measures.items()
    }
    return (
        partials.join(
            carryover, expr(f"{key} <=> _carry_key AND _slice = _carry_slice"), "left"
        )
        .withColumns(final_columns)
        .drop("_slice", *carryover.columns)
    )


def _compute_slice_carryover(
    sliced: DataFrame,
    key: str,
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Return one row per slice with each measure's carryover from the key's other slices."""
    summaries = sliced.groupBy(key, "_slice").agg(
        *[
            m.summarise(m.value, struct(*order)).alias(name)
            for name, m in measures.items()
        ]
    )
    key_window = Window.partitionBy(key).orderBy("_slice")
    carryover = struct(
        *[m.scan(F.col(name), key_window).alias(name) for name, m in measures.items()]
    )
    return summaries.select(key, "_slice", carryover).toDF(
        "_carry_key", "_carry_slice", "_carry"
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
