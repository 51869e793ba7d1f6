"""Range-partition the ordered rows of skewed keys into slices that fit in one task.

A window partitioned by item or customer sends all rows of a key to a single task, and a best
seller or a guest account can make up a third of a table. Salting does not help, because the rows
must stay in order. Such keys are split into consecutive *slices* instead, and windows are
partitioned by key and slice. Other keys are not split and incur no overhead.

Split points come from a sample. They affect only which task gets a row: every row is processed,
and any set of split points gives the same results.
"""

import json
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    create_map,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)

from larder.session import shuffle_partitions

SLICE_ROWS_SETTING = "spark.larder.minSliceRows"
DEFAULT_SLICE_ROWS = 25_000
SAMPLES_PER_SLICE = 20
SLICES_PER_PARTITION = 4
MAX_SLICES = 20_000


@dataclass(frozen=True)
class Slices:
    """Split points for skewed keys.

    A *position* is a key followed by its sort columns. Each split point in `cuts` is a position,
    stored as a JSON object with the fields `c0`, `c1`, ..., so the same split points apply to
    tables with different column names. `piled` is true if a single position has roughly a full
    slice of rows or more, which cannot be split. `tasks` is the target parallelism for the row
    count.
    """

    cuts: frozenset[str] = frozenset()
    piled: bool = False
    tasks: int | None = None

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def __or__(self, other: "Slices") -> "Slices":
        return Slices(self.cuts | other.cuts, self.piled or other.piled)

    def distribute(self, df: DataFrame, *columns: str) -> DataFrame:
        """Repartition by `columns`, with a partition count based on the row count.

        By default Spark sizes partitions by bytes, which can coalesce a whole timeline into one
        task when it is unioned with a larger branch.
        """
        return (
            df.repartition(self.tasks, *columns)
            if self.tasks
            else df.repartition(*columns)
        )

    def is_cut(self, key: str) -> Column:
        """Return whether the row's key has more than one slice."""
        return null_safe_isin(key, {json.loads(split).get("c0") for split in self.cuts})

    def count(self, key: str) -> Column:
        """Return the number of slices for the row's key."""
        splits_per_key = Counter(json.loads(split).get("c0") for split in self.cuts)
        split_count = when(isnull(key), splits_per_key.pop(None, 0))
        if splits_per_key:
            count_map = create_map(
                *[lit(x) for entry in splits_per_key.items() for x in entry]
            )
            split_count = split_count.when(self.is_cut(key), count_map[col(key)])
        return split_count.otherwise(0) + 1

    def number(self, df: DataFrame, *position_cols: str) -> Column:
        """Return each row's slice index, which is non-decreasing in position within a key."""
        return self._cuts_below(df, position_cols, or_at=True)

    def spanned(self, df: DataFrame, key: str, start: str, end: str) -> Column:
        """Explode a range over the first sort column into one row per slice it overlaps."""
        if not self.cuts:
            return lit(0)
        first_slice = self._cuts_below(df, (key, start), or_at=False)
        last_slice = self._cuts_below(df, (key, end), or_at=True)
        return explode(sequence(first_slice, greatest(first_slice, last_slice)))

    def _cuts_below(
        self, df: DataFrame, position_cols: tuple[str, ...], or_at: bool
    ) -> Column:
        """Count the split points before a position (inclusive if `or_at`) by binary search."""
        if not self.cuts:
            return lit(0)
        dtypes = dict(df.dtypes)
        fields = ", ".join(
            f"c{index}: {dtypes[name]}" for index, name in enumerate(position_cols)
        )
        splits_json = lit(f"[{','.join(sorted(self.cuts))}]")
        splits = sort_array(from_json(splits_json, f"array<struct<{fields}>>"))
        target = struct(
            *[col(name).alias(f"c{index}") for index, name in enumerate(position_cols)]
        )

        def advance_search(offset: Column, step: Column) -> Column:
            split = get(splits, offset + step - 1)
            return when(
                split <= target if or_at else split < target, offset + step
            ).otherwise(offset)

        steps = [1 << power for power in reversed(range(len(self.cuts).bit_length()))]
        split_count = aggregate(lit(steps), lit(0), advance_search)
        return when(self.is_cut(position_cols[0]), split_count).otherwise(0)


def plan_slices(
    source: DataFrame, select_positions: Callable[[DataFrame], DataFrame]
) -> Slices:
    """Detect skewed keys and choose their split points.

    `select_positions` maps rows of `source` to positions. It runs only on a sample of bounded
    size, so `source` should be a plain scan with all parsing left to `select_positions`.

    The target slice size is a fraction of an average shuffle partition, but at least
    `spark.larder.minSliceRows` rows. The number of split points therefore stays bounded.
    """
    sample = _draw_sample(source)
    if sample is None:
        return Slices()

    sampled_positions = select_positions(sample.rows)
    key, *order_cols = fields = [
        f"c{index}" for index in range(len(sampled_positions.columns))
    ]
    position_json = to_json(
        struct(*fields), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    split_rows = (
        sampled_positions.toDF(*fields)
        .withColumn(
            "place", row_number().over(Window.partitionBy(key).orderBy(*order_cols))
        )
        .filter(f"place % {sample.per_slice} = 0")
        .select(position_json)
        .collect()
    )
    splits = frozenset(split for (split,) in split_rows)
    return Slices(splits, piled=len(splits) < len(split_rows), tasks=sample.tasks)


def find_skewed_keys(source: DataFrame, key: str) -> set:
    """Return keys with roughly a full slice of rows or more. The slice count bounds their number."""
    sample = _draw_sample(source)
    if sample is None:
        return set()
    skewed_counts = (
        sample.rows.groupBy(key).count().filter(col("count") >= sample.per_slice)
    )
    return {value for value, _ in skewed_counts.collect()}


def null_safe_isin(key: str, values: set) -> Column:
    """Test whether a column is in `values`, which may include None. The result is never null."""
    in_values = col(key).isin(sorted(values - {None}))
    return isnull(key) | in_values if None in values else isnotnull(key) & in_values


class _Sample(NamedTuple):
    rows: DataFrame
    per_slice: int
    tasks: int


def _draw_sample(source: DataFrame) -> _Sample | None:
    """Sample a few rows per slice from `source`, or return None if it fits in one slice."""
    spark = source.sparkSession
    min_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    row_count = source.count()
    if row_count <= min_rows:
        return None

    num_partitions = shuffle_partitions(spark)
    slice_size = max(
        min_rows, row_count // min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    )
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_size)
    num_tasks = min(num_partitions, ceil(row_count / min_rows))
    return _Sample(
        source.sample(samples_per_slice / slice_size, seed=0),
        samples_per_slice,
        num_tasks,
    )
