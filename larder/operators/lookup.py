"""Join a large, possibly skewed table to a derived table of unknown size."""

import re
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
)

from larder.operators.slices import null_safe_isin, find_skewed_keys
from larder.session import materialize

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
# Broadcast size of a row with two numeric columns, and the minimum size assumed for any row.
SMALL_ROW_BYTES = 16
# Enough for a few million keys. Only non-empty blocks are broadcast.
MIN_BLOOM_FILTER_BLOCKS = 1 << 19

JoinType = Literal["inner", "left"]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get(BROADCAST_SETTING).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def json_bytes(*columns: str) -> Column:
    """Return an aggregate expression for the total size of the columns as JSON, in bytes."""
    return coalesce(F.sum(octet_length(to_json(struct(*columns)))), lit(0))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check the JSON size of `rows` against the broadcast threshold; Spark only estimates sizes."""
    limit = broadcast_limit(rows.sparkSession)
    return limit >= 0 and rows.select(json_bytes("*")).first()[0] <= limit


def with_join_hint(rows: DataFrame) -> DataFrame:
    """Add a join strategy hint to the smaller side of a join, which should be cheap to re-read.

    It is broadcast only if its measured size is within the threshold. Otherwise a sort-merge join
    shuffles both sides, and adaptive query execution splits the skewed partitions.
    """
    return broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Like `with_join_hint`, but checkpoint an expensive DataFrame first so it is computed once.

    The checkpoint also enables skew join handling. Spark splits skewed partitions only in joins
    that read directly from two shuffles, which an aggregate on the join key would prevent.
    """
    rows = materialize(rows)
    return broadcast(rows) if _checkpoint_fits(rows) else rows.hint("merge")


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows of `df` that match `keys`, plus a few false positives.

    When a batch has too many keys to broadcast, this still keeps most of a large table out of the
    shuffle. It broadcasts a blocked Bloom filter of at most 8 MB, or the session's limit if higher.
    """
    return _apply_bloom_filter(df, keys, "semi") if _can_prefilter(df) else df


def excluded_by_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` that `prefilter_by_keys` drops. None of them matches `keys`."""
    return _apply_bloom_filter(df, keys, "anti") if _can_prefilter(df) else df.limit(0)


class Lookup:
    """A derived lookup table with few rows per key, for joining to skewed stored tables.

    If the lookup is too large to broadcast, only its rows for the table's skewed keys are
    broadcast; the number of such keys is bounded. Table rows with those keys avoid the shuffle,
    and the rest are shuffled. An inner join first filters out most unmatched rows.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.rows = materialize(rows)
        self._key = key
        self._is_small = _checkpoint_fits(self.rows)

    def joined_to(self, df: DataFrame, how: JoinType = "inner") -> DataFrame:
        """Join the lookup's columns onto `df`, which must be cheap to re-read."""
        if self._is_small:
            return df.join(broadcast(self.rows), self._key, how)
        skewed_keys = find_skewed_keys(df, self._key)
        if how == "inner":
            key = (
                col(self._key).try_cast(df.schema[self._key].dataType).alias(self._key)
            )
            df = prefilter_by_keys(df, self.rows.select(key))
        if not skewed_keys:
            return df.join(self.rows.hint("merge"), self._key, how)
        is_skewed = null_safe_isin(self._key, skewed_keys)
        skewed = df.filter(is_skewed).join(
            broadcast(self.rows.filter(is_skewed)), self._key, how
        )
        return skewed.union(
            df.filter(~is_skewed).join(self.rows.hint("merge"), self._key, how)
        )

    def joined_to_derived(self, rows: DataFrame, how: JoinType = "inner") -> DataFrame:
        """Like `joined_to`, but checkpoint an expensive input if it will be read repeatedly."""
        return self.joined_to(rows if self._is_small else materialize(rows), how)


def _can_prefilter(df: DataFrame) -> bool:
    return broadcast_limit(df.sparkSession) >= SMALL_ROW_BYTES


def _apply_bloom_filter(
    df: DataFrame, keys: DataFrame, how: Literal["semi", "anti"]
) -> DataFrame:
    num_blocks = max(
        broadcast_limit(df.sparkSession) // SMALL_ROW_BYTES, MIN_BLOOM_FILTER_BLOCKS
    )
    digest = f"xxhash64({', '.join(keys.columns)})"
    block = f"pmod({digest}, {num_blocks})"
    mask = " | ".join(
        f"shiftleft(1L, int(({digest} >> {shift}) & 63))" for shift in (40, 46, 52, 58)
    )
    bloom_filter = keys.groupBy(expr(f"{block} AS _block")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = expr(f"{block} = _block AND (~_bits & ({mask})) = 0")
    return df.join(broadcast(bloom_filter), might_contain, how)


def _checkpoint_fits(rows: DataFrame) -> bool:
    """Like `fits_broadcast`, but in a single task that stops once there are too many rows to fit."""
    limit = broadcast_limit(rows.sparkSession)
    if limit < 0:
        return False
    head = rows.coalesce(1).limit(limit // SMALL_ROW_BYTES + 1)
    return (
        max(head.select(json_bytes("*"), count("*") * SMALL_ROW_BYTES).first()) <= limit
    )
