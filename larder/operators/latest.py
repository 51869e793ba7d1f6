"""Top-N and latest-record selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in `rank_col`.

    Spark applies this limit both before and after the shuffle, so each input partition shuffles
    at most `n` rows per key, regardless of skew.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {n}")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by `recency_cols` descending with nulls last."""
    return top_per_key(
        df, key_cols, [desc(name) for name in recency_cols], 1, "_rank"
    ).drop("_rank")
