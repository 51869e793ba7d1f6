"""Row-level change detection between two snapshots of a keyed table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when, xxhash64

from larder.operators.lookup import prefilter_by_keys
from larder.session import materialize


def diff_rows(
    old: DataFrame,
    new: DataFrame,
    key: str,
    tolerances: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return one row per changed key, with an `action` of `insert`, `update` or `delete`.

    The `old` and `new` structs hold the two versions of the row. Comparisons are null-safe, and
    `tolerances` maps column names to relative tolerances.
    """
    row_struct = f"struct({', '.join(old.columns)})"
    return (
        old.selectExpr(key, f"{row_struct} AS old")
        .join(new.selectExpr(key, f"{row_struct} AS new"), key, "full")
        .filter(any_column_differs_sql(old.columns, tolerances or {}))
        .selectExpr(
            key,
            """CASE WHEN old IS NULL THEN 'insert'
                    WHEN new IS NULL THEN 'delete'
                    ELSE 'update' END AS action""",
            "old",
            "new",
        )
    )


def prune_unchanged_rows(
    old: DataFrame, new: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Drop most unchanged rows from both snapshots so that `diff_rows` doesn't shuffle them.

    Only 64-bit hashes of each key and row are shuffled here. A key is dropped if it has one row on
    each side and the row hashes match. Both snapshots must be cheap to rescan.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(
        *[part for name in old.columns for part in (isnull(name), col(name))]
    )
    row_hash = when(isnotnull(key), row_hash).alias("content")
    old, new = (df.withColumn("_key", xxhash64(key)) for df in (old, new))
    is_unchanged = """count(*) = 2 AND count(content) = 2 AND count_if(is_new) = 1
                 AND min(content) = max(content)"""
    candidate_keys = materialize(
        old.select("_key", row_hash, lit(False).alias("is_new"))
        .union(new.select("_key", row_hash, lit(True)))
        .repartition("_key")
        .groupBy("_key")
        .agg(expr(is_unchanged).alias("is_same"))
        .filter("NOT is_same")
        .select("_key")
    )
    return prefilter_by_keys(old, candidate_keys).drop("_key"), prefilter_by_keys(
        new, candidate_keys
    ).drop("_key")


def any_column_differs_sql(
    columns: Iterable[str], tolerances: Mapping[str, float]
) -> str:
    """Build a SQL predicate for whether the `old` and `new` structs differ in any of `columns`."""
    return f"NOT ({' AND '.join(_column_matches_sql(column, tolerances.get(column)) for column in columns)})"


def _column_matches_sql(column: str, tolerance: float | None) -> str:
    old_col = f"old.{column}"
    new_col = f"new.{column}"
    if tolerance is None:
        return f"{old_col} <=> {new_col}"
    within_tolerance = f"abs({old_col} - {new_col}) <= {tolerance} * greatest(abs({old_col}), abs({new_col}))"
    return f"coalesce({within_tolerance}, {old_col} <=> {new_col})"
