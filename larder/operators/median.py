"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, struct
from pyspark.sql.types import DecimalType


def exact_median(
    df: DataFrame, key_cols: Sequence[str], value_col: str, weight: str
) -> DataFrame:
    """Compute the `median` of a decimal column per group, with `weight` as each row's frequency.

    Spark's built-in `median` holds all of a group's values in one task's memory. This builds a
    histogram instead and splits it into bands by leading digits. A value's rank is its rank within
    its band plus the sizes of the lower bands, so for ten digits no window exceeds 200,000 rows.
    Groups with only null values are omitted.
    """
    dtype = df.schema[value_col].dataType
    band_width = 10 ** (dtype.precision // 2 - dtype.scale)
    histogram = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*key_cols, value_col)
        .agg(F.sum(weight).alias("_count"))
        .withColumn("_band", expr(f"floor({value_col} / {band_width})"))
    )
    group_window = Window.partitionBy(*key_cols)
    median_bands = (
        histogram.groupBy(*key_cols, "_band")
        .agg(F.sum("_count").alias("_size"))
        .withColumns(
            {
                "_below": F.sum("_size").over(group_window.orderBy("_band"))
                - col("_size"),
                "_half": F.sum("_size").over(group_window) / 2,
            }
        )
        .filter("_half BETWEEN _below AND _below + _size")
        .select(struct(*key_cols, "_band").alias("_group_band"), "_below", "_half")
    )
    # Average the one or two values whose cumulative count range includes the midpoint.
    running_count = F.sum("_count").over(
        Window.partitionBy("_group_band").orderBy(value_col)
    )
    return (
        histogram.withColumn("_group_band", struct(*key_cols, "_band"))
        .join(median_bands, "_group_band")
        .withColumn("_last", col("_below") + running_count)
        .filter("_half BETWEEN _last - _count AND _last")
        .groupBy(*key_cols)
        .agg(
            avg(value_col)
            .cast(DecimalType(dtype.precision + 1, dtype.scale + 1))
            .alias("median")
        )
    )
