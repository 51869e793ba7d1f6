"""Tests for the file layout and on-disk size of stored tables."""

from itertools import pairwise
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests.support.traffic import SALES, make_sales_df


def test_files_in_large_partition_have_disjoint_time_ranges(spark, warehouse, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    stored_df = warehouse.replace(
        SALES, make_sales_df(spark, 20_000).repartition(8, "sale_id")
    )
    file_stats_df = stored_df.groupBy(input_file_name()).agg(
        F.min("sold_at"), F.max("sold_at")
    )
    time_ranges = sorted((start, end) for _, start, end in file_stats_df.collect())
    assert len(time_ranges) > 1
    assert all(
        prev_end < next_start
        for (_, prev_end), (next_start, _) in pairwise(time_ranges)
    )


def test_stored_keys_are_smaller_than_raw_strings(spark, warehouse):
    warehouse.replace(SALES, make_sales_df(spark, 20_000))
    files = Path(warehouse.root).rglob("*.parquet")
    assert sum(file.stat().st_size for file in files) < 25 * 20_000
