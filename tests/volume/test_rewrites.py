"""Tests that upserts shuffle the changed rows rather than the whole table."""

from larder.operators.lookup import (
    BROADCAST_SETTING,
    prefilter_by_keys,
    excluded_by_prefilter,
)
from tests.support.compare import sorted_tuples
from tests.support.traffic import SALES, make_sales_df, shuffled_bytes


def test_prefilter_stays_selective_far_above_broadcast_threshold(spark, setting):
    setting(BROADCAST_SETTING, "1k")
    table_df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10)
    candidate_count = prefilter_by_keys(table_df, keys_df).count()
    assert 10_000 <= candidate_count < 10_100
    assert (
        excluded_by_prefilter(table_df, keys_df).filter("id % 10 != 0").count()
        == 100_000 - candidate_count
    )


def test_unchanged_rows_in_rewritten_files_are_not_shuffled(spark, warehouse, setting):
    def make_sales_with_note(step: int, note_expr: str):
        return make_sales_df(spark, 20_000, step).selectExpr(
            "*", f"{note_expr} AS note"
        )

    setting(BROADCAST_SETTING, "1k")
    table = SALES.with_columns({"note": "string"})
    warehouse.replace(table, make_sales_with_note(1, "sha2(sale_id, 512)"))
    assert (
        shuffled_bytes(
            spark, lambda: warehouse.upsert(table, make_sales_with_note(100, "''"))
        )
        < 80 * 20_000
    )
    length_counts_df = (
        warehouse.read(table)
        .selectExpr("length(note) AS length")
        .groupBy("length")
        .count()
    )
    assert sorted(sorted_tuples(length_counts_df)) == [(0, 200), (128, 19_800)]
