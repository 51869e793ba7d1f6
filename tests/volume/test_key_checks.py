"""Tests that key validation is exact without shuffling every key as a string."""

from dataclasses import replace

from larder.operators.lookup import BROADCAST_SETTING
from larder.operators.repeats import candidate_duplicate_rows
from tests.support.compare import sorted_tuples
from tests.support.traffic import SALES, make_sales_df, shuffled_bytes


def create_sales_with_invalid_keys(spark):
    """Return 20,000 sales plus a duplicate of the first and one row with a null key."""
    null_key_df = make_sales_df(spark, 1).selectExpr("NULL AS sale_id", "sold_at")
    return (
        make_sales_df(spark, 20_000).union(make_sales_df(spark, 1)).union(null_key_df)
    )


def test_detects_null_and_duplicate_keys_by_hash(spark):
    candidates_df = candidate_duplicate_rows(
        create_sales_with_invalid_keys(spark), "sale_id"
    )
    assert shuffled_bytes(spark, candidates_df.collect) < 20 * 20_000
    assert sorted_tuples(
        candidates_df.selectExpr("count(*)", "count(DISTINCT sale_id)")
    ) == [(3, 1)]


def test_reporting_few_violations_shuffles_mostly_hashes(spark):
    violations_df = SALES.key_violations(create_sales_with_invalid_keys(spark))
    assert shuffled_bytes(spark, violations_df.collect) < 20 * 20_000
    assert sorted_tuples(violations_df, "row_count") == [(1,), (2,)]


def test_reporting_many_violations_shuffles_packed_keys(spark, setting):
    setting(BROADCAST_SETTING, "-1")
    violations_df = SALES.key_violations(
        make_sales_df(spark, 20_000).selectExpr("*", "explode(array(1, 2))")
    )
    assert shuffled_bytes(spark, violations_df.collect) < 30 * 20_000
    assert (
        violations_df.filter("row_count = 2 AND length(key_value) = 32").count()
        == 20_000
    )


def test_write_with_valid_keys_shuffles_only_hashes(spark, warehouse):
    table = replace(SALES, month_of=None)
    sales_df = make_sales_df(spark, 20_000)
    assert (
        shuffled_bytes(spark, lambda: warehouse.replace(table, sales_df)) < 20 * 20_000
    )
