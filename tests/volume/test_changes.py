"""Tests for pruning unchanged rows before diffing two snapshots."""

from larder.operators.changes import prune_unchanged_rows, diff_rows
from tests.support.compare import sorted_tuples
from tests.support.rows import make_df

COLUMNS = {"id": "int", "first": "string", "second": "string"}


def test_prunes_only_keys_with_one_identical_row_per_side(spark):
    common_rows = [(1, "a", "b"), (2, "a", "b"), (None, "a", "b")]
    old_df = make_df(
        spark, COLUMNS, [*common_rows, (2, "c", "d"), (3, "a", None), (4, "a", "b")]
    )
    new_df = make_df(
        spark, COLUMNS, [*common_rows, (3, None, "a"), (5, "a", "b"), (5, "a", "b")]
    )
    pruned_dfs = prune_unchanged_rows(old_df, new_df, "id")
    assert [df.count() for df in pruned_dfs] == [5, 5]
    actual_df, expected_df = (
        diff_rows(*dfs, "id") for dfs in (pruned_dfs, (old_df, new_df))
    )
    assert sorted_tuples(actual_df, "id", "action") == sorted_tuples(
        expected_df, "id", "action"
    )
