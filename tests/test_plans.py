"""Tests for the physical plans of queries that must scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from larder.models.star import Star
from larder.plans.build import build_core_only, build_warehouse
from larder.queries import QUERIES
from larder.sources.csv_files import (
    validate_lines,
    loadable_records,
    read_line_table,
    records_and_rejects,
)
from larder.sources.feeds import PURCHASE_LOGS, Feeds


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_order_fact_prunes_basket_column_and_partially_deduplicates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(Star.in_folder(spark, sample_dir).order_fact)
    assert "item_basket_description" not in plan
    assert "row_number(), 1, Partial" in plan
    assert count_plan_nodes(plan, "Exchange") == 1


def test_item_history_parses_shuffles_and_sorts_once(spark, sample_dir, plan_of):
    plan = plan_of(Star.in_folder(spark, sample_dir).item_history)
    # The second parse is a fallback: `coalesce` evaluates it only for rows where the first fails.
    assert (
        plan.count("parseJson")
        == 2 * len(re.findall(r"coalesce\([^,]*parseJson", plan))
        == 2
    )
    assert count_plan_nodes(plan, "Exchange") == count_plan_nodes(plan, "Sort") == 1


def test_order_item_fact_scans_and_parses_purchases_once(
    strained_spark, sample_dir, plan_of
):
    plan = plan_of(Star.in_folder(strained_spark, sample_dir).order_item_fact)
    assert plan.count("purchase_logs.parquet") == 1
    assert len(re.findall(r"parseJson\(concat\(\[, basket_items", plan)) == 1
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|EvalPython", plan)


def test_json_check_parses_each_document_once(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["check_json_documents"](spark, sample_dir))
    assert plan.count("parseJson(concat([, payload") == 1
    assert plan.count("parseJson(concat([, item_basket_description") == 1


def test_csv_line_is_split_once(spark, sample_dir, plan_of):
    validated_df = validate_lines(
        read_line_table(spark, sample_dir, PURCHASE_LOGS), PURCHASE_LOGS
    )
    assert (
        plan_of(loadable_records(validated_df, PURCHASE_LOGS)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_logs_are_filtered_to_top_items_before_parsing(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["top_items_per_month"](spark, sample_dir))
    assert plan.index("Join type: Inner") < plan.index("parseJson")


def test_records_and_rejects_do_not_reparse_csv_lines(spark, sample_dir, plan_of):
    lines_df = read_line_table(spark, sample_dir, PURCHASE_LOGS)
    for result_df in records_and_rejects(lines_df, PURCHASE_LOGS):
        assert "regexp_extract_all" not in plan_of(result_df)


@pytest.mark.parametrize("build", [build_warehouse, build_core_only])
def test_full_build_deduplicates_orders_and_parses_each_feed_once(
    spark, warehouse, messy_dir, plan_of, monkeypatch, build
):
    materialized_dfs = []

    def spy_on_action(cls: type, method_name: str, get_df) -> None:
        action = getattr(cls, method_name)

        def record_call(self, *args):
            materialized_dfs.append(get_df(self).select("*"))
            return action(self, *args)

        monkeypatch.setattr(cls, method_name, record_call)

    spy_on_action(type(spark.range(0)), "checkpoint", lambda df: df)
    spy_on_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    build(warehouse, Feeds.in_folder(spark, messy_dir))
    plans = "".join(map(plan_of, materialized_dfs))
    assert len(re.findall(r"\[order_id#\d+\], .*row_number\(\), 1, Final", plans)) == 1
    assert plans.count("parseJson(concat([, payload") == 1
    assert plans.count("parseJson(concat([, basket_items") == 1


@pytest.mark.parametrize(
    "name",
    ["check_primary_keys", "check_referential_integrity", "migration_differences"],
)
def test_multi_table_checks_do_not_recompute_tables(spark, messy_dir, plan_of, name):
    assert not re.search(
        "purchase_key|payload", plan_of(QUERIES[name](spark, messy_dir))
    )
