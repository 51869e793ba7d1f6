"""Tests for atomic commits, schema and key enforcement, and idempotent batch writes."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from larder.operators.lookup import BROADCAST_SETTING
from larder.session import shared_folder
from larder.storage.files import Folder
from larder.storage.table import LOAD_TIME, RUN_NO, KeyViolation, SchemaMismatch, Table
from larder.storage.warehouse import Batch
from tests.support.compare import sorted_tuples
from tests.support.crashes import Crash, CrashingWarehouse
from tests.support.rows import make_df

STOCK = Table(
    "core",
    "stock",
    {"item": "string", "units": "int"},
    key="item",
    stamped=True,
    incremental=True,
    cluster_by="units",
)
MOVEMENTS = replace(STOCK, name="movements", key=None, cluster_by=None)
SALES = Table(
    "core",
    "sales",
    {"id": "bigint", "sold_at": "timestamp_ntz"},
    key="id",
    month_of="sold_at",
    key_fixes_month=True,
    mark="sold_at",
)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, STOCK.columns, list(values))


def test_reads_are_snapshot_isolated(warehouse, rows):
    snapshot_df = warehouse.replace(STOCK, rows(("a", 1)))
    warehouse.replace(STOCK, snapshot_df.selectExpr("item", "units + 1 AS units"))
    assert sorted_tuples(snapshot_df) == [("a", 1)]
    assert sorted_tuples(warehouse.read(STOCK)) == [("a", 2)]


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.exists(STOCK)
    with pytest.raises(FileNotFoundError, match="core.stock"):
        warehouse.read(STOCK)


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_write_leaves_table_unchanged(warehouse, rows, write):
    warehouse.replace(STOCK, rows(("a", 1), ("b", 1)))
    with pytest.raises(Crash):
        getattr(CrashingWarehouse(warehouse, STOCK), write)(STOCK, rows(("a", 2)))
    assert sorted_tuples(warehouse.read(STOCK)) == [("a", 1), ("b", 1)]


@pytest.mark.parametrize("write", ["replace", "upsert"])
@pytest.mark.parametrize("values", [[("b", 1), ("b", 2)], [(None, 1)]])
def test_rejects_null_and_duplicate_keys(warehouse, rows, write, values):
    warehouse.replace(STOCK, rows(("a", 1)))
    with pytest.raises(KeyViolation):
        getattr(warehouse, write)(STOCK, rows(*values))
    assert sorted_tuples(warehouse.read(STOCK)) == [("a", 1)]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["item"], "units is missing"),
        (["*", "1 AS shelf"], "shelf is not declared"),
        (["item", "bigint(units) AS units"], "units is bigint, not int"),
    ],
)
def test_rejects_schema_mismatch(warehouse, rows, columns, complaint):
    with pytest.raises(SchemaMismatch, match=complaint):
        warehouse.replace(STOCK, rows(("a", 1)).selectExpr(*columns))
    assert not Path(warehouse.root).exists()


def test_schema_change_requires_full_refresh(warehouse, rows):
    warehouse.replace(STOCK, rows(("a", 1)))
    evolved_table = STOCK.with_columns({"shelf": "int"})
    evolved_df = rows(("b", 2)).selectExpr("*", "3 AS shelf")
    for write in (warehouse.append, warehouse.upsert, warehouse.replace):
        with pytest.raises(SchemaMismatch):
            write(evolved_table, evolved_df, batch=Batch("load", 1))
    assert sorted_tuples(warehouse.replace(evolved_table, evolved_df)) == [("b", 2, 3)]


def test_batch_appends_are_idempotent_per_job(warehouse, rows):
    for batch in (
        Batch("in", 1),
        Batch("in", 2),
        Batch("in", 2),
        Batch("in", 1),
        Batch("out", 1),
    ):
        warehouse.append(MOVEMENTS, rows((batch.job, batch.number)), batch=batch)
    assert sorted_tuples(warehouse.read(MOVEMENTS)) == [
        ("in", 1),
        ("in", 2),
        ("out", 1),
    ]


def test_upsert_rewrites_only_files_with_matched_rows(warehouse, rows):
    initial_df = warehouse.replace(
        STOCK, rows(("a", 1), ("b", 1)).coalesce(1), batch=Batch("load", 1)
    )
    warehouse.upsert(STOCK, rows(("c", 2)).coalesce(1), batch=Batch("load", 2))
    untouched_files = set(warehouse.read(STOCK).inputFiles()) - set(
        initial_df.inputFiles()
    )
    load_times = dict(
        sorted_tuples(warehouse.read(STOCK, LOAD_TIME), "item", LOAD_TIME)
    )

    warehouse.upsert(STOCK, rows(("a", 3), ("d", 3)), batch=Batch("load", 3))
    stored_df = warehouse.read(STOCK, RUN_NO, LOAD_TIME)
    expected = [("a", 3, 3), ("b", 1, 1), ("c", 2, 2), ("d", 3, 3)]
    assert sorted_tuples(stored_df, "item", "units", RUN_NO) == expected
    assert dict(sorted_tuples(stored_df, "item", LOAD_TIME))["b"] == load_times["b"]
    assert untouched_files < set(stored_df.inputFiles())
    assert set(initial_df.inputFiles()).isdisjoint(stored_df.inputFiles())


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_superseded_rows_are_deleted(warehouse, rows, setting, broadcast_limit):
    setting(BROADCAST_SETTING, broadcast_limit)
    warehouse.replace(STOCK, rows(("a", 0), ("b", 0), ("c", 5)))
    warehouse.upsert(STOCK, rows(("a", 1)), superseded=rows((None, 0)).select("units"))
    assert sorted_tuples(warehouse.read(STOCK)) == [("a", 1), ("c", 5)]


def test_upsert_above_broadcast_threshold_replaces_matched_rows(
    spark, warehouse, setting
):
    def make_stock_df(start_id: int, units: int):
        return spark.range(start_id, start_id + 500).selectExpr(
            "string(id) AS item", f"{units} AS units"
        )

    setting(BROADCAST_SETTING, "2k")
    warehouse.replace(STOCK, make_stock_df(0, 1))
    warehouse.upsert(STOCK, make_stock_df(490, 2))
    assert sorted_tuples(warehouse.read(STOCK).groupBy("units").count()) == [
        (1, 490),
        (2, 500),
    ]


def test_compaction_preserves_rows_batch_history_and_old_files(warehouse, rows):
    for batch_id in (1, 2, 3):
        warehouse.upsert(
            STOCK, rows((f"item {batch_id}", batch_id)), batch=Batch("load", batch_id)
        )
    before_df = warehouse.read(STOCK, RUN_NO, LOAD_TIME)
    warehouse.compact(STOCK)
    after_df = warehouse.read(STOCK, RUN_NO, LOAD_TIME)
    assert sorted_tuples(after_df) == sorted_tuples(before_df)
    assert len(after_df.inputFiles()) == 1
    assert warehouse.holds(STOCK, Batch("load", 3))
    is_folder = [Path(path).is_dir() for path in warehouse.expired_paths(STOCK)]
    assert is_folder == [False] * 3 + [True] * 3


def test_expired_paths_are_safe_to_delete(warehouse, rows):
    warehouse.replace(STOCK, rows(("a", 1), ("b", 1)).repartitionByRange(2, "item"))
    warehouse.upsert(STOCK, rows(("a", 2)))
    previous_df = warehouse.read(STOCK)
    warehouse.upsert(STOCK, rows(("a", 3)))
    expired_paths = [
        Path(path) for path in warehouse.expired_paths(STOCK, kept_commits=2)
    ]
    assert [path.suffix for path in expired_paths] == [".json", ".parquet"]
    for path in expired_paths:
        path.unlink()
    warehouse.upsert(STOCK, rows(("c", 4)))
    assert sorted_tuples(previous_df) == [("a", 2), ("b", 1)]
    assert sorted_tuples(warehouse.read(STOCK)) == [("a", 3), ("b", 1), ("c", 4)]


def test_upsert_prunes_unaffected_month_partitions(spark, warehouse, setting):
    def make_daily_sales_df(start_day: int, num_days: int):
        sold_at_expr = "TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(id) AS sold_at"
        return spark.range(start_day, start_day + num_days).selectExpr(
            "id", sold_at_expr
        )

    setting("spark.sql.files.maxRecordsPerFile", 10)
    initial_files = set(
        warehouse.replace(SALES, make_daily_sales_df(0, 731)).inputFiles()
    )
    assert len(initial_files) > 3 * len(warehouse.months(SALES)) == 72
    # Corrupt the files in older partitions so that any attempt to scan them fails.
    for file in initial_files:
        if "month=2024-12" not in file:
            Path(urlparse(file).path).write_text("")

    warehouse.upsert(
        SALES, make_daily_sales_df(725, 2).union(make_daily_sales_df(731, 1))
    )
    [rewritten_file] = initial_files - set(warehouse.read(SALES).inputFiles())
    assert "month=2024-12" in rewritten_file
    assert warehouse.high_water_mark(SALES) == datetime(2025, 1, 1)

    warehouse.upsert(
        SALES, make_daily_sales_df(0, 0), superseded=make_daily_sales_df(730, 2)
    )
    assert warehouse.high_water_mark(SALES) == datetime(2024, 12, 30)
    assert warehouse.read(SALES, months=["2024-12", "2025-01"]).count() == 30


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("commits/1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("commits/1.json", "second")
    assert folder.names("commits") == ["1.json"]
    assert folder.read_text("commits/1.json") == "first"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
