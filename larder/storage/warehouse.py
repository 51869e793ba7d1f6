"""Atomic overwrite, append and upsert for Parquet tables.

Spark cannot overwrite a directory it is reading from, and an interrupted overwrite loses the table.
Every write therefore goes to a new directory, and a small numbered commit file then lists the
directories and files that make up the table:

    <root>/<layer>/<table>/data/<write id>/[month=<month>/]part-*.parquet
    <root>/<layer>/<table>/commits/<thousands>/<number>.json

Readers use the latest commit. Files are never modified in place or deleted. Each table supports
only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterable, Iterator
from dataclasses import asdict, dataclass, field
from datetime import datetime
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_set, expr, lit

from larder.functions.keys import identifier_columns, pack_keys, unpack_keys
from larder.operators.lookup import (
    broadcast_limit,
    fits_broadcast,
    json_bytes,
    prefilter_by_keys,
    excluded_by_prefilter,
)
from larder.operators.repeats import candidate_duplicate_digests
from larder.session import PARQUET_CODEC, run_concurrently, materialize, scratch_path
from larder.storage.files import Folder
from larder.storage.table import (
    LOAD_TIME,
    RUN_NO,
    KeyViolation,
    Table,
    month_name,
    require_columns,
    schema_ddl,
)

# Maps each data directory or file of a table to the maximum value of its high-water mark column.
Paths = dict[str, str | None]


class Batch(NamedTuple):
    """A job name and increasing batch number. Each batch is committed to a table at most once."""

    job: str
    number: int


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    month_of: str | None = None
    mark: str | None = None
    paths: Paths = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.last_batches.get(
            batch.job, -1
        )

    def followed_by(self, table: Table, paths: Paths, batch: Batch | None) -> "_Commit":
        last_batches = self.last_batches | ({batch.job: batch.number} if batch else {})
        layout = table.stored_columns, table.month_of, table.mark
        return _Commit(self.number + 1, *layout, paths, last_batches)


class Warehouse:
    """Reads and writes the tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._folder = Folder(spark, self.root)
        self._last_seen: dict[str, _Commit] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch_path(spark))

    def stored_tables(self) -> list[Table]:
        """List all tables under the root with their full stored schemas."""
        candidates = [
            self.as_stored(Table(layer, name, {}))
            for layer in self._folder.names(".")
            for name in self._folder.names(layer)
        ]
        return [table for table in candidates if table.columns]

    def as_stored(self, table: Table) -> Table:
        """Return a definition of the table with the schema from its latest commit."""
        head = self._head(table)
        return Table(
            table.layer,
            table.name,
            head.columns,
            month_of=head.month_of,
            mark=head.mark,
        )

    def exists(self, table: Table) -> bool:
        return self._head(table).number > 0

    def holds(self, table: Table, batch: Batch) -> bool:
        """Return whether `batch` has been committed to the table."""
        return self._head(table).holds(batch)

    def last_batch(self, table: Table, job: str) -> int:
        """Return the last batch number the job committed to the table, or -1 if there is none."""
        return self._head(table).last_batches.get(job, -1)

    def require_unchanged(self, table: Table) -> None:
        """Raise `SchemaMismatch` if the stored schema differs from the declared schema."""
        self._unchanged_head(table)

    def high_water_mark(self, table: Table) -> datetime | None:
        """Return the maximum of the mark column from commit metadata, or None if there is none."""
        marks = filter(None, self._head(table).paths.values())
        return max(map(datetime.fromisoformat, marks), default=None)

    def months(self, table: Table) -> list[str]:
        """List the non-empty partitions of a table that is partitioned by month."""
        return sorted({_partition_month(path) for path in self._head(table).paths})

    def read(
        self, table: Table, *extra_cols: str, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read the declared columns, plus any carried or metadata columns in `extra_cols`.

        If `months` is given, all other partitions are pruned. The result is a snapshot and is not
        affected by later commits.
        """
        head = self._existing_head(table)
        requested = table.columns | {
            name: table.stored_columns[name] for name in extra_cols
        }
        available = {
            name: head.columns[name] for name in requested if name in head.columns
        }
        require_columns(f"stored table {table}", available, requested)
        return self._scan(table, _filter_paths_by_month(head.paths, months), requested)

    def read_as_found(self, table: Table) -> DataFrame:
        """Read the table with the merged schema of its files, ignoring the declared schema."""
        paths = [
            self._data_path(table, path) for path in self._existing_head(table).paths
        ]
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        return reader.parquet(*paths) if paths else self.read(self.as_stored(table))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        *,
        enforce_key: bool = True,
        batch: Batch | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows.

        Without a batch this is a full refresh: it may change the schema, and it resets the
        table's record of committed batches.
        """
        head = (
            self._unchanged_head(table) if batch else _Commit(self._head(table).number)
        )
        if head.holds(batch):
            return self.read(table)
        paths = self._inspect(
            table, self._write(table, _conform(table, df, batch)), enforce_key
        )
        self._commit(table, head, paths, batch)
        return self._scan(table, paths, table.columns)

    def append(
        self, table: Table, df: DataFrame, *, batch: Batch | None = None
    ) -> DataFrame:
        """Append `df` to a table that has no primary key, creating the table if needed.

        Return a scan of the new files, which is cheap to reuse, or `df` itself if the batch was
        already committed.
        """
        head = self._unchanged_head(table)
        if head.holds(batch):
            return df
        paths = self._inspect(table, self._write(table, _conform(table, df, batch)))
        self._commit(table, head, head.paths | paths, batch)
        return self._scan(table, paths, table.columns)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        *,
        superseded: DataFrame | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Upsert `df` by primary key, creating the table if needed.

        If `superseded` is given, stored rows that match it on all its columns are removed instead
        of those that match `df`. Use it to delete rows or replace whole groups. It is evaluated
        several times, so it should be cheap to compute. If it includes the table's month column,
        only those partitions are searched. Only files containing removed rows are rewritten.
        """
        head = self._unchanged_head(table)
        if head.holds(batch):
            return
        df = _conform(table, df, batch)
        retained_paths = {}
        unshuffled_df = None
        if head.paths:
            if superseded is None:
                df = materialize(df)
                match_cols = (
                    [table.key, table.month_of]
                    if table.key_fixes_month
                    else [table.key]
                )
                superseded = df.select(*match_cols)
            retained_paths, unshuffled_df, shuffled_df = self._without(
                table, head.paths, superseded
            )
            df = df.unionByName(shuffled_df)
        df = _repartition_by_time(table, df)
        df = df if unshuffled_df is None else df.unionByName(unshuffled_df)
        new_paths = self._inspect(
            table, self._write(table, df, arranged=True), enforce_key=True
        )
        self._commit(table, head, retained_paths | new_paths, batch)

    def apply(
        self, table: Table, changes: DataFrame, *, batch: Batch | None = None
    ) -> None:
        """Apply the checkpointed output of `diff_rows` in a single commit."""
        match_cols = [f"old.{name}" for name in (table.key, table.month_of) if name]
        self.upsert(
            table,
            changes.filter("action != 'delete'").select("new.*"),
            superseded=changes.filter("action != 'insert'").select(*match_cols),
            batch=batch,
        )

    def compact(self, table: Table) -> None:
        """Rewrite a table into evenly sized files, range-partitioned by its sort column if any.

        Use this after many small loads have fragmented the table, or to improve data skipping.
        """
        head = self._existing_head(table)
        stored_table = self.as_stored(table)
        df = self._scan(table, head.paths, head.columns)
        if sort_col := stored_table.month_of or table.cluster_by:
            # Including the key lets a skewed value be split across several files.
            df = df.repartitionByRange(
                sort_col, table.key or sort_col
            ).sortWithinPartitions(sort_col)
        else:
            df = df.hint("rebalance")
        write_id = self._write(stored_table, df, arranged=True)
        self._commit(stored_table, head, self._inspect(stored_table, write_id), None)

    def expired_paths(self, table: Table, kept_commits: int = 1) -> list[str]:
        """List commits older than the last `kept_commits`, and data no retained commit references.

        These paths are safe to delete while no job is writing the table or reading an expired
        snapshot.
        """
        table_dir = _table_path(table)
        latest = self._head(table).number
        commit_numbers = [
            int(name.removesuffix(".json"))
            for folder in self._folder.names(f"{table_dir}/commits")
            for name in self._folder.names(f"{table_dir}/commits/{folder}")
        ]
        retained = {
            number
            for number in commit_numbers
            if number > latest - max(kept_commits, 1)
        }
        live_paths = {
            path
            for number in retained
            for path in self._read_commit(table, number).paths
        }
        live_parents = {
            str(parent) for path in live_paths for parent in PurePosixPath(path).parents
        }

        def find_unreferenced(folder: PurePosixPath) -> Iterator[str]:
            for name in self._folder.names(str(f"{table_dir}/data" / folder)):
                if str(folder / name) in live_parents:
                    yield from find_unreferenced(folder / name)
                elif str(folder / name) not in live_paths:
                    yield self._data_path(table, str(folder / name))

        expired = [
            f"{self.root}/{_commit_file(table, n)}"
            for n in commit_numbers
            if n not in retained
        ]
        return [*expired, *find_unreferenced(PurePosixPath())]

    def _without(
        self, table: Table, paths: Paths, deletes: DataFrame
    ) -> tuple[Paths, DataFrame, DataFrame]:
        """Return the paths unaffected by `deletes` and the remaining rows of the affected files.

        The remaining rows are split into two DataFrames: the majority, which need no shuffle, and
        the few that go through a shuffle join.
        """
        keys = [name for name in deletes.columns if name != table.month_of]
        months_agg = (
            lit(None)
            if keys == deletes.columns
            else collect_set(month_name(table.month_of))
        )
        size_bytes, months = deletes.select(json_bytes(*keys), months_agg).first()
        stored_df, deletes = self._located(
            table, _filter_paths_by_month(paths, months)
        ), deletes.select(keys)
        can_broadcast = size_bytes <= broadcast_limit(self.spark)
        if can_broadcast:
            flagged_df = stored_df.join(
                broadcast(deletes.withColumn("_gone", lit(True))), keys, "left"
            )
        else:
            matched_df = prefilter_by_keys(stored_df, deletes).join(
                deletes.hint("merge"), keys, "semi"
            )
            matched_df = materialize(
                matched_df.selectExpr(*keys, "_folder", "_file", "true AS _gone")
            )
            # A large load is mostly inserts, so usually only a few keys match stored rows.
            deletes = matched_df.select(keys)
            can_broadcast = fits_broadcast(deletes)
            flagged_df = stored_df.unionByName(matched_df, allowMissingColumns=True)
        aggs = expr("string(max(_mark)) AS mark"), expr("any(_gone) AS loses_rows")
        files = flagged_df.groupBy("_folder", "_file").agg(*aggs).collect()
        affected_files = {
            file["_file"]: file["_folder"] for file in files if file.loses_rows
        }
        replaced = {*affected_files, *affected_files.values()}
        sibling_files = {
            file["_file"]: file.mark for file in files if file["_folder"] in replaced
        }
        retained_paths = {
            path: mark
            for path, mark in (paths | sibling_files).items()
            if path not in replaced
        }
        df = self._scan(table, affected_files, table.stored_columns)
        if can_broadcast:
            return (
                retained_paths,
                df.join(broadcast(deletes), keys, "anti"),
                df.limit(0),
            )
        shuffled_df = prefilter_by_keys(df, deletes).join(
            deletes.hint("merge"), keys, "anti"
        )
        return retained_paths, excluded_by_prefilter(df, deletes), shuffled_df

    def _write(self, table: Table, df: DataFrame, arranged: bool = False) -> str:
        """Write `df` to a new directory and return its name. `arranged` skips repartitioning."""
        write_id = uuid.uuid4().hex
        df = df if arranged else _repartition_by_time(table, df)
        writer = df.write
        if table.month_of:
            df = df.withColumn("month", month_name(table.month_of))
            writer = df.sortWithinPartitions("month", table.month_of).write.partitionBy(
                "month"
            )
        writer.option("compression", PARQUET_CODEC).parquet(
            self._data_path(table, write_id)
        )
        return write_id

    def _inspect(self, table: Table, write_id: str, enforce_key: bool = False) -> Paths:
        """Return a write's directories and high-water marks, optionally validating its key."""
        key = table.key if enforce_key else None
        if not (key or table.month_of or table.mark):
            return {write_id: None}
        df = self._located(table, [write_id])
        time_col = table.month_of or table.mark

        def collect_monthly_marks() -> list:
            by_month = df.groupBy(month_name(time_col).alias("name"))
            return sorted(by_month.agg(expr("string(max(_mark)) AS mark")).collect())

        months, _ = run_concurrently(
            self.spark,
            lambda: collect_monthly_marks() if time_col else [],
            lambda: key and _validate_primary_key(table, df),
        )
        if table.month_of:
            return {f"{write_id}/month={month.name}": month.mark for month in months}
        return {
            write_id: max((month.mark for month in months if month.mark), default=None)
        }

    def _located(self, table: Table, paths: Iterable[str]) -> DataFrame:
        """Scan `paths`, adding `_mark` and the relative `_file` and `_folder` used in commits."""
        depth = 2 if table.month_of else 1
        file_expr = f"substring_index(_metadata.file_path, '/', {-depth - 1})"
        return self._scan(table, paths, table.stored_columns).selectExpr(
            "*",
            f"CAST({table.mark or 'NULL'} AS timestamp_ntz) AS _mark",
            f"{file_expr} AS _file",
            f"substring_index({file_expr}, '/', {depth}) AS _folder",
        )

    def _scan(
        self, table: Table, paths: Iterable[str], columns: dict[str, str]
    ) -> DataFrame:
        reader = self.spark.read.schema(schema_ddl(columns)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[self._data_path(table, path) for path in paths])

    def _commit(
        self, table: Table, head: _Commit, paths: Paths, batch: Batch | None
    ) -> None:
        commit = head.followed_by(table, paths, batch)
        self._folder.publish_text(
            _commit_file(table, commit.number), json.dumps(asdict(commit))
        )
        self._last_seen[str(table)] = commit

    def _read_commit(self, table: Table, number: int) -> _Commit:
        return _Commit(
            **json.loads(self._folder.read_text(_commit_file(table, number)))
        )

    def _head(self, table: Table) -> _Commit:
        """Return the latest commit, skipping the directory listing if the cached one is current."""
        if cached := self._last_seen.get(str(table)):
            cached_file, next_file = (
                _commit_file(table, cached.number + offset) for offset in (0, 1)
            )
            if not self._folder.has(next_file) and self._folder.has(cached_file):
                return cached
        for folder in reversed(self._folder.names(f"{_table_path(table)}/commits")):
            if name := self._folder.last_name(f"{_table_path(table)}/commits/{folder}"):
                head = self._read_commit(table, int(name.removesuffix(".json")))
                self._last_seen[str(table)] = head
                return head
        return _Commit()

    def _existing_head(self, table: Table) -> _Commit:
        head = self._head(table)
        if not head.number:
            raise FileNotFoundError(f"{table} has not been built in {self.root}")
        return head

    def _unchanged_head(self, table: Table) -> _Commit:
        """Return the latest commit after validating its schema against the table definition."""
        head = self._head(table)
        if head.number:
            require_columns(f"stored table {table}", head.columns, table.stored_columns)
        return head

    def _data_path(self, table: Table, path: str) -> str:
        return f"{self.root}/{_table_path(table)}/data/{path}"


class DraftWarehouse(Warehouse):
    """Stages tables under a warehouse's root, hidden from its readers until they are published."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self._target = warehouse
        self._drafts: dict[str, _Commit] = {}

    def publish(self, table: Table) -> None:
        """Replace the target table with the draft in a single metadata-only commit."""
        empty_head = _Commit(self._target._head(table).number)
        self._target._commit(
            self.as_stored(table), empty_head, self._existing_head(table).paths, None
        )

    def _commit(
        self, table: Table, head: _Commit, paths: Paths, batch: Batch | None
    ) -> None:
        self._drafts[str(table)] = head.followed_by(table, paths, batch)

    def _head(self, table: Table) -> _Commit:
        return self._drafts.get(str(table), _Commit())


def _table_path(table: Table) -> str:
    return f"{table.layer}/{table.name}"


def _commit_file(table: Table, number: int) -> str:
    """Return a commit's path, sharded by thousands so finding the latest needs no full listing."""
    return f"{_table_path(table)}/commits/{number // 1000:09}/{number:012}.json"


def _partition_month(path: str) -> str:
    return re.search("month=([^/]+)", path)[1]


def _filter_paths_by_month(paths: Paths, months: Collection[str] | None) -> list[str]:
    return [
        path for path in paths if months is None or _partition_month(path) in months
    ]


def _validate_primary_key(table: Table, df: DataFrame) -> None:
    """Raise `KeyViolation` for null or duplicate keys. Compare keys only if digests collide."""
    if not candidate_duplicate_digests(df, table.key).count():
        return
    count, example = (
        table.key_violations(df).selectExpr("count(*)", "min(key_value)").first()
    )
    if count:
        raise KeyViolation(
            f"{table}: {count} values of {table.key} are null or repeated, such as {example!r}"
        )


def _repartition_by_time(table: Table, df: DataFrame) -> DataFrame:
    """Range-partition by time so that the files of a large month cover consecutive time ranges.

    Rows with the same timestamp, such as an order's lines, then share a file, which improves
    compression and limits a correction to that file. The key splits up skewed timestamps.
    """
    if not table.month_of:
        return df
    id_cols = identifier_columns(df)
    range_cols = (table.month_of, table.key or table.month_of)
    return unpack_keys(
        pack_keys(df, *id_cols).repartitionByRange(*range_cols), *id_cols
    )


def _conform(table: Table, df: DataFrame, batch: Batch | None) -> DataFrame:
    """Validate the schema, fill missing carried columns with nulls and add metadata columns."""
    missing = {
        name: data_type
        for name, data_type in table.carried.items()
        if name not in df.columns
    }
    declared = table.columns | table.carried
    require_columns(f"rows for {table}", dict(df.dtypes) | missing, declared)
    columns = [
        f"CAST(NULL AS {missing[n]}) AS {n}" if n in missing else n for n in declared
    ]
    if table.stamped:
        columns.append(f"current_timestamp() AS {LOAD_TIME}")
    if table.incremental:
        columns.append(f"int({batch.number if batch else 'NULL'}) AS {RUN_NO}")
    return df.selectExpr(*columns)
