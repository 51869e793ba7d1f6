"""Load CSV exports into the raw layer, and build or update the warehouse from them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from larder.models.calendar import Calendar
from larder.operators.latest import latest_per_key
from larder.plans.build import build_from_raw, land, require_compatible_schemas
from larder.plans.incremental import JOB, ScheduledRun
from larder.session import run_concurrently, materialize
from larder.sources.csv_files import validate_files, records_and_rejects
from larder.sources.feeds import (
    ALL_FEEDS,
    FILE_ARRIVAL,
    ITEM_LOGS,
    PURCHASE_LOGS,
    Feed,
    Feeds,
)
from larder.storage.table import RUN_NO
from larder.storage.warehouse import Batch, Warehouse
from larder.tables import (
    raw_table,
    rejected_files_table,
    rejected_lines_table,
    seen_files_table,
)


def load_csv(warehouse: Warehouse, feed: Feed, lines: DataFrame) -> DataFrame:
    """Overwrite the feed's raw table with the valid records and return it.

    All other data lines, and any files with an invalid header, are recorded in the audit layer
    with a rejection reason.
    """
    records, rejected_lines = records_and_rejects(lines, feed)
    raw_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: land(warehouse, feed, records),
        lambda: warehouse.replace(rejected_lines_table(feed), rejected_lines),
        lambda: warehouse.replace(
            rejected_files_table(feed), _rejected_files(lines, feed)
        ),
    )
    return raw_df


def build_from_csv(
    warehouse: Warehouse,
    lines_of: Callable[[Feed], DataFrame],
    calendar: Calendar = Calendar(),
) -> None:
    """Load the CSV lines that `lines_of` returns for each feed, and build all layers from them."""

    def load_feed(feed: Feed) -> DataFrame:
        lines = lines_of(feed)
        raw_df = load_csv(warehouse, feed, lines)
        warehouse.replace(seen_files_table(feed), lines.select("file_name").distinct())
        return _clean_records(feed, raw_df)

    raw_feeds = Feeds.made_by(warehouse.spark, load_feed)
    build_from_raw(warehouse, raw_feeds, calendar)


def load_from_csv(
    warehouse: Warehouse,
    list_files: Callable[[Feed], DataFrame],
    lines_of: Callable[[Feed, DataFrame], DataFrame],
    run_number: int,
    calendar: Calendar = Calendar(),
) -> None:
    """Land new files, then execute scheduled run `run_number` over the whole raw layer.

    `list_files` lists a feed's files by `file_name`, and `lines_of` reads the given files. Files
    are identified by name and must not change once they have been landed.
    """
    require_compatible_schemas(warehouse, FILE_ARRIVAL)
    for feed in ALL_FEEDS:
        warehouse.require_unchanged(raw_table(feed, FILE_ARRIVAL))

    def land_new_files(feed: Feed) -> DataFrame:
        # Assign files to a run before reading them, so a resumed run lands the same files.
        target = raw_table(feed, FILE_ARRIVAL)
        manifest = seen_files_table(feed)
        files = list_files(feed)
        if warehouse.exists(manifest):
            files = files.subtract(warehouse.read(manifest))
        warehouse.append(manifest, files, batch=Batch(JOB, run_number))
        pending = warehouse.read(manifest, RUN_NO).filter(
            col(RUN_NO) > warehouse.last_batch(target, JOB)
        )
        [pending_runs] = pending.select(collect_set(RUN_NO)).first()
        for run in sorted(
            pending_runs if warehouse.exists(target) else {*pending_runs, run_number}
        ):
            run_files = pending.filter(col(RUN_NO) == run).select("file_name")
            _append_csv(warehouse, feed, lines_of(feed, run_files), Batch(JOB, run))
        return _clean_records(feed, warehouse.read(target))

    feeds = Feeds.made_by(warehouse.spark, land_new_files)
    ScheduledRun(warehouse, feeds, run_number, calendar).load_all()


def _append_csv(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, batch: Batch
) -> None:
    """Like `load_csv`, but append. The raw table is written last to mark the batch complete."""
    records, rejected_lines = records_and_rejects(lines, feed)
    rejected_files = _rejected_files(lines, feed)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            rejected_lines_table(feed), rejected_lines, batch=batch
        ),
        lambda: warehouse.append(
            rejected_files_table(feed), rejected_files, batch=batch
        ),
    )
    warehouse.append(raw_table(feed, FILE_ARRIVAL), records, batch=batch)


def _rejected_files(lines: DataFrame, feed: Feed) -> DataFrame:
    reason = "if(missing_columns = '' AND extra_columns = '', 'column_order', 'column_names')"
    rejected = (
        validate_files(lines, feed)
        .filter("NOT accepted")
        .withColumn("reason", expr(reason))
    )
    return rejected_files_table(feed).project(rejected)


def _clean_records(feed: Feed, records: DataFrame) -> DataFrame:
    """Drop logs with null IDs and deduplicate item logs; unlike extracts, CSV exports need this."""
    if feed is ITEM_LOGS:
        valid_records = records.filter("log_item_id IS NOT NULL")
        return materialize(
            latest_per_key(valid_records, ["log_item_id"], list(FILE_ARRIVAL))
        )
    if feed is PURCHASE_LOGS:
        return records.filter("purchase_key IS NOT NULL")
    return records
