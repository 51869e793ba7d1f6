"""Command-line interface to build, load, merge, stream, test and query a warehouse."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder import tables
from larder.models.calendar import Calendar
from larder.models.promotions import get_latest_promotions
from larder.models.star import Star
from larder.plans.build import build_report, build_warehouse, land_new_arrivals
from larder.plans.csv_load import build_from_csv, load_from_csv
from larder.plans.incremental import ScheduledRun, mark_figure
from larder.plans.merge import merge_delivery, restate_order_items
from larder.plans.strict import build_strictly
from larder.quality.gate import run_gate
from larder.quality.suite import SuiteOutcome, run_suite
from larder.queries import QUERIES
from larder.session import get_session, materialize
from larder.sources.csv_files import list_csv_files, read_csv_lines, stream_csv_lines
from larder.sources.feeds import (
    ITEM_LOGS,
    PURCHASE_LOGS,
    Feeds,
    read_promo_logs,
    stream_feed,
)
from larder.storage.table import KeyViolation, SchemaMismatch
from larder.storage.warehouse import Batch, Warehouse
from larder.streaming import core_tables, landing, monitors

# Maps each stream name to its reader, source feeds and streaming job.
STREAMS = {
    "warehouse": (stream_feed, [ITEM_LOGS, PURCHASE_LOGS], core_tables.keep_warehouse),
    "items": (stream_feed, [ITEM_LOGS], core_tables.keep_item_dimensions),
    "orders": (
        stream_feed,
        [PURCHASE_LOGS],
        partial(core_tables.keep_orders, lines=True, customers=True),
    ),
    "hourly": (stream_feed, [PURCHASE_LOGS], monitors.monitor_hourly_orders),
    "quality": (stream_feed, [PURCHASE_LOGS], monitors.monitor_feed_quality),
    "csv": (stream_csv_lines, [PURCHASE_LOGS], landing.land_purchase_files),
}

OPTIONS = {
    "--feeds": {"required": True, "help": "folder that holds the feeds"},
    "--warehouse": {"required": True, "help": "root folder of the stored tables"},
    "--data": {
        "required": True,
        "help": "folder of feeds, or root folder of a warehouse",
    },
    "--run": {
        "required": True,
        "type": int,
        "help": "rising number; repeat one to resume it",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "take rows that arrived from then on",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "help": "take rows that arrived before then",
    },
    "--calendar": {
        "nargs": 2,
        "type": date.fromisoformat,
        "default": (),
        "metavar": ("FIRST", "LAST"),
        "help": "first and last date of the calendar",
    },
    "--csv": {
        "action": "store_true",
        "help": "read *<feed name>*.csv instead of Parquet",
    },
    "--rename": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("FOUND", "DECLARED"),
        "help": "accept a CSV column under another name",
    },
    "--promo-logs": {
        "action": "store_true",
        "help": "take promotions from their change log",
    },
    "--strict": {
        "action": "store_true",
        "help": "publish only the tables that pass their tests",
    },
    "--keep": {
        "type": int,
        "default": 2,
        "help": "how many commits of each table stay readable",
    },
    "--every": {"help": "keep polling at an interval such as '5 minutes'"},
    "--out": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 40, "help": "how many rows to show"},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "a name that `list` prints",
    },
    "statement": {"help": "Spark SQL over the stored tables"},
}


def build(spark: SparkSession, args: Namespace) -> int:
    """Run a full rebuild of all layers, overwriting existing tables."""
    warehouse = Warehouse(spark, args.warehouse)
    calendar = Calendar(*args.calendar)
    if args.csv:
        read_lines = partial(
            read_csv_lines, spark, args.feeds, renames=dict(args.rename)
        )
        job = partial(build_from_csv, lines_of=read_lines, calendar=calendar)
    else:
        job = partial(
            build_warehouse, feeds=Feeds.in_folder(spark, args.feeds), calendar=calendar
        )
    if args.strict:
        return _exit_code(build_strictly(warehouse, job))
    job(warehouse)
    build_report(warehouse).show(truncate=False)
    return 0


def load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the rows above each table's high-water mark."""
    warehouse = Warehouse(spark, args.warehouse)
    calendar = Calendar(*args.calendar)
    if args.csv:
        list_files = partial(list_csv_files, spark, args.feeds)
        read_lines = partial(
            read_csv_lines, spark, args.feeds, renames=dict(args.rename)
        )
        load_from_csv(warehouse, list_files, read_lines, args.run, calendar)
    else:
        arrived_feeds = Feeds.in_folder(spark, args.feeds).arrived(before=args.before)
        ScheduledRun(warehouse, arrived_feeds, args.run, calendar).load_all()
        land_new_arrivals(warehouse, arrived_feeds)
    build_report(warehouse, mark_figure).show(truncate=False)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery, including late-arriving rows, so that all tables match a full rebuild."""
    delivery = Feeds.in_folder(spark, args.feeds).arrived(args.since, args.before)
    if args.promo_logs:
        latest_promos_df = get_latest_promotions(
            read_promo_logs(spark, args.feeds, args.before)
        )
        delivery = delivery.with_promos(materialize(latest_promos_df))
    warehouse = Warehouse(spark, args.warehouse)
    merge_delivery(
        warehouse, delivery, Batch("merge", args.run), Calendar(*args.calendar)
    )


def restate(spark: SparkSession, args: Namespace) -> None:
    """Restate the order line fact table from the complete feeds and show change counts."""
    expected_lines_df = Star(Feeds.in_folder(spark, args.feeds)).priced_lines
    changes_df = restate_order_items(
        Warehouse(spark, args.warehouse), expected_lines_df
    )
    changes_df.groupBy("action").count().show()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the available files, resuming from its checkpoint."""
    read_stream, feeds, start_query = STREAMS[args.stream]
    streaming_feeds = Feeds(spark, partial(read_stream, spark, args.feeds)).arrived(
        args.since
    )
    streams = [streaming_feeds[feed] for feed in feeds]
    start_query(
        *streams, Warehouse(spark, args.warehouse), args.every
    ).awaitTermination()


def test(spark: SparkSession, args: Namespace) -> int:
    """Run the 16 row-level data tests on the stored tables. Exit with status 1 if any fails."""
    return _exit_code(run_suite(Warehouse(spark, args.warehouse)))


def gate(spark: SparkSession, args: Namespace) -> int:
    """Run the row-level, key, referential integrity, format, version, grain and column tests."""
    return _exit_code(run_gate(Warehouse(spark, args.warehouse)))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact all tables into evenly sized files."""
    warehouse = Warehouse(spark, args.warehouse)
    declared_tables = {
        str(table): table for table in (*tables.CORE_TABLES, tables.STAGED_ITEM_LOGS)
    }
    for table in warehouse.stored_tables():
        warehouse.compact(declared_tables.get(str(table), table))


def expired(spark: SparkSession, args: Namespace) -> None:
    """Print the expired commits and data files that can be deleted while no job is running."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in warehouse.stored_tables():
        for path in warehouse.expired_paths(table, args.keep):
            print(path)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement. Core tables are registered as <name>, others as <layer>_<name>."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in warehouse.stored_tables():
        view_name = (
            table.name if table.layer == "core" else f"{table.layer}_{table.name}"
        )
        warehouse.read(table).createOrReplaceTempView(view_name)
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query for a table, check, report or model."""
    _write_or_show(QUERIES[args.query](spark, args.data), args)


COMMANDS: dict[Callable[[SparkSession, Namespace], int | None], tuple[str, ...]] = {
    build: ("--feeds", "--warehouse", "--csv", "--rename", "--calendar", "--strict"),
    load: (
        "--feeds",
        "--warehouse",
        "--run",
        "--before",
        "--csv",
        "--rename",
        "--calendar",
    ),
    merge: (
        "--feeds",
        "--warehouse",
        "--run",
        "--since",
        "--before",
        "--calendar",
        "--promo-logs",
    ),
    restate: ("--feeds", "--warehouse"),
    stream: ("stream", "--feeds", "--warehouse", "--since", "--every"),
    test: ("--warehouse",),
    gate: ("--warehouse",),
    compact: ("--warehouse",),
    expired: ("--warehouse", "--keep"),
    sql: ("statement", "--warehouse", "--out", "--rows"),
    query: ("query", "--data", "--out", "--rows"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 for failed data tests and 2 for a rejected job."""
    args = _parser().parse_args(argv)
    if args.command is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:30} {query_fn.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return args.command(spark or get_session(), args) or 0
    except (FileNotFoundError, KeyViolation, SchemaMismatch) as error:
        logging.error("%s", error)
        return 2


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _exit_code(outcome: SuiteOutcome) -> int:
    outcome.results.show(100, truncate=False)
    return 0 if outcome.passed else 1


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
