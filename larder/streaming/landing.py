"""Streaming ingestion of purchase CSV files into the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when
from pyspark.sql.streaming import StreamingQuery

from larder.functions.amounts import MONEY_TYPE, total
from larder.session import run_concurrently
from larder.sources.csv_files import (
    is_expected_header,
    number_lines,
    records_and_rejects,
)
from larder.sources.feeds import FILE_ARRIVAL, PURCHASE_LOGS
from larder.storage.table import Table
from larder.storage.warehouse import Batch, Warehouse
from larder.streaming.sink import write_batches
from larder.tables import raw_table, rejected_lines_table

LANDED_PURCHASES = raw_table(PURCHASE_LOGS, FILE_ARRIVAL)
REJECTED_PURCHASES = rejected_lines_table(PURCHASE_LOGS)
LANDED_FILES = Table(
    "audit",
    "landed_files",
    {
        "file_name": "string",
        "accepted": "boolean",
        "loaded_rows": "bigint",
        "rejected_lines": "bigint",
        "basket_value": MONEY_TYPE,
    },
    stamped=True,
)


def land_purchase_files(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to the raw table, invalid ones to the rejects, and an audit row per file.

    `lines` is a stream of numbered lines or the output of `stream_csv_lines`. Each file must arrive
    in a single micro-batch, because its header is looked up in the same batch as its data lines.
    """
    return write_batches(lines, warehouse, "purchase_file_stream", _land_batch, every)


def _land_batch(warehouse: Warehouse, lines: DataFrame, batch: Batch) -> None:
    if "line_no" not in lines.columns:
        lines = number_lines(lines)
    records, rejects = records_and_rejects(lines, PURCHASE_LOGS)
    loaded_df, rejected_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(LANDED_PURCHASES, records, batch=batch),
        lambda: warehouse.append(REJECTED_PURCHASES, rejects, batch=batch),
    )
    warehouse.append(
        LANDED_FILES, _audit_rows(lines, loaded_df, rejected_df), batch=batch
    )


def _audit_rows(
    lines: DataFrame, loaded_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    header_outcome = when(is_expected_header(PURCHASE_LOGS), "accepted").alias(
        "outcome"
    )
    outcomes = (
        lines.filter("line_no <= 1")
        .select("file_name", header_outcome)
        .union(rejected_df.selectExpr("file_name", "'rejected'"))
        .unionByName(
            loaded_df.selectExpr(
                "file_name", "'loaded' AS outcome", "total_basket_value"
            ),
            allowMissingColumns=True,
        )
    )
    return outcomes.groupBy("file_name").agg(
        expr("count_if(outcome = 'accepted') > 0 AS accepted"),
        expr("count_if(outcome = 'loaded') AS loaded_rows"),
        expr("count_if(outcome = 'rejected') AS rejected_lines"),
        total("total_basket_value").alias("basket_value"),
    )
