"""Schema, constraint and referential integrity checks for the core tables."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from larder.functions.amounts import total
from larder.functions.keys import identifier_columns, pack_keys
from larder.functions.times import MIN_TIMESTAMP, timestamp_ntz_literal
from larder.models.order_items import ENTRY_ASOF_COLUMNS, version_timeline
from larder.models.star import Star
from larder.operators.asof import Timeline, asof_join
from larder.operators.slices import Slices
from larder.operators.stack import union_all
from larder.quality.rules import REQUIRED_COLUMNS, not_null_rules, violations
from larder.session import run_concurrently
from larder.storage.table import Table, require_columns
from larder.storage.warehouse import Warehouse
from larder.tables import (
    CALENDAR_DIM,
    CORE_TABLES,
    CURRENT_ITEMS,
    CUSTOMER_DIM,
    ITEM_HISTORY,
    ORDER_FACT,
    ORDER_ITEM_FACT,
    PROMOTION_DIM,
)


class ForeignKey(NamedTuple):
    """A child table column whose values must exist in a parent table column."""

    child: Table
    child_column: str
    parent: Table
    parent_column: str


FOREIGN_KEYS = {
    "order_customer": ForeignKey(
        ORDER_FACT, "customer_id", CUSTOMER_DIM, "customer_id"
    ),
    "order_calendar": ForeignKey(
        ORDER_FACT, "order_date", CALENDAR_DIM, "calendar_date"
    ),
    "line_order": ForeignKey(ORDER_ITEM_FACT, "order_id", ORDER_FACT, "order_id"),
    "line_current_item": ForeignKey(
        ORDER_ITEM_FACT, "item_id", CURRENT_ITEMS, "item_key"
    ),
    "line_item_history": ForeignKey(
        ORDER_ITEM_FACT, "item_id", ITEM_HISTORY, "item_key"
    ),
    "line_promotion": ForeignKey(
        ORDER_ITEM_FACT, "promo_id", PROMOTION_DIM, "promo_id"
    ),
    "promotion_item": ForeignKey(PROMOTION_DIM, "item_key", CURRENT_ITEMS, "item_key"),
}


def missing_values(star: Star) -> DataFrame:
    """Return one row per null in a required column, with the key of the affected row."""
    return union_all(
        violations(star.read(table), not_null_rules(table.name)).selectExpr(
            f"'{table.name}' AS table_name",
            "rule AS column_name",
            f"{table.key} AS row_key",
        )
        for table in CORE_TABLES
        if table.name in REQUIRED_COLUMNS
    )


def primary_keys(star: Star) -> DataFrame:
    """Check that primary keys are non-null and unique. Return one summary row per core table."""

    def summarise_key(table: Table) -> DataFrame:
        keys = star.read(table).select(table.key)
        key_counts = (
            pack_keys(keys, *identifier_columns(keys)).groupBy(table.key).count()
        )
        return key_counts.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{table.key}' AS key_column",
            "coalesce(sum(count), 0) AS row_count",
            f"coalesce(sum(count) FILTER (WHERE {table.key} IS NULL), 0) AS null_keys",
            f"count({table.key}) AS distinct_keys",
            f"count({table.key}) FILTER (WHERE count > 1) AS repeated_keys",
        )

    summaries = union_all(summarise_key(table) for table in CORE_TABLES)
    return summaries.selectExpr("*", "null_keys = 0 AND repeated_keys = 0 AS passed")


def referential_integrity(star: Star) -> DataFrame:
    """Return one row per foreign key, counting the child rows with no matching parent.

    Each table is scanned once, and the child and parent values of all foreign keys are compared in
    a single aggregation. Unlike anti-joins, this pre-aggregates hot keys before the shuffle.
    """
    values = union_all(
        _foreign_key_values(star.read(table), table) for table in CORE_TABLES
    )
    values = pack_keys(values, "value")
    key_stats = values.groupBy("relation", "value").agg(
        expr("count_if(is_child) AS children"), expr("every(is_child) AS orphaned")
    )
    # Add a placeholder row per foreign key so it is reported even if both tables are empty.
    placeholders = star.spark.range(1, numPartitions=1).select(
        explode(lit(list(FOREIGN_KEYS))).alias("relation")
    )
    return (
        key_stats.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("relation")
        .agg(
            total("children", "bigint").alias("checked_rows"),
            total("if(orphaned, children, 0)", "bigint").alias("orphan_rows"),
            expr("count_if(orphaned) AS orphan_keys"),
        )
    )


def column_profile(warehouse: Warehouse) -> DataFrame:
    """Return the data type and null count of every column in the stored core tables.

    Types are read from the files. Raises `SchemaMismatch` if they differ from the declared schema.
    """

    def profile_table(table: Table) -> DataFrame:
        df = warehouse.read_as_found(table)
        dtypes = dict(df.dtypes)
        require_columns(f"files of {table}", dtypes, table.stored_columns)
        stack_args = ", ".join(
            f"'{name}', '{dtypes[name]}', row_count, row_count - {name}"
            for name in table.columns
        )
        non_null_counts = [f"count({name}) AS {name}" for name in table.columns]
        return df.selectExpr("count(*) AS row_count", *non_null_counts).selectExpr(
            f"'{table.name}' AS table_name",
            f"stack({len(non_null_counts)}, {stack_args})"
            " AS (column_name, data_type, row_count, null_count)",
        )

    jobs = [partial(profile_table, table) for table in CORE_TABLES]
    return union_all(run_concurrently(warehouse.spark, *jobs))


def lines_without_version(
    basket_lines: DataFrame, history: DataFrame, slices: Slices
) -> DataFrame:
    """Return order lines that have no valid item version at order time, with the reason.

    `reason` is `no_versions`, `before_first`, `after_last` or `gap`.
    """
    ordered_items = (
        basket_lines.select(*ENTRY_ASOF_COLUMNS.values()).dropna().distinct()
    )
    # Pass per-item bounds through the as-of join as an unbounded interval to avoid a second join.
    item_bounds = history.groupBy("item_key").agg(
        expr("min(record_valid_from) AS first_start"),
        expr("max_by(record_valid_to, record_valid_from) AS last_end"),
        timestamp_ntz_literal(MIN_TIMESTAMP).alias("since"),
        timestamp_ntz_literal(None).alias("until"),
    )
    timelines = {
        "version": version_timeline(history),
        "life": Timeline(item_bounds, "since", "until"),
    }
    joined = asof_join(ordered_items, timelines, slices=slices, **ENTRY_ASOF_COLUMNS)
    return joined.filter("version IS NULL").selectExpr(
        "order_id",
        "item_key",
        "order_timestamp",
        """CASE WHEN life IS NULL THEN 'no_versions'
                WHEN order_timestamp < life.first_start THEN 'before_first'
                WHEN order_timestamp >= life.last_end THEN 'after_last'
                ELSE 'gap' END AS reason""",
    )


def _foreign_key_values(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot the table's non-null values for each foreign key where it is the child or parent."""
    key_structs = [
        f"struct('{name}' AS relation, string({column}) AS value, {is_child} AS is_child)"
        for name, foreign_key in FOREIGN_KEYS.items()
        for key_table, column, is_child in (
            (foreign_key.child, foreign_key.child_column, True),
            (foreign_key.parent, foreign_key.parent_column, False),
        )
        if key_table is table
    ]
    return df.selectExpr(f"inline(array({', '.join(key_structs)}))").filter(
        "value IS NOT NULL"
    )
