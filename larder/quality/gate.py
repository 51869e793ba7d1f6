"""Quality gate that runs all declared tests on a stored warehouse to pass or fail a release."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from larder.functions.amounts import total
from larder.models.star import Star, StoredStar
from larder.operators.repeats import candidate_duplicate_rows
from larder.operators.stack import union_all
from larder.quality import feed_checks, integrity, load_audits
from larder.quality.suite import SuiteOutcome, outcome_of, suite_results
from larder.storage.table import Table
from larder.storage.warehouse import Warehouse
from larder.tables import CORE_TABLES, ORDER_FACT, ORDER_ITEM_FACT

# The columns that uniquely identify a row in each fact table.
GRAINS = ((ORDER_FACT, ("order_id",)), (ORDER_ITEM_FACT, ("order_id", "item_id")))

GATE_RESULTS = Table(
    "audit",
    "gate_results",
    {
        "check_name": "string",
        "subject": "string",
        "failures": "bigint",
        "passed": "boolean",
    },
    stamped=True,
)


def run_gate(warehouse: Warehouse) -> SuiteOutcome:
    """Count and store failures per check and subject. The gate passes only if there are none.

    All tests run even if some fail. Tables with schema mismatches are tested on their readable data.
    """
    star = StoredStar(warehouse, partial(_read_with_declared_schema, warehouse))
    checks = _data_checks(star) | {
        "check_table_contracts": _count_schema_mismatches(warehouse)
    }
    counts = union_all(
        df.toDF("subject", "failures").withColumn("check_name", lit(name))
        for name, df in checks.items()
    )
    totals = counts.groupBy("check_name", "subject").agg(
        total("failures", "bigint").alias("failures")
    )
    results = warehouse.replace(
        GATE_RESULTS, totals.selectExpr("*", "failures = 0 AS passed")
    )
    failed = results.filter("NOT passed").selectExpr(
        "concat_ws(' ', check_name, subject)"
    )
    return outcome_of(results, failed)


def _data_checks(star: Star) -> dict[str, DataFrame]:
    """Return (subject, failure count) rows for each check, with at least one row per subject."""

    def add_zero_counts(subjects: Iterable[str], failures: DataFrame) -> DataFrame:
        subject_col = explode(lit(list(subjects)))
        return failures.union(
            star.spark.range(1, numPartitions=1).select(subject_col, lit(0))
        )

    def count_failures(subject: str, failures: DataFrame) -> DataFrame:
        return failures.selectExpr(f"'{subject}' AS subject", "count(*) AS failures")

    def find_duplicates(table: Table, grain: tuple[str, ...]) -> DataFrame:
        candidates = candidate_duplicate_rows(star.read(table), *grain)
        return candidates.groupBy(*grain).count().filter("count > 1")

    pk_results = integrity.primary_keys(star)
    fk_results = integrity.referential_integrity(star)
    malformed = feed_checks.malformed_identifiers(star.feeds, star.basket_lines)
    sources = [
        f"{source}.{name}"
        for source, names in feed_checks.IDENTIFIERS.items()
        for name in names
    ]
    unaccepted = feed_checks.unaccepted_values(star.item_history, star.promotion_dim)
    overlapping = load_audits.overlapping_versions(star.item_history)
    slices = star.item_slices
    unmatched_lines = integrity.lines_without_version(
        star.basket_lines, star.item_history, slices
    )
    invalid_dates = feed_checks.implausible_order_dates(star.order_fact, star.calendar)
    return {
        "warehouse_test_suite": suite_results(star.read).select(
            "test_name", "failing_rows"
        ),
        "check_primary_keys": pk_results.selectExpr(
            "table_name", "null_keys + repeated_keys"
        ),
        "check_referential_integrity": fk_results.select("relation", "orphan_rows"),
        "check_identifier_format": add_zero_counts(
            sources, malformed.select("source", "row_count")
        ),
        "check_accepted_values": add_zero_counts(
            feed_checks.ACCEPTED_VALUES, unaccepted.select("column_name", "row_count")
        ),
        "check_scd_versions": count_failures("item_history", overlapping),
        "check_lines_without_version": count_failures(
            "order_item_fact", unmatched_lines
        ),
        "check_order_dates": count_failures("order_fact", invalid_dates),
        "grain": union_all(
            count_failures(table.name, find_duplicates(table, grain))
            for table, grain in GRAINS
        ),
    }


def _count_schema_mismatches(warehouse: Warehouse) -> DataFrame:
    """Count the missing, extra and wrongly typed columns in each core table's files."""
    counts = []
    for table in CORE_TABLES:
        actual_types = dict(warehouse.read_as_found(table).dtypes)
        columns = table.columns.keys() | (
            actual_types.keys() - table.stored_columns.keys()
        )
        mismatches = sum(
            actual_types.get(name) != table.columns.get(name) for name in columns
        )
        counts.append(f"('{table.name}', {mismatches})")
    return warehouse.spark.sql(f"VALUES {', '.join(counts)}")


def _read_with_declared_schema(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a table cast to its declared schema. Missing columns and failed casts become null."""
    df = warehouse.read_as_found(table)
    return df.selectExpr(
        *[
            f"try_cast({name if name in df.columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in table.stored_columns.items()
        ]
    )
