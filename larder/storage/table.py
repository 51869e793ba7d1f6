"""Table definitions, with schema and primary key validation."""

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from larder.functions.keys import identifier_columns, pack_keys, unpack_keys
from larder.operators.repeats import candidate_duplicate_rows

# Audit columns, populated by the warehouse.
LOAD_TIME = "loaded_timestamp"
RUN_NO = "run_no"


class SchemaMismatch(ValueError):
    """Column names or types do not match the declared schema."""


class KeyViolation(ValueError):
    """A primary key is null or duplicated."""


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    `columns` maps names to Spark SQL types. A `stamped` table also stores each row's load
    timestamp, and an `incremental` table the run number of the load that wrote it. `carried`
    columns are extra columns stored for jobs that request them, and are null if not in the input.

    Rows are partitioned by the month of the time column `month_of`. With `key_fixes_month`, rows
    with the same key are always in the same partition. Every commit records the maximum of the
    `mark` column as a high-water mark. Compaction sorts a keyed table by month, or otherwise by
    its `cluster_by` column.
    """

    layer: str
    name: str
    columns: dict[str, str]
    key: str | None = None
    stamped: bool = False
    incremental: bool = False
    carried: dict[str, str] = field(default_factory=dict)
    month_of: str | None = None
    key_fixes_month: bool = False
    mark: str | None = None
    cluster_by: str | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def stored_columns(self) -> dict[str, str]:
        load_time = {LOAD_TIME: "timestamp"} if self.stamped else {}
        run_no = {RUN_NO: "int"} if self.incremental else {}
        return self.columns | self.carried | load_time | run_no

    def with_columns(self, columns: dict[str, str]) -> "Table":
        """Return a copy of the definition with additional columns, such as the arrival time."""
        return replace(self, columns=self.columns | columns)

    def project(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns of `df`, in the declared order."""
        return df.selectExpr(*self.columns)

    def storable(self, df: DataFrame) -> DataFrame:
        """Select the declared columns plus any `carried` columns present in `df`."""
        return df.selectExpr(*self.columns, *self.carried.keys() & set(df.columns))

    def key_violations(self, df: DataFrame) -> DataFrame:
        """Return the null or duplicate primary key values in `df`, with their row counts."""
        candidates = candidate_duplicate_rows(df.select(self.key), self.key)
        id_columns = identifier_columns(candidates)
        counts = pack_keys(candidates, *id_columns).groupBy(self.key).count()
        return unpack_keys(
            counts.filter(f"count > 1 OR {self.key} IS NULL"), *id_columns
        ).selectExpr(
            f"'{self.name}' AS table_name",
            f"CAST({self.key} AS STRING) AS key_value",
            "count AS row_count",
        )


def month_name(time_column: str) -> Column:
    """Format a time column as `yyyy-MM`. Null becomes `none`, which sorts after all months."""
    return expr(f"coalesce(left(string(to_date({time_column})), 7), 'none')")


def schema_ddl(columns: dict[str, str]) -> str:
    """Format columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(
    label: str, actual: dict[str, str], expected: dict[str, str]
) -> None:
    """Raise `SchemaMismatch`, listing every difference, if column names or types do not match."""
    differences = [f"{name} is missing" for name in expected if name not in actual]
    differences += [
        f"{name} is not declared" for name in actual if name not in expected
    ]
    differences += [
        f"{name} is {actual[name]}, not {data_type}"
        for name, data_type in expected.items()
        if actual.get(name, data_type) != data_type
    ]
    if differences:
        raise SchemaMismatch(f"{label}: {'; '.join(differences)}")
