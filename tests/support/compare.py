"""Helpers for comparing Spark results with their SQL definitions and with each other."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.definitions import get_sql_definition
from larder.sources.feeds import ALL_FEEDS, PROMO_LOGS

FEED_TABLES = [
    PROMO_LOGS,
    *(name for feed in ALL_FEEDS for name in (feed.name, feed.csv_name)),
]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement over the feed tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in FEED_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the SQL definition of `name` and return its result."""
    return run_sql(data_dir, get_sql_definition(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    differing_columns = [
        name for name in actual.column_names if not actual[name].equals(expected[name])
    ]
    for name in differing_columns:
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _is_close(
                *pair
            ), f"found {_row(actual, index)}, expected {_row(expected, index)}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = _sort_table((df.select(*columns) if columns else df).toArrow())
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so that rounding errors can't change the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in fields], null_placement="at_start"
    )


def _row(table: pa.Table, index: int) -> dict:
    return table.slice(index, 1).to_pylist()[0]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
