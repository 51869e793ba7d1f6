"""Identifiers and surrogate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, rlike, unhex, when

# The shop's identifiers: 32 lower-case hex digits.
IDENTIFIER_PATTERN = r"\A[0-9a-f]{32}\z"
PACKED_BYTES = 16
# Other strings are padded beyond PACKED_BYTES to distinguish them from packed identifiers.
_PADDING = bytes(PACKED_BYTES + 1)


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns concatenated as strings, skipping nulls (no separator)."""
    casts_sql = ", ".join(f"CAST({column} AS STRING)" for column in columns)
    return expr(f"md5(concat_ws('', {casts_sql}))")


def is_identifier(column: str) -> Column:
    """Check whether the value matches the identifier format. Returns null for null input."""
    return rlike(column, lit(IDENTIFIER_PATTERN))


def identifier_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns that end in `_id` or `_key`."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return [name for name in string_cols if name.endswith(("_id", "_key"))]


def pack_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Encode string columns as binary, since shuffle compression cannot shrink hex digits.

    Identifiers are halved in size and other strings are stored in full. The encoding preserves
    equality and inequality, but not sort order.
    """

    def pack_column(column: str) -> Column:
        padded = concat(col(column).cast("binary"), lit(_PADDING))
        return when(is_identifier(column), unhex(column)).otherwise(padded)

    return df.withColumns({column: pack_column(column) for column in columns})


def unpack_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Decode columns encoded by `pack_keys` back to strings."""

    def unpack_column(column: str) -> Column:
        unpadded = f"string(substring({column}, 1, length({column}) - {len(_PADDING)}))"
        return expr(
            f"if(length({column}) = {PACKED_BYTES}, lower(hex({column})), {unpadded})"
        )

    return df.withColumns({column: unpack_column(column) for column in columns})
