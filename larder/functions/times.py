"""Timestamp parsing and date arithmetic, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofweek,
    hour,
    lit,
    make_dt_interval,
    month,
    regexp_substr,
    to_date,
    year,
)

# Date, `T` or a space, time, up to six fractional digits, optional `Z`. Year zero is rejected.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?Z?\z"

MIN_TIMESTAMP = datetime.min
MAX_TIMESTAMP = datetime.max


def parse_timestamp(column: Column | str) -> Column:
    """Parse the feeds' UTC timestamp format, returning null for other formats or invalid dates.

    A plain cast would also accept dates without a time, surrounding whitespace and zone offsets.
    """
    return regexp_substr(column, lit(TIMESTAMP_PATTERN)).try_cast("timestamp_ntz")


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal. `lit` alone would shift it by the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a `timestamp_ntz` column to the start of the hour."""
    midnight = to_date(timestamp_col).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`, both `timestamp_ntz`."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def day_of_week(date: Column | str) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return (dayofweek(date) - 1).cast("bigint")
