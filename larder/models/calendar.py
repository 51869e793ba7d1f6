"""The calendar dimension."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from larder.functions.times import day_of_week


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range that the warehouse reports on."""

    first_day: date = date(2020, 1, 1)
    last_day: date = date(2024, 12, 30)

    @property
    def end(self) -> date:
        """The exclusive end date, one day after `last_day`."""
        return self.last_day + timedelta(days=1)

    def holds(self, column: str) -> Column:
        """Return whether a date column is within the calendar range, or null for a null date."""
        return expr(
            f"{column} BETWEEN DATE '{self.first_day}' AND DATE '{self.last_day}'"
        )

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Return one row per date, with its year, month, day and weekday (0 is Sunday)."""
        offsets = spark.range(0, (self.end - self.first_day).days, numPartitions=1)
        dates = offsets.selectExpr(
            f"date_add(DATE '{self.first_day}', int(id)) AS calendar_date"
        )
        date_parts = [
            expr(f"bigint({part}(calendar_date)) AS {part}")
            for part in ("year", "month", "day")
        ]
        return dates.select(
            "*", *date_parts, day_of_week("calendar_date").alias("day_of_week")
        )
