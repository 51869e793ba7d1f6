"""Weekly demand forecasting per category."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, lit, when

LEVEL_WEEKS = 8
TREND_WEEKS = 52
TREND_DAMPING = 0.5


def category_demand(lines: DataFrame, first_week: date, weeks: int = 8) -> DataFrame:
    """Forecast weekly order line counts per category from `first_week`, with the `actual` counts.

    The forecast is the recent weekly mean, extrapolated with a damped least-squares trend over the
    last year. Both are weighted sums of past counts, so one aggregation fits all categories, and
    missing weeks count as zero without gap filling.
    """
    weekly = (
        lines.filter("item_category IS NOT NULL AND order_date IS NOT NULL")
        .withColumn(
            "week", expr(f"floor(datediff(order_date, DATE '{first_week}') / 7)")
        )
        .groupBy("item_category", "week")
        .count()
    )
    # Past weeks are numbered -1, -2, ..., so the last n of them centre on -(n + 1) / 2.
    level_centre, trend_centre = (
        -(span + 1) / 2 for span in (LEVEL_WEEKS, TREND_WEEKS)
    )
    week_sum_of_squares = TREND_WEEKS * (TREND_WEEKS**2 - 1) / 12
    week, demand = col("week"), col("count")

    def sum_over_weeks(first: int, last: int, value: Column) -> Column:
        return F.sum(when(week.between(first, last), value).otherwise(0))

    fitted = weekly.groupBy("item_category").agg(
        F.min(week).alias("earliest_week"),
        (sum_over_weeks(-LEVEL_WEEKS, -1, demand) / LEVEL_WEEKS).alias("level"),
        (
            sum_over_weeks(-TREND_WEEKS, -1, demand * (week - trend_centre))
            / week_sum_of_squares
        ).alias("slope"),
        array(
            *[sum_over_weeks(offset, offset, demand) for offset in range(weeks)]
        ).alias("actuals"),
    )
    forecast = col("level") + TREND_DAMPING * col("slope") * (week - level_centre)
    return (
        fitted.filter("earliest_week < 0")
        .selectExpr("*", "posexplode(actuals) AS (week, actual)")
        .select(
            "item_category",
            expr(f"date_add(DATE '{first_week}', 7 * week) AS week_start"),
            "actual",
            greatest(forecast, lit(0.0)).alias("forecast"),
        )
    )
