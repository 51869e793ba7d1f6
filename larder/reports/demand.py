"""Reports on order demand by time and delivery distance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, expr, trunc

from larder.functions.amounts import total
from larder.functions.times import day_of_week
from larder.models.calendar import Calendar
from larder.operators.median import exact_median
from larder.session import materialize

# Maps each report column to the order amount column that it sums.
AMOUNTS = {
    "basket_value": "total_basket_value",
    "service_fees": "service_fee",
    "courier_fees": "courier_base_fee",
}
MAX_DISTANCE_BAND_KM = 10
UNKNOWN_BAND = -1


def daily_sales(order_fact: DataFrame, calendar: Calendar) -> DataFrame:
    """Return orders, customers, basket value, fees and rolling 7-day value per calendar day."""
    # Pre-aggregate to limit skew: each customer's window partition has at most one row per date.
    customer_days = order_fact.groupBy("customer_id", "order_date").agg(
        expr("count(*) AS orders"),
        *[expr(f"sum({amount}) AS {name}") for name, amount in AMOUNTS.items()],
    )
    first_order_date = F.min("order_date").over(Window.partitionBy("customer_id"))
    daily_totals = (
        customer_days.withColumn("first_day", first_order_date)
        .groupBy(expr("order_date AS calendar_date"))
        .agg(
            expr("sum(orders) AS orders"),
            expr("count(customer_id) AS customers"),
            expr(
                "count(customer_id) FILTER (WHERE order_date = first_day) AS new_customers"
            ),
            *[expr(f"sum({name}) AS {name}") for name in AMOUNTS],
        )
    )
    # Explode each day so it also contributes to the rolling totals of the next six days.
    exploded = (
        calendar.dimension(order_fact.sparkSession)
        .join(daily_totals, "calendar_date", "left")
        .withColumn("age", expr("explode(sequence(0, 6))"))
        .withColumn("calendar_date", date_add("calendar_date", "age"))
        .filter(calendar.holds("calendar_date"))
    )
    count_cols = ("orders", "customers", "new_customers")
    return exploded.groupBy("calendar_date").agg(
        *[
            total(f"if(age = 0, {name}, NULL)", "bigint").alias(name)
            for name in count_cols
        ],
        *[total(f"if(age = 0, {name}, NULL)").alias(name) for name in AMOUNTS],
        total("basket_value").alias("basket_value_7d"),
    )


def delivery_distance_fees(order_fact: DataFrame) -> DataFrame:
    """Return orders, basket value, fees and fee-to-value ratio per month and 1 km distance band."""
    distance_col = "delivery_distance_line_meters"
    band_expr = f"if({distance_col} >= 0, int(least({distance_col} div 1000, {MAX_DISTANCE_BAND_KM})), {UNKNOWN_BAND})"
    band_totals = (
        order_fact.filter("order_date IS NOT NULL")
        .withColumns(
            {
                "order_month": trunc("order_date", "month"),
                "distance_km": expr(band_expr),
            }
        )
        .groupBy("order_month", "distance_km")
        .agg(
            expr("count(*) AS orders"),
            *[total(amount).alias(name) for name, amount in AMOUNTS.items()],
        )
    )
    fee_ratio = "double(service_fees + courier_fees) / double(basket_value)"
    return band_totals.selectExpr(
        "*", f"if(basket_value > 0, {fee_ratio}, NULL) AS fee_ratio"
    )


def weekday_hour_demand(order_fact: DataFrame, calendar: Calendar) -> DataFrame:
    """Return order count, daily average and exact median value for all 168 weekday-hour slots."""
    slot_keys = ["day_of_week", "hour_of_day"]
    value_counts = materialize(
        order_fact.filter(calendar.holds("order_date"))
        .groupBy(
            day_of_week("order_date").alias("day_of_week"),
            expr("hour(order_timestamp) AS hour_of_day"),
            "total_basket_value",
        )
        .agg(
            expr("count(*) AS orders"),
            expr("min(order_date) AS first_day"),
            expr("max(order_date) AS last_day"),
        )
    )
    first_day, last_day = value_counts.selectExpr(
        "min(first_day)", "max(last_day)"
    ).first()
    slots = (
        calendar.dimension(order_fact.sparkSession)
        .groupBy("day_of_week")
        .agg(count_if(col("calendar_date").between(first_day, last_day)).alias("days"))
        .withColumn("hour_of_day", expr("explode(sequence(0, 23))"))
    )
    order_counts = value_counts.groupBy(*slot_keys).agg(expr("sum(orders) AS orders"))
    medians = exact_median(
        value_counts, slot_keys, "total_basket_value", weight="orders"
    )
    return (
        slots.join(order_counts, slot_keys, "left")
        .join(medians, slot_keys, "left")
        .selectExpr(
            *slot_keys,
            "coalesce(orders, 0) AS orders",
            "try_divide(coalesce(orders, 0), days) AS orders_per_day",
            "median AS median_value",
        )
    )
