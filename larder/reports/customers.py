"""Reports on customer acquisition, retention and churn.

The guest account holds a large share of all orders. To handle this skew, each report either
aggregates to one row per customer and day or month before applying a window, or splits high-volume
customers into slices.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, lead, least, lit

from larder.functions.amounts import MONEY_TYPE, total
from larder.functions.times import months_apart
from larder.models.calendar import Calendar
from larder.operators.running import (
    last_non_null_before,
    sum_before,
    with_running_measures,
)
from larder.operators.slices import Slices, plan_slices
from larder.reports.sales import DISCOUNT_VALUE

HAS_CUSTOMER_AND_DATE = "customer_id IS NOT NULL AND order_date IS NOT NULL"
WEEK_DAYS = 7
LAPSE_DAYS = 28

_ORDER_SEQUENCE = ("order_timestamp", "order_id")


def promotion_use(order_fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each customer's promotion usage and savings, and whether their first order had one."""
    per_order = lines.groupBy("order_id").agg(
        expr("any(had_promotion) AS promoted"),
        expr("sum(item_count) AS units"),
        expr("sum(item_count) FILTER (WHERE had_promotion) AS promo_units"),
        expr(f"sum({DISCOUNT_VALUE}) FILTER (WHERE had_promotion) AS saved_value"),
    )
    sort_key = (
        f"if(order_timestamp IS NULL, NULL, struct({', '.join(_ORDER_SEQUENCE)}))"
    )
    return (
        order_fact.filter("customer_id IS NOT NULL")
        .join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS total_orders"),
            expr("count_if(promoted) AS promo_orders"),
            total("units", "bigint").alias("units"),
            total("promo_units", "bigint").alias("promo_units"),
            total("saved_value", "decimal(38,6)").alias("saved_value"),
            expr(
                f"min_by(coalesce(promoted, false), {sort_key}) AS first_order_promoted"
            ),
        )
    )


def cohort_retention(order_fact: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    active_months = (
        order_fact.filter(HAS_CUSTOMER_AND_DATE)
        .groupBy("customer_id", expr("trunc(order_date, 'month') AS month"))
        .agg(expr("sum(total_basket_value) AS spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = active_months.groupBy(
        "cohort_month", months_apart("cohort_month", "month").alias("months_since")
    ).agg(expr("count(*) AS active_customers"), total("spend").alias("basket_value"))
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "basket_value",
    )


def customer_slices(orders: DataFrame) -> Slices:
    """Plan slice boundaries for customers with too many orders for a single task."""
    return plan_slices(
        orders, lambda df: df.select("customer_id", *_ORDER_SEQUENCE).dropna()
    )


def order_sequence(order_fact: DataFrame, slices: Slices) -> DataFrame:
    """Number each customer's orders and add days since the previous order and cumulative spend."""
    order_value = "coalesce(total_basket_value, 0)"
    measures = {
        "earlier_orders": sum_before(lit(1)),
        "earlier_spend": sum_before(expr(order_value)),
        "previous_date": last_non_null_before(col("order_date")),
    }
    valid_orders = order_fact.filter(HAS_CUSTOMER_AND_DATE)
    sequenced = with_running_measures(
        valid_orders, "customer_id", _ORDER_SEQUENCE, slices, measures
    )
    return sequenced.selectExpr(
        "order_id",
        "customer_id",
        "earlier_orders + 1 AS order_no",
        "datediff(order_date, previous_date) AS days_since_previous",
        f"CAST(earlier_spend + {order_value} AS {MONEY_TYPE}) AS spend_to_date",
    )


def rolling_active(order_fact: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute exact rolling 7-day and 28-day active customer counts for every calendar day.

    On any date, a customer is counted only through their most recent order date. This makes the
    counts additive and avoids merging sets of distinct customers. `lapsed` counts customers whose
    latest order has just left the 28-day window.
    """
    next_order_date = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    days_as_latest = least(datediff(next_order_date, "order_date"), lit(LAPSE_DAYS + 1))
    recency_counts = (
        order_fact.filter(HAS_CUSTOMER_AND_DATE)
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("days_latest", days_as_latest)
        .groupBy("order_date", "days_latest")
        .count()
        .selectExpr(
            "order_date", "count", "explode(sequence(0, days_latest - 1)) AS age"
        )
        .withColumn("calendar_date", date_add("order_date", "age"))
    )
    return (
        calendar.dimension(order_fact.sparkSession)
        .unionByName(
            recency_counts.filter(calendar.holds("calendar_date")),
            allowMissingColumns=True,
        )
        .groupBy("calendar_date")
        .agg(
            total(f"if(age < {WEEK_DAYS}, count, 0)", "bigint").alias("active_7d"),
            total(f"if(age < {LAPSE_DAYS}, count, 0)", "bigint").alias("active_28d"),
            total(f"if(age = {LAPSE_DAYS}, count, 0)", "bigint").alias("lapsed"),
        )
    )
