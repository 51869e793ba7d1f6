"""Approximate aggregates with known error bounds, computed from fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, percentile_approx

from larder.functions.amounts import total
from larder.reports.customers import HAS_CUSTOMER_AND_DATE
from larder.session import materialize
from larder.storage.table import Table

# 2^15 HyperLogLog registers give a standard error of 0.6%.
REGISTER_BITS = 15

# The rank error of a quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (50, 90, 99)

DAILY_CUSTOMER_SKETCHES = Table(
    "summaries",
    "daily_customer_sketches",
    {"order_date": "date", "orders": "bigint", "customers": "binary"},
    stamped=True,
)


def build_daily_customer_sketches(order_fact: DataFrame) -> DataFrame:
    """Return the order count and a mergeable HyperLogLog sketch of customers for each day."""
    # Hash the key first so that empty strings, which the sketch ignores, are counted too.
    return (
        order_fact.filter(HAS_CUSTOMER_AND_DATE)
        .groupBy("order_date")
        .agg(
            expr("count(*) AS orders"),
            expr(
                f"hll_sketch_agg(xxhash64(customer_id), {REGISTER_BITS}) AS customers"
            ),
        )
    )


def estimate_active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and all-time distinct customer counts from the sketches."""
    periods = daily_sketches.selectExpr(
        "*",
        """stack(3, 'day', order_date, 'month', trunc(order_date, 'month'), 'all', NULL)
           AS (level, period)""",
    )
    return (
        periods.groupBy("level", "period")
        .agg(
            expr("coalesce(period, min(order_date)) AS period_start"),
            expr("sum(orders) AS orders"),
            expr("hll_sketch_estimate(hll_union_agg(customers)) AS customers"),
        )
        .drop("period")
    )


def estimate_order_quantiles(order_fact: DataFrame) -> DataFrame:
    """Estimate the monthly median and upper percentiles of basket value and delivery distance."""
    # Scale both measures by 100 to get integers, which the sketch returns without precision loss.
    values = order_fact.filter("order_date IS NOT NULL").selectExpr(
        "trunc(order_date, 'month') AS order_month",
        """stack(2, 'basket_value', bigint(total_basket_value * 100),
                    'distance', delivery_distance_line_meters * 100L) AS (measure, hundredths)""",
    )
    probabilities = [percent / 100 for percent in PERCENTILES]
    summaries = (
        values.filter("hundredths IS NOT NULL")
        .groupBy("order_month", "measure")
        .agg(
            expr("count(*) AS n"),
            percentile_approx("hundredths", probabilities, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("pct", lit(list(PERCENTILES)))
    )
    return summaries.selectExpr(
        "order_month", "measure", "n", "inline(arrays_zip(pct, estimate))"
    ).selectExpr(
        "order_month",
        "measure",
        "pct",
        "n",
        "CAST(estimate * 0.01 AS decimal(12,2)) AS estimate",
    )


def find_top_items(entries: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the items found in at least `min_percent` of all baskets, with their basket counts.

    No sketch is needed. Partial aggregation before the shuffle reduces each hot item to one row
    per task, so the counts are exact at any scale.
    """
    counts = materialize(
        entries.groupBy("order_id")
        .agg(expr("collect_set(item_key) AS items"))
        .selectExpr("posexplode(items) AS (index, item_key)")
        .groupBy("item_key")
        .agg(
            expr("count(*) AS baskets"), expr("count_if(index = 0) AS first_in_basket")
        )
    )
    [total_baskets] = counts.select(total("first_in_basket", "bigint")).first()
    frequent_items = counts.filter(col("baskets") * 100 >= total_baskets * min_percent)
    return frequent_items.selectExpr(
        "item_key", "baskets", f"{total_baskets}L AS total_baskets"
    )
