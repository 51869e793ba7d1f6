"""Entry points for the mining jobs and models, run on the feeds or the warehouse in `data_dir`.

Models are trained on data before a fixed cutoff date and evaluated on the data after it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from larder.mining import baskets, segments, sketches
from larder.mining.anomalies import score_order_anomalies
from larder.mining.categories import predict_categories
from larder.mining.forecast import category_demand
from larder.mining.recommendations import recommend
from larder.mining.repeat_purchase import repeat_purchase
from larder.models.star import Star
from larder.storage.warehouse import Warehouse

HOLDOUT_START = date(2024, 10, 1)
FIRST_FORECAST_WEEK = date(2024, 10, 7)


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that occur in at least three baskets, with their lift."""
    return baskets.find_item_pairs(_load_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of any size with at least 0.5% support and at least ten baskets."""
    return baskets.find_frequent_itemsets(_load_baskets(spark, data_dir))


def item_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into connected components of strong co-purchase pairs."""
    return baskets.find_affinity_groups(_load_baskets(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day, per month and overall from stored daily sketches."""
    daily = sketches.build_daily_customer_sketches(
        Star.in_folder(spark, data_dir).order_fact
    )
    stored = Warehouse.scratch(spark).replace(sketches.DAILY_CUSTOMER_SKETCHES, daily)
    return sketches.estimate_active_customers(stored)


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of basket value and delivery distance."""
    return sketches.estimate_order_quantiles(Star.in_folder(spark, data_dir).order_fact)


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that occur in at least 1% of all baskets, with their counts."""
    return sketches.find_top_items(Star.in_folder(spark, data_dir).basket_lines)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments by recency, frequency and spend."""
    star = Star.in_folder(spark, data_dir)
    return segments.segment_customers(star.order_fact, star.calendar)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of reordering within 90 days, with the actual outcome."""
    return repeat_purchase(Star.in_folder(spark, data_dir).order_fact, HOLDOUT_START)


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items to each customer that they have not bought yet."""
    return recommend(Star.in_folder(spark, data_dir).basket_lines, HOLDOUT_START)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast eight weeks of demand per category, alongside actual demand."""
    return category_demand(
        Star.in_folder(spark, data_dir).order_item_fact, FIRST_FORECAST_WEEK
    )


def item_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorised items and a holdout set (keys ending in 0, 1 or 2)."""
    held_out = expr("right(item_key, 1) IN ('0', '1', '2')")
    return predict_categories(Star.in_folder(spark, data_dir).current_items, held_out)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score orders for value, fee, distance and basket anomalies, and name the strongest signal."""
    star = Star.in_folder(spark, data_dir)
    return score_order_anomalies(star.order_fact, star.order_item_fact)


def _load_baskets(spark: SparkSession, data_dir: str) -> baskets.Baskets:
    return baskets.Baskets(Star.in_folder(spark, data_dir).basket_lines)
