"""Report entry points. Each report is computed from the feeds or the warehouse in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from larder.models.item_logs import aggregate_by_log_time
from larder.models.items import current_items
from larder.models.legacy_lines import LEGACY_BASKET_ENTRIES
from larder.models.orders import order_states
from larder.models.star import Star
from larder.reports import catalogue, customers, demand, migration, promotions, sales
from larder.session import materialize


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, value and fees for every calendar day."""
    star = Star.in_folder(spark, data_dir)
    return demand.daily_sales(star.order_fact, star.calendar)


def delivery_distance_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fees with basket value by month and delivery distance."""
    return demand.delivery_distance_fees(Star.in_folder(spark, data_dir).order_fact)


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and median order value by weekday and hour."""
    star = Star.in_folder(spark, data_dir)
    return demand.weekday_hour_demand(star.order_fact, star.calendar)


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, category and brand as of order time, with subtotals."""
    return sales.category_rollup(Star.in_folder(spark, data_dir).order_item_fact)


def top_items_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling items of each month."""
    star = Star.in_folder(spark, data_dir)
    ranking = materialize(sales.best_sellers(star.basket_lines))
    return sales.with_current_names(
        ranking, current_items(star.history_of_items(ranking))
    )


def vat_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales including and excluding VAT by month, currency and VAT rate."""
    return sales.vat_by_month(Star.in_folder(spark, data_dir).priced_lines)


def basket_value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's reported value with the total of its lines."""
    star = Star.in_folder(spark, data_dir)
    return sales.basket_value_reconciliation(star.order_fact, star.order_item_fact)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per category, using the price paid."""
    return sales.price_elasticity(Star.in_folder(spark, data_dir).order_item_fact)


def catalog_month_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the catalogue as of the start of each month."""
    star = Star.in_folder(spark, data_dir)
    return catalogue.month_snapshots(star.item_history, star.calendar)


def item_time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's average monthly price, weighted by the duration of each version."""
    star = Star.in_folder(spark, data_dir)
    return catalogue.time_weighted_prices(star.item_history, star.calendar)


def item_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attributes changed by each item version, with their old and new values."""
    star = Star.in_folder(spark, data_dir)
    return catalogue.attribute_changes(materialize(star.item_history), star.log_slices)


def item_sale_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which an item had no price, with its sales during each one."""
    star = Star.in_folder(spark, data_dir)
    slices = star.item_slices
    return catalogue.sale_gaps(
        aggregate_by_log_time(star.feeds.item_logs), star.basket_lines, slices
    )


def migration_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly lines, units and value under the legacy rules with the correct totals."""
    star = Star.in_folder(spark, data_dir).sharing_inputs()
    legacy_lines = star.legacy_lines("order", LEGACY_BASKET_ENTRIES)
    return migration.monthly_differences(legacy_lines, star.order_item_fact)


def promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sales during each promotion with the preceding four weeks."""
    star = Star.in_folder(spark, data_dir)
    return promotions.performance(star.promotion_dim, star.basket_lines)


def promotion_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods in which each item was on promotion."""
    return promotions.periods(Star.in_folder(spark, data_dir).promotion_dim)


def promotion_prior_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promotion's price with the item's lowest price in the preceding 30 days."""
    star = Star.in_folder(spark, data_dir)
    return promotions.prior_prices(star.promotion_dim, star.item_history)


def customer_promotion_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's promotional purchases and savings."""
    star = Star.in_folder(spark, data_dir)
    return customers.promotion_use(star.order_fact, star.order_item_fact)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly cohort of new customers who order again in later months."""
    return customers.cohort_retention(Star.in_folder(spark, data_dir).order_fact)


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's position in its customer's order history."""
    star = Star.in_folder(spark, data_dir)
    slices = customers.customer_slices(order_states(star.staged_orders))
    return customers.order_sequence(star.order_fact, slices)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling 7-day and 28-day active customer counts for every calendar day."""
    star = Star.in_folder(spark, data_dir)
    return customers.rolling_active(star.order_fact, star.calendar)
