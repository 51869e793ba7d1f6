"""Data quality checks that run on the feeds or the warehouse in `data_dir`.

If `data_dir` contains feeds, checks on stored tables first build them in a scratch warehouse.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder import tables
from larder.models.star import Star, find_warehouse
from larder.operators.stack import union_all
from larder.plans.build import build_core_only, build_warehouse
from larder.plans.incremental import ScheduledRun
from larder.plans.queries import DELIVERY_CUTOFFS, replay_loads
from larder.quality import feed_checks, integrity, load_audits, rules
from larder.quality.gate import run_gate
from larder.session import run_concurrently
from larder.sources.csv_files import (
    validate_files,
    validate_lines,
    read_line_table,
    rejected_lines,
)
from larder.sources.feeds import ALL_FEEDS, Feed, Feeds
from larder.storage.table import LOAD_TIME
from larder.storage.warehouse import Warehouse


def warehouse_test_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on a fully built warehouse, log the outcome and return the results."""
    warehouse = find_warehouse(spark, data_dir)
    if warehouse is None:
        warehouse = Warehouse.scratch(spark)
        build_warehouse(warehouse, Feeds.in_folder(spark, data_dir))
    return run_gate(warehouse).results


def check_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with no first order date, an incorrect repeat flag or negative spend."""
    violations = rules.violations(
        Star.in_folder(spark, data_dir).customer_dim, rules.CUSTOMER_RULES
    )
    return violations.select("customer_id", "rule", "total_orders", "total_spent")


def check_current_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue items with an invalid price, VAT rate, weight or currency."""
    items = Star.in_folder(spark, data_dir).current_items
    return rules.violations(items, rules.CURRENT_ITEM_RULES).select("item_key", "rule")


def check_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item versions with a missing price or an invalid price, VAT rate, weight or currency."""
    violations = rules.violations(
        Star.in_folder(spark, data_dir).item_history, rules.ITEM_VERSION_RULES
    )
    return violations.select("log_item_id", "item_key", "rule")


def check_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotions with reversed dates, missing values or an out-of-range discount."""
    return rules.violations(
        Star.in_folder(spark, data_dir).promotion_dim, rules.PROMOTION_RULES
    )


def check_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders with a negative amount, an out-of-range distance or a future load time."""
    warehouse = find_warehouse(spark, data_dir)
    if warehouse is None:
        warehouse = Warehouse.scratch(spark)
        orders = Star.in_folder(spark, data_dir).order_fact
        warehouse.replace(tables.ORDER_FACT, orders, enforce_key=False)
    stored_orders = warehouse.read(tables.ORDER_FACT, LOAD_TIME)
    return rules.violations(stored_orders, rules.ORDER_RULES).select("order_id", "rule")


def check_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with an invalid count, price, weight, currency or discount."""
    lines = Star.in_folder(spark, data_dir).order_item_fact
    violations = rules.violations(lines, rules.ORDER_ITEM_RULES)
    return violations.select("order_item_id", "order_id", "rule")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of the item history and both fact tables."""
    return integrity.missing_values(Star.in_folder(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each core table's primary key is non-null and unique."""
    return integrity.primary_keys(Star.in_folder(spark, data_dir).sharing_inputs())


def check_table_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored core tables' schemas and return each column's type and null count."""
    return integrity.column_profile(_build_core_warehouse(spark, data_dir))


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key of the fact and promotion tables."""
    return integrity.referential_integrity(
        Star.in_folder(spark, data_dir).sharing_inputs()
    )


def check_lines_without_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that have no valid item version at order time, with the reason."""
    star = Star.in_folder(spark, data_dir)
    slices = star.item_slices
    return integrity.lines_without_version(star.basket_lines, star.item_history, slices)


def check_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every CSV file with any missing or extra columns in its header."""
    return union_all(
        validate_files(read_line_table(spark, data_dir, feed), feed)
        for feed in ALL_FEEDS
    )


def check_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the CSV lines that the loads reject, with the rejection reason."""

    def get_rejected_lines(feed: Feed) -> DataFrame:
        return rejected_lines(
            validate_lines(read_line_table(spark, data_dir, feed), feed), feed
        )

    lines = union_all(
        run_concurrently(
            spark, *[partial(get_rejected_lines, feed) for feed in ALL_FEEDS]
        )
    )
    return Warehouse.scratch(spark).replace(tables.REJECTED_LINES, lines)


def check_identifier_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers in the feeds and baskets that are not 32 lower-case hex digits."""
    star = Star.in_folder(spark, data_dir)
    return feed_checks.malformed_identifiers(star.feeds, star.basket_lines)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currencies, item categories and promotion types outside the accepted values."""
    star = Star.in_folder(spark, data_dir)
    return feed_checks.unaccepted_values(star.item_history, star.promotion_dim)


def check_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item logs and purchases whose JSON is missing, malformed or of the wrong type."""
    return feed_checks.unparseable_documents(Star.in_folder(spark, data_dir).feeds)


def check_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases received more than once, as exact duplicates, resends or corrections."""
    return feed_checks.duplicate_purchases(
        Star.in_folder(spark, data_dir).feeds.purchase_logs
    )


def check_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders dated outside the calendar range or after their arrival time."""
    star = Star.in_folder(spark, data_dir)
    return feed_checks.implausible_order_dates(star.orders, star.calendar)


def check_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase rows that the high-water mark excludes from the three scheduled loads."""
    staged_orders = Star.in_folder(spark, data_dir).staged_orders
    return load_audits.skipped_purchases(staged_orders, DELIVERY_CUTOFFS)


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of item logs and purchases arriving within an hour, a day, a week, etc."""
    return load_audits.arrival_delays(Star.in_folder(spark, data_dir).feeds)


def check_promotion_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotions with overlapping date ranges for the same item."""
    return feed_checks.overlapping_promotions(
        Star.in_folder(spark, data_dir).promotion_dim
    )


def check_scd_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose stored SCD versions overlap after scheduled loads of the item history."""
    feeds = Feeds.in_folder(spark, data_dir)
    load_fn = ScheduledRun.load_item_history
    warehouse = find_warehouse(spark, data_dir) or replay_loads(feeds, load_fn)
    return load_audits.overlapping_versions(warehouse.read(tables.ITEM_HISTORY))


def _build_core_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = find_warehouse(spark, data_dir)
    if warehouse is None:
        warehouse = Warehouse.scratch(spark)
        build_core_only(warehouse, Feeds.in_folder(spark, data_dir))
    return warehouse
