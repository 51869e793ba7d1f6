"""Intermediate views between the feeds and the star schema. `data_dir` holds feeds or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from larder.models import item_logs, items, order_items, orders, promotions
from larder.models.star import Star


def parsed_item_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated item logs with their payloads parsed into typed columns."""
    return item_logs.parse_logs(_load_item_logs(spark, data_dir)).distinct()


def payload_json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand, category and currency of each item log as JSON text."""
    return item_logs.extract_payload_json_text(_load_item_logs(spark, data_dir))


def item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every name in each item log, with its language."""
    return item_logs.explode_item_names(_load_item_logs(spark, data_dir))


def item_version_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item version with its version number, previous price and price change."""
    logs = _load_item_logs(spark, data_dir)
    return items.number_versions(
        item_logs.aggregate_by_log_time(logs), items.log_slices(logs)
    )


def item_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's creation time, first and last log times, and whether it is on sale."""
    return items.build_lifecycles(
        item_logs.aggregate_by_log_time(_load_item_logs(spark, data_dir))
    )


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket entries of every order."""
    return Star.in_folder(spark, data_dir).basket_lines


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's basket size, or the reason the basket can't be parsed."""
    return orders.basket_sizes(Star.in_folder(spark, data_dir).orders)


def asof_item_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join basket entries to the item versions valid at order time, using inclusive bounds."""
    star = Star.in_folder(spark, data_dir)
    return order_items.join_entry_versions(
        star.basket_lines, star.item_history, star.item_slices
    )


def promotion_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join basket entries to every promotion active for the item on the order date."""
    star = Star.in_folder(spark, data_dir)
    entries = star.basket_lines.selectExpr(
        "order_id", "position", "item_key", "to_date(order_timestamp) AS order_date"
    )
    return promotions.with_all_promotions(
        entries, star.promotion_dim, star.basket_slices
    )


def _load_item_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star.in_folder(spark, data_dir).feeds.item_logs
