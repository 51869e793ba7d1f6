"""Factories for feed rows. Fields that a test doesn't specify get valid defaults."""

import json
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from larder.sources.feeds import ITEM_LOGS, PROMOS, PURCHASE_LOGS, Feeds
from larder.storage.table import schema_ddl
from tests.support.messy_shop import arrow_table


def parse_datetime(text: str | None) -> datetime | None:
    """Parse an ISO date or datetime string, passing None through."""
    return text and datetime.fromisoformat(text)


def make_item_log(
    log_id, item_key, event_time, price=2, vat=25, arrived=None, **overrides
) -> tuple:
    pricing = {
        "currency": " EUR",
        "product_base_price": price,
        "vat_rate_in_percent": vat,
    }
    payload = {
        "name": [{"lang": "en", "value": item_key}],
        "price_attributes": [pricing],
    } | overrides
    return (
        log_id,
        item_key,
        _time_text(event_time),
        json.dumps(payload),
        parse_datetime(arrived or event_time),
    )


def make_promo(item_key, start, end, discount=10, promo_type="discount") -> tuple:
    return (
        date.fromisoformat(start),
        date.fromisoformat(end),
        item_key,
        promo_type,
        discount,
    )


def make_purchase(
    order_id, event_time, basket="", customer="ann", basket_value="10.00", arrived=None
) -> tuple:
    """Build a purchase log row. Each character or element of `basket` is an item key with quantity 1."""
    basket_json = json.dumps(
        [{"item_key": item_key, "item_count": 1} for item_key in basket]
    )
    amounts = Decimal("1.00"), Decimal("2.00"), Decimal(basket_value)
    return (
        _time_text(event_time),
        order_id,
        customer,
        1500,
        *amounts,
        basket_json,
        parse_datetime(arrived or event_time),
    )


def make_df(
    spark: SparkSession, columns: dict[str, str], rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(arrow_table(columns, rows), schema_ddl(columns))


def make_feeds(spark: SparkSession, logs=(), promos=(), purchases=()) -> Feeds:
    return Feeds.of(
        spark,
        item_logs=make_df(spark, ITEM_LOGS.columns, logs),
        promos=make_df(spark, PROMOS.columns, promos),
        purchase_logs=make_df(spark, PURCHASE_LOGS.columns, purchases),
    )


def _time_text(event_time: str | None) -> str | None:
    return event_time and f"{parse_datetime(event_time).isoformat()}Z"
