"""Parse the item change log, in which each JSON payload is a full snapshot of an item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, trim, when

from larder.functions.json_fields import (
    decimal_field,
    explode_array,
    int_field,
    json_text,
    text_field,
    with_parsed_json,
)
from larder.functions.times import parse_timestamp
from larder.tables import PARSED_ITEM_LOGS

# Only the first element of an item's price attributes is used.
_PRICING_PATH = "$.price_attributes[0]"


def parse_logs(item_logs: DataFrame) -> DataFrame:
    """Parse each payload into typed columns, without deduplicating the logs.

    Prices include VAT and are converted to absolute values, since some are negative in the source.
    The price excluding VAT is null if the rate is unknown or -100.
    """
    parsed = with_parsed_json(item_logs, "state", "payload").withColumns(
        {
            "log_time": parse_timestamp("time_log_created_utc"),
            "brand_name": text_field("state", "$.brand_name"),
            "item_category": text_field("state", "$.item_category"),
            "product_name": _display_name("state"),
            "number_of_units": int_field("state", "$.number_of_units"),
            "weight_in_grams": int_field("state", "$.weight_in_grams"),
            "currency": trim(text_field("state", f"{_PRICING_PATH}.currency")),
            "product_base_price": _price("state"),
            "vat_rate": decimal_field(
                "state", f"{_PRICING_PATH}.vat_rate_in_percent", 10, 2
            ),
        }
    )
    price_ex_vat = expr(
        "try_divide(double(product_base_price), 1 + double(vat_rate) / 100)"
    )
    return PARSED_ITEM_LOGS.project(
        parsed.withColumn("product_base_price_ex_vat", price_ex_vat)
    )


def get_rejected_logs(item_logs: DataFrame) -> DataFrame:
    """Return logs rejected from the item history, with the reason: `no_item_key` or `no_time`."""
    reason = when(isnull("item_key"), "no_item_key").when(
        isnull(parse_timestamp("time_log_created_utc")), "no_time"
    )
    return item_logs.select(
        "log_item_id",
        "item_key",
        "time_log_created_utc",
        "payload",
        reason.alias("reason"),
    ).filter("reason IS NOT NULL")


def extract_payload_json_text(item_logs: DataFrame) -> DataFrame:
    """Extract each log's brand, category and currency as JSON text, keeping quotes and whitespace.

    Unlike the typed columns, this distinguishes a JSON null from a missing field.
    """
    return (
        with_parsed_json(item_logs, "state", "payload")
        .select(
            "log_item_id",
            json_text("state", "$.brand_name").alias("brand_json"),
            json_text("state", "$.item_category").alias("category_json"),
            json_text("state", f"{_PRICING_PATH}.currency").alias("currency_json"),
        )
        .distinct()
    )


def explode_item_names(item_logs: DataFrame) -> DataFrame:
    """Return one row per log and localized name, with the name's 1-based position."""
    logs = with_parsed_json(item_logs, "state", "payload")
    names = explode_array(logs, "state", "$.name", texts=["lang", "value"])
    return names.selectExpr(
        "log_item_id", "item_key", "position", "lang", "value AS name"
    ).distinct()


def aggregate_by_log_time(item_logs: DataFrame) -> DataFrame:
    """Aggregate logs by item and log time, grouping null or unparseable times into one row per item.

    `logs` is the distinct log count. `log_item_id` and `product_base_price` come from the log with
    the highest id at that timestamp. `created_in_source` is the group's earliest creation time.
    """
    logs = with_parsed_json(
        item_logs.filter("item_key IS NOT NULL"), "state", "payload"
    ).select(
        "item_key",
        "log_item_id",
        parse_timestamp("time_log_created_utc").alias("log_time"),
        _price("state").alias("price"),
        parse_timestamp(text_field("state", "$.time_item_created_in_source_utc")).alias(
            "created"
        ),
    )
    return logs.groupBy("item_key", "log_time").agg(
        expr("count(DISTINCT log_item_id) AS logs"),
        expr("max(log_item_id) AS log_item_id"),
        expr("max_by(price, log_item_id) AS product_base_price"),
        expr("min(created) AS created_in_source"),
    )


def _price(payload_col: str) -> Column:
    return F.abs(
        decimal_field(payload_col, f"{_PRICING_PATH}.product_base_price", 10, 4)
    )


def _display_name(payload_col: str) -> Column:
    """Return the English name if it is one of the first two, otherwise the first name."""
    first, second = (
        text_field(payload_col, f"$.name[{index}].value") for index in (0, 1)
    )
    return (
        when(text_field(payload_col, "$.name[0].lang") == "en", first)
        .when(text_field(payload_col, "$.name[1].lang") == "en", second)
        .otherwise(first)
    )
