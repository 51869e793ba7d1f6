"""Source feed checks: identifiers, JSON, accepted values, duplicates, timestamps and overlaps."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from larder.functions.json_fields import is_array, is_object, with_parsed_json
from larder.functions.keys import is_identifier
from larder.models.calendar import Calendar
from larder.models.promotions import PROMOTION_RANGE, IS_VALID_PROMOTION
from larder.operators.intervals import with_overlap_count
from larder.operators.stack import union_all
from larder.quality.rules import CURRENCY, violations
from larder.sources.feeds import PURCHASE_LOGS, Feeds, state_digest

# The allowed values for each categorical column.
ACCEPTED_VALUES = {
    "currency": (CURRENCY,),
    "item_category": (
        "Chocolate",
        "Crisps",
        "Biscuits",
        "Nuts",
        "Sweets",
        "Soft Drinks",
        "Ice Cream",
        "Dried Fruit",
    ),
    "promo_type": ("discount",),
}
# The identifier columns in each feed and in the basket lines.
IDENTIFIERS = {
    "item_logs": ("log_item_id", "item_key"),
    "promos": ("item_key",),
    "purchase_logs": ("purchase_key", "customer_key"),
    "basket_lines": ("item_key",),
}


def malformed_identifiers(feeds: Feeds, basket_lines: DataFrame) -> DataFrame:
    """Return identifiers that are not 32 lower-case hex digits, with their source and row count."""

    def unpivot_identifiers(source: str, columns: tuple[str, ...]) -> DataFrame:
        df = basket_lines if source == "basket_lines" else getattr(feeds, source)
        stack_args = ", ".join(f"'{source}.{column}', {column}" for column in columns)
        return df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (source, identifier)"
        )

    identifiers = union_all(
        unpivot_identifiers(source, columns) for source, columns in IDENTIFIERS.items()
    )
    return (
        identifiers.filter(~is_identifier("identifier"))
        .groupBy("source", "identifier")
        .agg(expr("count(*) AS row_count"))
    )


def unparseable_documents(feeds: Feeds) -> DataFrame:
    """Return item logs and purchases whose JSON yields no fields, with the reason and row count.

    Both fail silently: the log takes its item off sale, and the purchase produces no order lines.
    The reason is `missing`, `invalid` or `wrong_kind` (a payload must be a JSON object and a basket
    a JSON array).
    """

    def find_parse_errors(
        feed: str, key_col: str, json_col: str, is_expected_type: Callable
    ) -> DataFrame:
        reason = (
            when(isnull(json_col), "missing")
            .when(isnull("document"), "invalid")
            .when(~is_expected_type("document", "$"), "wrong_kind")
        )
        # Use explode, because a filter on the reason would be pushed down and parse the JSON again.
        return with_parsed_json(getattr(feeds, feed), "document", json_col).select(
            lit(f"{feed}.{json_col}").alias("source"),
            col(key_col).alias("record_key"),
            explode(array_remove(array(reason.otherwise("")), "")).alias("reason"),
        )

    log_errors = find_parse_errors("item_logs", "log_item_id", "payload", is_object)
    basket_errors = find_parse_errors(
        "purchase_logs", "purchase_key", "item_basket_description", is_array
    )
    grouped_errors = log_errors.union(basket_errors).groupBy(
        "source", "record_key", "reason"
    )
    return grouped_errors.agg(expr("count(*) AS row_count"))


def unaccepted_values(history: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return unaccepted currencies, categories and promotion types, with row and item counts."""

    def unpivot_invalid_values(df: DataFrame, *columns: str) -> DataFrame:
        null_if_accepted = {
            column: when(~col(column).isin(*ACCEPTED_VALUES[column]), col(column))
            for column in columns
        }
        masked = df.withColumns(null_if_accepted)
        return masked.unpivot("item_key", columns, "column_name", "value")

    invalid_values = union_all(
        [
            unpivot_invalid_values(history, "currency", "item_category"),
            unpivot_invalid_values(promotions, "promo_type"),
        ]
    )
    return (
        invalid_values.filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT item_key) AS item_count"),
        )
    )


def duplicate_purchases(purchase_logs: DataFrame) -> DataFrame:
    """Return purchases with multiple rows, classified as `corrected`, `resent` or `copied`."""
    state_hash = state_digest(PURCHASE_LOGS).alias("state")
    deliveries = purchase_logs.groupBy("purchase_key", "arrived_at", state_hash).count()
    purchases = deliveries.groupBy("purchase_key").agg(
        expr("sum(count) AS row_count"),
        expr("count(*) AS deliveries"),
        expr("count(DISTINCT state) AS states"),
        expr("min(arrived_at) AS first_arrival"),
        expr("max(arrived_at) AS last_arrival"),
    )
    return purchases.filter("row_count > 1").selectExpr(
        "*",
        """CASE WHEN states > 1 THEN 'corrected'
                WHEN deliveries > 1 THEN 'resent'
                ELSE 'copied' END AS kind""",
    )


def implausible_order_dates(orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Return orders dated outside the calendar range or later than their arrival time."""
    rules = {
        "before_calendar": f"order_date < DATE '{calendar.first_day}'",
        "after_calendar": f"order_date > DATE '{calendar.last_day}'",
        "after_arrival": "order_timestamp > arrived_at",
    }
    return violations(orders, rules).select("order_id", "rule", "order_timestamp")


def overlapping_promotions(promotions: DataFrame) -> DataFrame:
    """Return distinct promotions that overlap others for the same item, with the count in `rivals`.

    Only one promotion applies to a line, so the others are advertised without effect on those days.
    """
    valid_promotions = promotions.filter(IS_VALID_PROMOTION).distinct()
    return with_overlap_count(
        valid_promotions, name="rivals", **PROMOTION_RANGE
    ).filter("rivals > 0")
