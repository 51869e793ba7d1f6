"""The order-line fact: purchased items with their attributes and prices as of order time."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from larder.functions.keys import surrogate_key
from larder.models.orders import basket_lines, order_states
from larder.models.promotions import best_promotion_timeline
from larder.operators.asof import Timeline, asof_join
from larder.operators.slices import Slices, plan_slices
from larder.tables import ORDER_ITEM_FACT

# The key, timestamp and event id columns of a basket entry in an as-of join.
ENTRY_ASOF_COLUMNS = {
    "key": "item_key",
    "at": "order_timestamp",
    "event_id": "order_id",
}

# Maps order-line columns to their source columns in the item version.
PRODUCT_COLUMNS = {
    "product_name": "product_name",
    "brand_name": "brand_name",
    "item_category": "item_category",
    "currency": "currency",
    "product_price": "product_base_price",
    "product_price_ex_vat": "product_base_price_ex_vat",
    "weight_in_grams": "weight_in_grams",
}
VERSION_SELECT_EXPRS = [
    f"version.{source} AS {name}" for name, source in PRODUCT_COLUMNS.items()
]


def entry_slices(entries: DataFrame) -> Slices:
    """Plan slice boundaries for skewed items that have too many orders for one task."""
    return plan_slices(entries, lambda df: df.select(*ENTRY_ASOF_COLUMNS.values()))


def basket_slices(orders: DataFrame) -> Slices:
    """Plan `entry_slices` from staged or deduplicated orders, parsing only sampled baskets."""
    return plan_slices(
        orders,
        lambda df: basket_lines(order_states(df)).select(*ENTRY_ASOF_COLUMNS.values()),
    )


def version_timeline(history: DataFrame, *columns: str) -> Timeline:
    """Build a timeline of item versions with the given columns."""
    versions = history.selectExpr(
        "item_key", *columns, "record_valid_from", "record_valid_to"
    )
    return Timeline(versions, "record_valid_from", "record_valid_to")


def priced_lines(
    lines: DataFrame, history: DataFrame, promotions: DataFrame, slices: Slices
) -> DataFrame:
    """Enrich the output of `build_order_lines` with the order-line fact columns and the VAT rate.

    Lines with no valid item version are kept, with null product columns and no promotion.
    The discount is reported but not applied to the prices.
    """
    timelines = {
        "version": version_timeline(history, *PRODUCT_COLUMNS.values(), "vat_rate"),
        "promotion": best_promotion_timeline(promotions),
    }
    matched = asof_join(lines, timelines, slices=slices, **ENTRY_ASOF_COLUMNS)
    has_promotion = "version IS NOT NULL AND promotion IS NOT NULL"
    enriched = matched.selectExpr(
        *lines.columns,
        *VERSION_SELECT_EXPRS,
        "version.vat_rate",
        f"{has_promotion} AS had_promotion",
        f"if({has_promotion}, promotion.promo_id, NULL) AS promo_id",
        f"if({has_promotion}, promotion.discount, 0) AS discount",
    )
    return ORDER_ITEM_FACT.storable(with_line_keys(enriched))


def join_entry_versions(
    entries: DataFrame, history: DataFrame, slices: Slices
) -> DataFrame:
    """Join basket entries to the item versions valid at order time, using inclusive bounds.

    An order exactly on a version boundary matches both the old and the new version, which exposes
    ambiguous prices. Unmatched entries are dropped.
    """
    columns = ("log_item_id", "product_name", "product_base_price")
    return join_versions_inclusive(entries, history, columns, slices).selectExpr(
        "order_id",
        "position",
        "version.log_item_id",
        "item_key",
        "order_timestamp",
        "version.product_name",
        "version.product_base_price",
    )


def join_versions_inclusive(
    entries: DataFrame, history: DataFrame, columns: Iterable[str], slices: Slices
) -> DataFrame:
    """Inner join entries to versions on inclusive bounds, adding a `version` struct of `columns`."""
    timelines = {"version": version_timeline(history, *columns)}
    matched = asof_join(
        entries, timelines, slices=slices, closed="both", **ENTRY_ASOF_COLUMNS
    )
    return matched.filter("version IS NOT NULL")


def with_line_keys(lines: DataFrame) -> DataFrame:
    """Add the line's surrogate key and the fact table's `item_id` and `order_date` columns."""
    return lines.withColumns(
        {
            "order_item_id": surrogate_key("order_id", "item_key", "order_timestamp"),
            "item_id": col("item_key"),
            "order_date": to_date("order_timestamp"),
        }
    )
