"""The order-line fact built with the legacy rules, for reconciliation during a migration.

The legacy rules read only the first entries of a basket, treat both validity bounds of a version as
inclusive, emit one row per promotion, and leave orders without a customer unpriced. Line ids are
therefore not unique.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, to_date

from larder.functions.keys import identifier_columns, pack_keys, unpack_keys
from larder.models.order_items import (
    VERSION_SELECT_EXPRS,
    PRODUCT_COLUMNS,
    join_versions_inclusive,
    with_line_keys,
)
from larder.models.promotions import with_all_promotions
from larder.operators.slices import Slices
from larder.session import materialize
from larder.storage.table import Table
from larder.tables import ORDER_ITEM_FACT

Scope = Literal["order", "item"]

# Maximum number of entries that the legacy model reads per basket.
LEGACY_BASKET_ENTRIES = 9
JOIN_KEYS = {"order": ["order_id"], "item": ["order_id", "item_key"]}

LEGACY_LINES = Table(
    "audit",
    "legacy_order_lines",
    ORDER_ITEM_FACT.columns | {"item_count": "int"},
    key="order_item_id",
    stamped=True,
)


def legacy_lines(
    entries: DataFrame,
    history: DataFrame,
    promotions: DataFrame,
    slices: Slices,
    scope: Scope,
    max_entries: int | None = None,
) -> DataFrame:
    """Join basket entries to products on the join keys for `scope` and return the distinct lines.

    The legacy model joins on `order` alone, so each entry fans out to the names and prices of the
    order's other items. Joining on `item` fixes that defect. Baskets are read in full unless
    `max_entries` truncates them, as the legacy model does.
    """
    join_keys = JOIN_KEYS[scope]
    if max_entries is not None:
        entries = entries.filter(col("position") <= max_entries)
    dated_entries = entries.withColumn("order_date", to_date("order_timestamp"))
    base_entries = materialize(dated_entries.drop("position"))
    matches = join_versions_inclusive(
        base_entries.filter("customer_id IS NOT NULL"),
        history,
        PRODUCT_COLUMNS.values(),
        slices,
    )
    # Promotions with the same id and discount produce duplicate rows, so keep only the longest.
    distinct_promotions = promotions.groupBy(
        "item_key", "promo_id", "promo_start_date", "discount_in_percentage"
    ).agg(F.max("promo_end_date").alias("promo_end_date"))
    with_promotions = with_all_promotions(
        pack_keys(matches, "order_id"), distinct_promotions, slices
    )
    products = with_promotions.selectExpr(
        *join_keys, *VERSION_SELECT_EXPRS, "promo_id", "discount"
    )
    # Deduplicate both sides before the join fans out, to avoid shuffling the larger result.
    left, right = (
        pack_keys(df, *identifier_columns(df)).repartition(*join_keys).distinct()
        for df in (base_entries, products)
    )
    joined = left.join(right, join_keys, "left")
    lines = unpack_keys(
        joined, *identifier_columns(base_entries), "promo_id"
    ).withColumns(
        {
            "had_promotion": isnotnull("promo_id"),
            "discount": expr("if(promo_id IS NULL, 0, discount)"),
        }
    )
    return LEGACY_LINES.project(with_line_keys(lines))
