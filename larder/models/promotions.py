"""The promotion dimension and the selection of the best promotion per item and day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.keys import surrogate_key
from larder.operators.asof import Timeline
from larder.operators.intervals import interval_join
from larder.operators.latest import latest_per_key
from larder.operators.slices import Slices
from larder.sources.feeds import PROMOS
from larder.tables import PROMOTION_DIM

# A valid promotion has an item key and is active for at least one day.
IS_VALID_PROMOTION = "item_key IS NOT NULL AND promo_start_date <= promo_end_date"
PROMOTION_RANGE = {
    "key": "item_key",
    "start": "promo_start_date",
    "end": "promo_end_date",
}


def get_latest_promotions(promo_logs: DataFrame) -> DataFrame:
    """Return the latest change log record for each promotion, excluding withdrawn promotions.

    The last record to arrive also applies retroactively to past dates.
    """
    latest = latest_per_key(promo_logs, ["promo_key"], ["arrived_at"])
    return latest.filter("withdrawn IS NOT TRUE").select(*PROMOS.fields)


def promotion_dim(promotions: DataFrame) -> DataFrame:
    """Add a surrogate key hashed from each promotion's start date, type and item.

    Rows that differ only in end date or discount share a key. All are kept, and key checks report
    them as duplicates.
    """
    promo_id = surrogate_key("promo_start_date", "promo_type", "item_key")
    return PROMOTION_DIM.project(promotions.withColumn("promo_id", promo_id))


def best_promotion_timeline(promotions: DataFrame) -> Timeline:
    """Resolve each item's overlapping promotions into a timeline of the best promotion.

    Promotions are ranked by highest discount (nulls last), then by lowest id. The best one can
    change only on a start date or the day after an end date, so it is computed once per boundary
    date rather than once per order line.
    """
    valid_promotions = promotions.filter(IS_VALID_PROMOTION)
    boundary_dates = valid_promotions.selectExpr(
        "item_key",
        "explode(array(promo_start_date, date_add(promo_end_date, 1))) AS day",
    ).distinct()
    candidates = interval_join(
        boundary_dates, valid_promotions, at="day", **PROMOTION_RANGE
    )
    best_promotions = candidates.groupBy("item_key", "day").agg(
        expr(
            """min(struct(discount_in_percentage IS NULL, -bigint(discount_in_percentage), promo_id,
                          promo_end_date, discount_in_percentage)) AS winner"""
        )
    )
    ranges = best_promotions.selectExpr(
        "item_key",
        "winner.promo_id",
        "winner.discount_in_percentage AS discount",
        "CAST(day AS timestamp_ntz) AS applies_from",
        "CAST(date_add(winner.promo_end_date, 1) AS timestamp_ntz) AS expires_at",
    )
    return Timeline(ranges, "applies_from", "expires_at")


def with_all_promotions(
    df: DataFrame, promotions: DataFrame, slices: Slices
) -> DataFrame:
    """Left join each row to every promotion active for its `item_key` on its `order_date`.

    Adds `had_promotion`, `promo_id` and `discount`. Unmatched rows get a discount of 0.
    """
    joined = interval_join(
        df, promotions, at="order_date", how="left", slices=slices, **PROMOTION_RANGE
    )
    return joined.selectExpr(
        *df.columns,
        "promo_id IS NOT NULL AS had_promotion",
        "promo_id",
        "if(promo_id IS NULL, 0, discount_in_percentage) AS discount",
    )
