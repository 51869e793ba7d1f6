"""Reports on promotion periods, pricing and sales uplift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_sub, expr

from larder.functions.amounts import total
from larder.models.promotions import PROMOTION_RANGE, IS_VALID_PROMOTION
from larder.operators.intervals import interval_join, with_period_start


def performance(
    promotions: DataFrame, lines: DataFrame, base_days: int = 28
) -> DataFrame:
    """Compare an item's daily units during each promotion with the `base_days` before it."""
    campaign_keys = ["item_key", "promo_start_date", "promo_end_date"]
    campaigns = (
        promotions.filter(IS_VALID_PROMOTION)
        .groupBy(*campaign_keys)
        .agg(expr("max(discount_in_percentage) AS discount"))
        .withColumn("base_start", date_sub("promo_start_date", base_days))
    )
    daily_units = (
        lines.filter("item_count > 0")
        .groupBy("item_key", expr("to_date(order_timestamp) AS day"))
        .agg(expr("sum(item_count) AS units"))
    )
    sales = interval_join(
        daily_units,
        campaigns,
        key="item_key",
        at="day",
        start="base_start",
        end="promo_end_date",
    )
    # Union with the campaigns so that those with no sales still produce a row.
    campaign_totals = (
        sales.unionByName(campaigns, allowMissingColumns=True)
        .groupBy(*campaign_keys, "discount")
        .agg(
            expr("datediff(promo_end_date, promo_start_date) + 1 AS promo_days"),
            total("if(day >= promo_start_date, units, 0)", "bigint").alias(
                "promo_units"
            ),
            total("if(day < promo_start_date, units, 0)", "bigint").alias("base_units"),
        )
    )
    return campaign_totals.selectExpr(
        "*", f"try_divide(promo_units / promo_days, base_units / {base_days}) AS uplift"
    )


def periods(promotions: DataFrame) -> DataFrame:
    """Merge each item's overlapping and adjacent promotions into contiguous periods."""
    by_start_date = (
        promotions.filter(IS_VALID_PROMOTION)
        .distinct()
        .groupBy("item_key", "promo_start_date")
        .agg(
            expr("max(promo_end_date) AS promo_end_date"),
            expr("count(*) AS promotions"),
            expr("max(discount_in_percentage) AS max_discount"),
        )
    )
    return (
        with_period_start(by_start_date, **PROMOTION_RANGE)
        .groupBy("item_key", "period_start")
        .agg(
            expr("max(promo_end_date) AS period_end"),
            expr("datediff(max(promo_end_date), period_start) + 1 AS days"),
            expr("sum(promotions) AS promotions"),
            expr("max(max_discount) AS max_discount"),
        )
    )


def prior_prices(
    promotions: DataFrame, item_history: DataFrame, days: int = 30
) -> DataFrame:
    """Return each distinct promotion with its item's lowest price in the preceding `days`.

    `price_raised` is true if the start price exceeds that prior price, and `real_saving` is the
    prior price minus the discounted price. Versions are pre-aggregated to one row per item and day,
    so an item's window partition fits in one task however often its price changes.
    """
    price = "product_base_price"
    valid_from = "record_valid_from"
    starts_at_midnight = f"{valid_from} = CAST(to_date({valid_from}) AS timestamp_ntz)"
    versions = item_history.selectExpr(
        "*", f"to_date({valid_from}) AS promo_start_date"
    )
    promo_starts = promotions.select("item_key", "promo_start_date").dropna()
    daily_prices = (
        versions.unionByName(promo_starts, allowMissingColumns=True)
        .groupBy("item_key", "promo_start_date")
        .agg(
            expr(f"min({price}) AS lowest"),
            expr(f"min({price}) FILTER (WHERE {starts_at_midnight}) AS opening"),
            expr(f"max_by(struct({price}, record_valid_to), {valid_from}) AS closing"),
        )
    )

    def lookback_sql(start: int | str, end: int) -> str:
        frame = f"RANGE BETWEEN {start} PRECEDING AND {end} PRECEDING"
        return f"OVER (PARTITION BY item_key ORDER BY promo_start_date {frame})"

    def forward_fill_sql(days_before: int) -> str:
        """Build SQL for an earlier day's price if still valid at 00:00, `days_before` days back."""
        version = f"(last(closing, true) {lookback_sql('UNBOUNDED', days_before + 1)})"
        midnight = f"CAST(date_sub(promo_start_date, {days_before}) AS timestamp_ntz)"
        return f"if({version}.record_valid_to <= {midnight}, NULL, {version}.{price})"

    prices = daily_prices.selectExpr(
        *promo_starts.columns,
        f"least(min(lowest) {lookback_sql(days, 1)}, {forward_fill_sql(days)}) AS prior_price",
        f"coalesce(opening, {forward_fill_sql(0)}) AS start_price",
    )
    promo_price = "start_price * (100L - discount_in_percentage) * 0.01"
    priced_promos = promotions.distinct().join(
        prices.hint("merge"), promo_starts.columns, "left"
    )
    return priced_promos.selectExpr(
        *promotions.columns,
        "prior_price",
        "start_price",
        "start_price > prior_price AS price_raised",
        f"CAST({promo_price} AS decimal(38,6)) AS promo_price",
        f"CAST(prior_price - {promo_price} AS decimal(38,6)) AS real_saving",
    )
