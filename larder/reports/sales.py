"""Reports on sales volume and revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, trunc, when

from larder.functions.amounts import total
from larder.operators.latest import top_per_key

# A line's discount amount and its discount-adjusted quantity. Multiplying by 0.01 keeps decimals
# exact, whereas dividing by 100 would make Spark lose precision.
DISCOUNT_VALUE = "item_count * product_price * discount * 0.01"
PAID_QUANTITY = "item_count * (100L - coalesce(discount, 0)) * 0.01"

RECONCILIATION_TOLERANCE = "0.01"
ROLLUP_COLUMNS = ("order_month", "item_category", "brand_name")


def category_rollup(lines: DataFrame) -> DataFrame:
    """Roll up orders, units, value and discounts by month, category and brand, with subtotals.

    `level` distinguishes a subtotal from a group whose category or brand is null. The grand total
    row is returned even if there are no sales.
    """
    levels = "array('brand', 'category', 'month', 'total')"
    # Flag each order's first line in a group so that order counts are additive at every level. This
    # shuffles each line once, whereas distinct counts in a rollup would shuffle it four times.
    window = (
        "OVER (PARTITION BY order_id ORDER BY order_month, item_category, brand_name)"
    )
    flagged_lines = (
        lines.filter("order_date IS NOT NULL")
        .withColumn("order_month", trunc("order_date", "month"))
        .selectExpr(
            "*",
            f"lag(order_month) {window} IS NULL AS is_first_line",
            *[
                f"NOT lag({name}) {window} <=> {name} AS new_{name}"
                for name in ROLLUP_COLUMNS
            ],
        )
    )
    brand_totals = flagged_lines.groupBy(*ROLLUP_COLUMNS).agg(
        expr("count_if(new_order_month) AS month_orders"),
        expr("count_if(new_order_month OR new_item_category) AS category_orders"),
        expr(
            "count_if(new_order_month OR new_item_category OR new_brand_name) AS brand_orders"
        ),
        expr("count_if(is_first_line) AS all_orders"),
        expr("sum(item_count) AS units"),
        expr("sum(item_count * product_price) AS gross_value"),
        expr(f"sum({DISCOUNT_VALUE}) FILTER (WHERE discount != 0) AS discount_value"),
    )
    depth = "bit_count(grouping_id())"
    orders = "array(sum(brand_orders), sum(category_orders), sum(month_orders), sum(all_orders))"
    rollup_totals = brand_totals.rollup(*ROLLUP_COLUMNS).agg(
        expr(f"{levels}[{depth}] AS level"),
        expr(f"{orders}[{depth}] AS orders"),
        *[
            F.sum(name).alias(name)
            for name in ("units", "gross_value", "discount_value")
        ],
    )
    empty_total = lines.sparkSession.sql("SELECT 'total' AS level")
    return (
        rollup_totals.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("level", *ROLLUP_COLUMNS)
        .agg(
            total("orders", "bigint").alias("orders"),
            total("units", "bigint").alias("units"),
            total("gross_value", "decimal(38,4)").alias("gross_value"),
            total("discount_value", "decimal(38,6)").alias("discount_value"),
        )
    )


def best_sellers(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` items per month, ranked by units and then by order count."""
    sales = lines.filter(
        "item_key IS NOT NULL AND order_timestamp IS NOT NULL AND item_count > 0"
    )
    order_month = expr("trunc(to_date(order_timestamp), 'month') AS order_month")
    # An order's lines are co-located, so counting the order once per item needs no extra shuffle.
    monthly_sales = (
        sales.groupBy("order_id", order_month, "item_key")
        .agg(expr("sum(item_count) AS units"))
        .groupBy("order_month", "item_key")
        .agg(expr("sum(units) AS units"), expr("count(*) AS orders"))
    )
    order_by = [desc("units"), desc("orders"), "item_key"]
    return top_per_key(monthly_sales, ["order_month"], order_by, top_n, "item_rank")


def with_current_names(ranking: DataFrame, current_items: DataFrame) -> DataFrame:
    """Add the current product name to `best_sellers` rows, or null if the item is not for sale."""
    return ranking.join(current_items, "item_key", "left").select(
        "order_month", "item_rank", "item_key", "product_name", "units", "orders"
    )


def vat_by_month(priced_lines: DataFrame) -> DataFrame:
    """Sum sales after discounts, including and excluding VAT, by month, currency and VAT rate."""
    return (
        priced_lines.filter("product_price IS NOT NULL AND item_count IS NOT NULL")
        .groupBy(
            expr("trunc(order_date, 'month') AS order_month"), "currency", "vat_rate"
        )
        .agg(
            expr("count(*) AS lines"),
            total(f"{PAID_QUANTITY} * product_price", "decimal(38,6)").alias(
                "gross_value"
            ),
            expr(f"sum({PAID_QUANTITY} * product_price_ex_vat) AS net_value"),
            expr("count_if(product_price_ex_vat IS NULL) AS lines_without_net"),
        )
    )


def basket_value_reconciliation(order_fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each order's reported value with the total of its lines after discounts.

    `status` is `match` within a cent, `incomplete` if a value is missing, and `mismatch` otherwise.
    """
    comparison = order_fact.join(
        order_line_totals(lines), "order_id", "left"
    ).selectExpr(
        "order_id",
        "total_basket_value",
        "coalesce(lines, 0) AS lines",
        "computed_value",
        "CAST(total_basket_value - computed_value AS decimal(38,6)) AS difference",
    )
    return comparison.selectExpr(
        "*",
        f"""CASE WHEN difference IS NULL THEN 'incomplete'
                 WHEN abs(difference) <= {RECONCILIATION_TOLERANCE} THEN 'match'
                 ELSE 'mismatch' END AS status""",
    )


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate the line count, units and value after discounts per order.

    The value is null if any of the order's lines has no quantity or price.
    """
    paid_amount = f"{PAID_QUANTITY} * product_price"
    return lines.groupBy("order_id").agg(
        expr("count(*) AS lines"),
        expr("sum(item_count) AS units"),
        when(
            expr("count(item_count, product_price) = count(*)"),
            total(paid_amount, "decimal(38,6)"),
        ).alias("computed_value"),
    )


def price_elasticity(lines: DataFrame) -> DataFrame:
    """Estimate the percent change in line quantity per 1% change in price, by category.

    This is the regression slope of log quantity on log price paid, with item fixed effects. It is
    computed in a single pass from the weighted sums of per-item covariances and variances.
    Lines with out-of-range values are excluded. The slope is null if prices never varied.
    """
    observations = lines.filter(
        """item_category IS NOT NULL AND item_count BETWEEN 1 AND 1000
           AND product_price > 0 AND product_price <= 1000 AND discount BETWEEN 0 AND 99"""
    ).selectExpr(
        "item_category",
        "item_id",
        "ln(product_price * (100 - discount) * 0.01) AS x",
        "ln(item_count) AS y",
    )
    item_stats = observations.groupBy("item_category", "item_id").agg(
        expr("count(*) AS lines"),
        expr("count(*) * covar_pop(x, y) AS xy"),
        expr("count(*) * var_pop(x) AS xx"),
    )
    return item_stats.groupBy("item_category").agg(
        expr("sum(lines) AS lines"),
        expr("count(*) AS items"),
        expr("if(sum(xx) >= 1e-9, round(sum(xy) / sum(xx), 6), NULL) AS elasticity"),
    )
