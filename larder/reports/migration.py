"""Impact on reported metrics of migrating from the legacy order line rules."""

from pyspark.sql import DataFrame

from larder.functions.amounts import total

# Maps each metric to the expression summed over order lines and its data type.
FIGURES = {
    "lines": ("1", "bigint"),
    "units": ("item_count", "bigint"),
    "promoted_lines": ("int(had_promotion)", "bigint"),
    "gross_value": ("item_count * product_price", "decimal(38,4)"),
}


def monthly_differences(legacy_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare monthly metrics under the legacy and current rules. Undated lines get a null month.

    `value_factor` is the ratio of the legacy gross value to the correct gross value.
    """
    legacy, current = (
        df.selectExpr(
            "trunc(order_date, 'month') AS order_month",
            *[f"{expr} AS {prefix}{name}" for name, (expr, _) in FIGURES.items()],
        )
        for df, prefix in ((legacy_lines, "legacy_"), (lines, ""))
    )
    aggs = [
        total(f"{prefix}{name}", data_type).alias(f"{prefix}{name}")
        for name, (_, data_type) in FIGURES.items()
        for prefix in ("legacy_", "")
    ]
    totals = (
        legacy.unionByName(current, allowMissingColumns=True)
        .groupBy("order_month")
        .agg(*aggs)
    )
    return totals.selectExpr(
        "*",
        "try_divide(double(legacy_gross_value), double(gross_value)) AS value_factor",
    )
