"""Row-level validation rules for the core tables.

A rule maps a name to a SQL predicate that is true for invalid rows. Comparisons with null are never
true, so a null violates only the rules that explicitly check for it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from larder.storage.table import LOAD_TIME

Rules = Mapping[str, str]

CURRENCY = "EUR"
MAX_DISTANCE_METERS = 250_000

CUSTOMER_RULES = {
    "first_date_missing": "first_order_date IS NULL",
    "repeat_flag": "is_repeat_customer != (total_orders > 1)",
    "spend_negative": "total_spent < 0",
}
CURRENT_ITEM_RULES = {
    "price_negative": "product_base_price < 0",
    "price_zero": "product_base_price = 0",
    "price_high": "product_base_price > 1000",
    "ex_vat_not_below_price": "round(product_base_price_ex_vat, 6) >= product_base_price",
    "currency": f"currency != '{CURRENCY}'",
    "weight_low": "weight_in_grams <= 0",
    "weight_high": "weight_in_grams > 10000",
    "vat_negative": "vat_rate < 0",
    "vat_high": "vat_rate > 50",
}
ITEM_VERSION_RULES = CURRENT_ITEM_RULES | {
    "price_missing": "product_base_price IS NULL"
}
PROMOTION_RULES = {
    "end_before_start": "promo_end_date < promo_start_date",
    "type_missing": "promo_type IS NULL",
    "discount_negative": "discount_in_percentage < 0",
    "discount_high": "discount_in_percentage > 100",
    "item_missing": "item_key IS NULL",
    "id_missing": "promo_id IS NULL",
}
ORDER_RULES = {
    "basket_value_negative": "total_basket_value < 0",
    "service_fee_negative": "service_fee < 0",
    "courier_fee_negative": "courier_base_fee < 0",
    "distance_negative": "delivery_distance_line_meters < 0",
    "distance_high": f"delivery_distance_line_meters > {MAX_DISTANCE_METERS}",
    "loaded_in_future": f"{LOAD_TIME} > current_timestamp()",
}
ORDER_ITEM_RULES = {
    "count_negative": "item_count < 0",
    "count_high": "item_count > 1000",
    "price_negative": "product_price < 0",
    "price_high": "product_price > 10000",
    "ex_vat_above_price": "round(product_price_ex_vat, 6) > product_price",
    "weight_negative": "weight_in_grams < 0",
    "weight_high": "weight_in_grams > 10000",
    "currency": f"currency != '{CURRENCY}'",
    "discount_negative": "discount < 0",
    "discount_high": "discount > 100",
}

# Non-nullable columns, by table.
REQUIRED_COLUMNS = {
    "item_history": ("item_key", "record_valid_from"),
    "order_fact": ("customer_id", "order_date", "order_timestamp"),
    "order_item_fact": (
        "customer_id",
        "order_id",
        "item_id",
        "order_date",
        "order_timestamp",
    ),
}


def violates_any(rules: Rules) -> Column:
    """Return a predicate that is true if a row violates at least one rule."""
    return expr(" OR ".join(f"({condition})" for condition in rules.values()))


def violated_rules(rules: Rules) -> Column:
    """Return an array column with the names of the rules that a row violates."""
    name_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return expr(f"array_compact(array({name_exprs}))")


def violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return each invalid row once per violated rule, with the rule name in a `rule` column."""
    return df.filter(violates_any(rules)).withColumn(
        "rule", explode(violated_rules(rules))
    )


def not_null_rules(table_name: str) -> Rules:
    """Build a not-null rule for each required column of a table, named after the column."""
    return {
        column: f"{column} IS NULL" for column in REQUIRED_COLUMNS.get(table_name, ())
    }
