"""The customer dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.amounts import MONEY_TYPE


def customer_dim(order_fact: DataFrame) -> DataFrame:
    """Return the first order date, order count, repeat flag and spend of each known customer.

    The fact has one row per order, so no distinct count is needed. Spend excludes fees and is null
    if all of the customer's basket values are null.
    """
    return (
        order_fact.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            expr("min(order_date) AS first_order_date"),
            expr("count(*) AS total_orders"),
            expr("count(*) > 1 AS is_repeat_customer"),
            expr(f"CAST(sum(total_basket_value) AS {MONEY_TYPE}) AS total_spent"),
        )
    )
