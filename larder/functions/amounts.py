"""Exact sums of counts and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TYPE = "decimal(38,2)"


def total(expression: str, data_type: str = MONEY_TYPE) -> Column:
    """Sum the non-null values of a SQL expression as `data_type`; 0 if there are none."""
    return expr(f"CAST(coalesce(sum({expression}), 0) AS {data_type})")
