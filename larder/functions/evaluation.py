"""Prevent Spark from evaluating an expensive expression twice."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its value instead of recomputing it.

    Predicate pushdown inlines every expression that a filter depends on, including parsing.
    Spark does not do this for the output of a generator.
    """
    return explode(array(column))
