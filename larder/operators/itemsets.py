"""Frequent itemset mining for itemsets of any size.

The search extends sorted prefixes by one member per pass. Each row holds a frequent prefix and the
members of one set that could still extend it. MLlib's FP-growth is not used because it serialises
its trees recursively, so a single large set overflows an executor's stack.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, expr

from larder.functions.evaluation import with_pushdown_barrier
from larder.operators.lookup import with_join_hint
from larder.operators.stack import union_all
from larder.session import materialize

# A large set is expanded in chunks of this many start positions, to spread it across tasks.
STARTS_PER_ROW = 64


def frequent_subsets(sets: DataFrame, min_count: int) -> DataFrame:
    """Return each sorted, non-empty `subset` found in at least `min_count` sets, with its `count`.

    `sets` has a sorted array of distinct `members`. It is read twice, so it should be stored or
    checkpointed.
    """
    prefixes = sets.selectExpr(
        "slice(members, 1, 0) AS prefix", "members AS rest", "1L AS weight"
    )
    levels = []
    while True:
        levels.append(materialize(_frequent_extensions(prefixes, min_count)))
        # A longer subset needs two frequent extensions of the same prefix.
        extendable = levels[-1].filter("size(extensions) > 1")
        if extendable.isEmpty():
            break
        prefixes = materialize(_extend_prefixes(prefixes, extendable))
    itemsets = union_all(levels).selectExpr("prefix", "inline(extensions)")
    return itemsets.selectExpr("array_append(prefix, member) AS subset", "count")


def _frequent_extensions(prefixes: DataFrame, min_count: int) -> DataFrame:
    """Return each prefix's extensions that meet `min_count`, sorted and with their counts.

    Their number is bounded by the total size of all sets divided by `min_count`.
    """
    return (
        prefixes.selectExpr("prefix", "weight", "explode(rest) AS member")
        .groupBy("prefix", "member")
        .agg(F.sum("weight").alias("count"))
        .filter(col("count") >= min_count)
        .groupBy("prefix")
        .agg(expr("sort_array(collect_list(struct(member, count))) AS extensions"))
    )


def _extend_prefixes(prefixes: DataFrame, extensions: DataFrame) -> DataFrame:
    """Build the next pass's rows, pruning infrequent members and aggregating identical rows."""
    return (
        prefixes.join(
            with_join_hint(
                extensions.selectExpr("prefix", "extensions.member AS frequent")
            ),
            "prefix",
        )
        .withColumn("rest", with_pushdown_barrier(array_intersect("frequent", "rest")))
        .filter("size(rest) > 1")
        .withColumn(
            "first", expr(f"explode(sequence(0, size(rest) - 2, {STARTS_PER_ROW}))")
        )
        .groupBy("prefix", "rest", "first")
        .agg(F.sum("weight").alias("weight"))
        .selectExpr(
            "*",
            f"posexplode(slice(rest, first + 1, {STARTS_PER_ROW})) AS (step, member)",
        )
        .withColumn("index", expr("first + step"))
        .filter("index + 1 < size(rest)")
        .groupBy(
            expr("array_append(prefix, member) AS prefix"),
            expr("slice(rest, index + 2, size(rest)) AS rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
