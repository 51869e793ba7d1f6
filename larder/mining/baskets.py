"""Market basket analysis: item pairs, frequent itemsets and affinity groups. Results are exact."""

from fractions import Fraction
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from larder.operators.components import with_connected_components
from larder.operators.cooccurrence import frequent_pairs
from larder.operators.itemsets import frequent_subsets
from larder.operators.lookup import Lookup
from larder.session import materialize

MIN_PAIR_BASKETS = 3


class Baskets:
    """The distinct items of each non-empty order, materialized once from the basket lines."""

    def __init__(self, basket_lines: DataFrame):
        # An order's lines all come from one source row, so collect_set is bounded by its size.
        self.sets = materialize(
            basket_lines.groupBy(expr("order_id AS set_id"))
            .agg(expr("sort_array(collect_set(item_key)) AS members"))
            .filter("size(members) > 0")
        )

    @cached_property
    def count(self) -> int:
        return self.sets.count()

    @cached_property
    def items(self) -> DataFrame:
        """Each `item_key` with the number of `baskets` that contain it."""
        basket_items = self.sets.selectExpr("explode(members) AS item_key")
        return basket_items.groupBy("item_key").agg(expr("count(*) AS baskets"))


def find_item_pairs(baskets: Baskets, min_baskets: int = MIN_PAIR_BASKETS) -> DataFrame:
    """Return pairs in at least `min_baskets` baskets. `lift` is observed over expected count."""
    item_counts = Lookup(baskets.items, "item_key")
    pairs = frequent_pairs(baskets.sets, min_baskets).toDF(
        "item_a", "item_b", "baskets_both"
    )
    for side in "ab":
        with_counts = item_counts.joined_to_derived(
            pairs.withColumn("item_key", col(f"item_{side}"))
        )
        pairs = with_counts.withColumnRenamed("baskets", f"baskets_{side}").drop(
            "item_key"
        )
    lift = f"double(baskets_both) * {baskets.count} / (double(baskets_a) * baskets_b) AS lift"
    return pairs.selectExpr("*", lift)


def find_strong_pairs(baskets: Baskets, min_overlap_percent: int) -> DataFrame:
    """Return item pairs whose baskets have a Jaccard similarity of at least `min_overlap_percent`.

    A frequent item can only reach that similarity with a few others, so even a best seller has few
    strong pairs.
    """
    union_size = "baskets_a + baskets_b - baskets_both"
    return find_item_pairs(baskets).filter(
        f"100 * baskets_both >= {min_overlap_percent} * ({union_size})"
    )


def find_frequent_itemsets(
    baskets: Baskets, min_support: Fraction = Fraction(1, 200), min_baskets: int = 10
) -> DataFrame:
    """Return every itemset that meets both the `min_support` fraction and `min_baskets` count."""
    min_count = max(min_baskets, ceil(min_support * baskets.count))
    return frequent_subsets(baskets.sets, min_count).selectExpr(
        "array_join(subset, '|') AS items",
        "size(subset) AS set_size",
        "count AS baskets",
        f"try_divide(count, {baskets.count}) AS support",
    )


def find_affinity_groups(baskets: Baskets, min_overlap_percent: int = 5) -> DataFrame:
    """Assign each item to its connected component in the graph of strong pairs.

    `group_key` is the component's smallest item key. `links` is the item's degree in the graph.
    """
    edges = materialize(
        find_strong_pairs(baskets, min_overlap_percent).select("item_a", "item_b")
    )
    endpoints = edges.selectExpr(
        "explode(array(item_a, item_b)) AS item_key", "1 AS links"
    )
    vertices = (
        endpoints.union(baskets.items.selectExpr("item_key", "0 AS links"))
        .groupBy("item_key")
        .agg(expr("sum(links) AS links"))
    )
    members = materialize(with_connected_components(vertices, "item_key", edges))
    groups = members.groupBy("component").agg(
        expr("min(item_key) AS group_key"), expr("count(*) AS group_size")
    )
    with_groups = Lookup(groups, "component").joined_to(members)
    return with_groups.select("item_key", "group_key", "group_size", "links")
