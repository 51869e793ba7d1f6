"""Exact pairwise co-occurrence counts that scale to very large sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from larder.operators.latest import top_per_key
from larder.operators.lookup import materialize_lookup, with_join_hint
from larder.session import materialize

# Sets up to this size are exploded into pairs without a shuffle; this bounds the work per row.
SMALL_SET_THRESHOLD = 128


def frequent_pairs(
    sets: DataFrame, min_count: int, small_set: int = SMALL_SET_THRESHOLD
) -> DataFrame:
    """Return the pairs `a < b` that co-occur in at least `min_count` sets, with their `count`.

    `sets` has a unique `set_id` and a sorted array of distinct `members`. It is read several
    times, so it should be stored or checkpointed.

    Large sets are counted in full, with pair generation distributed across tasks. If their pairs
    would outnumber those of all the small sets, prefix filtering avoids generating most of them.
    """
    is_small = f"size(members) <= {small_set}"
    small_pairs = (
        sets.filter(is_small)
        .selectExpr("members", "posexplode(members) AS (index, a)")
        .selectExpr("a", "explode(slice(members, index + 2, size(members))) AS b")
    )
    small_cost, large_cost = sets.selectExpr(
        f"sum(if({is_small}, pow(size(members), 2), 0))",
        f"sum(if({is_small}, 0, pow(size(members), 2)))",
    ).first()
    large_members = sets.filter(f"NOT {is_small}").selectExpr(
        "set_id", "size(members) AS size", "explode(members) AS member"
    )
    if not large_cost:
        counts = small_pairs.groupBy("a", "b").count()
    elif large_cost <= small_cost:
        counts = (
            small_pairs.union(_pairs_by_tile(large_members, small_set))
            .groupBy("a", "b")
            .count()
        )
    else:
        counts = _count_with_prefix_filter(
            small_pairs, large_members, min_count, small_set
        )
    return counts.filter(f"count >= {min_count}")


def _count_with_prefix_filter(
    small_pairs: DataFrame, members: DataFrame, min_count: int, tile_size: int
) -> DataFrame:
    """Return exact counts for a superset of the frequent pairs.

    Each member is excluded from pair generation in its `min_count - 1` largest sets. A frequent
    pair is still generated by the smallest set that contains it, and the excluded occurrences are
    then added back for the candidate pairs only. A single huge set therefore generates no pairs.
    """
    members = materialize(members.repartition("set_id", "member"))
    excluded = top_per_key(
        members, ["member"], [desc("size"), "set_id"], min_count - 1, "rank"
    )
    excluded = materialize_lookup(excluded.select("set_id", "member"))
    included = members.join(excluded, ["set_id", "member"], "left_anti")
    candidates = materialize(
        small_pairs.union(_pairs_by_tile(included, tile_size)).groupBy("a", "b").count()
    )
    partners = with_join_hint(members.selectExpr("set_id", "member AS partner"))
    excluded_occurrences = (
        candidates.selectExpr("a", "b", "stack(2, a, b, b, a) AS (member, partner)")
        .join(excluded, "member")
        .join(partners, ["set_id", "partner"], "left_semi")
        .select("a", "b", "set_id")
        .distinct()
    )
    return (
        candidates.union(excluded_occurrences.selectExpr("a", "b", "1 AS count"))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("count"))
    )


def _pairs_by_tile(members: DataFrame, tile_size: int) -> DataFrame:
    """Generate each set's pairs in square tiles about `tile_size` wide, spread across tasks."""
    num_blocks = f"int(ceil(size / {tile_size}))"
    replicated = members.selectExpr(
        "set_id",
        "member",
        f"pmod(hash(member), {num_blocks}) AS own",
        f"explode(sequence(0, {num_blocks} - 1)) AS other",
    )
    left = replicated.selectExpr(
        "set_id", "own AS tile_row", "other AS tile_column", "member AS a"
    )
    right = replicated.selectExpr(
        "set_id", "other AS tile_row", "own AS tile_column", "member AS b"
    )
    pairs = left.join(right.hint("merge"), ["set_id", "tile_row", "tile_column"])
    return pairs.filter("a < b").select("a", "b")
