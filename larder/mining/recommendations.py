"""Recommendations of items that a customer has not bought yet."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, monotonically_increasing_id

from larder.functions.keys import identifier_columns, pack_keys, unpack_keys
from larder.mining.baskets import Baskets, find_strong_pairs
from larder.operators.latest import top_per_key
from larder.operators.lookup import Lookup
from larder.operators.running import sum_before, with_running_measures
from larder.operators.slices import plan_slices
from larder.operators.stack import union_all
from larder.session import run_concurrently, materialize

POPULARITY_HALF_LIFE_DAYS = 90
MIN_OVERLAP_PERCENT = 2
RANKS_PER_BLOCK = 1024

# Sum weights as decimals so that scores don't depend on summation order.
_WEIGHT_TYPE = "decimal(10,8)"


def recommend(entries: DataFrame, as_of: date, count: int = 10) -> DataFrame:
    """Return each customer's top `count` unpurchased items, based on purchases before `as_of`.

    An item's score is its time-decayed share of purchases plus its mean co-purchase probability
    over the customer's purchased items. Only strong pairs contribute a probability.

    The result is equivalent to scoring the full catalogue, without the cross join. An item that
    pairs with none of a customer's purchases scores on popularity alone, so for a customer with n
    items only the n + `count` most popular can qualify that way.

    Candidates outnumber purchases, so they use a numeric surrogate key for the customer and the
    popularity rank for the item. These are far cheaper to shuffle than the original identifiers.
    """
    history = (
        entries.filter(
            f"customer_id IS NOT NULL AND order_timestamp < TIMESTAMP_NTZ '{as_of}'"
        )
        .select("order_id", "customer_id", "order_timestamp", "item_key")
        .distinct()
    )
    packed_cols = set(identifier_columns(history))
    packed_item_cols = packed_cols & {"item_key"}
    packed_customer_cols = packed_cols & {"customer_id"}
    history = materialize(pack_keys(history, *packed_cols)).filter(
        "item_key IS NOT NULL"
    )
    purchases = materialize(history.select("customer_id", "item_key").distinct())
    items_per_customer = purchases.groupBy("customer_id").agg(
        expr("count(*) AS own_items")
    )
    # The lookup's checkpoint keeps the surrogate keys stable across task retries.
    indexed_customers = items_per_customer.withColumn(
        "customer", monotonically_increasing_id()
    )
    customers, popularity, pairs = run_concurrently(
        entries.sparkSession,
        lambda: Lookup(indexed_customers, "customer_id"),
        lambda: Lookup(_compute_popularity(history, as_of, packed_item_cols), "rank"),
        lambda: materialize(_co_purchase_probabilities(Baskets(history))),
    )
    ranks = Lookup(
        pack_keys(popularity.rows.select("item_key", "rank"), *packed_item_cols),
        "item_key",
    )
    co_purchases, purchased = run_concurrently(
        entries.sparkSession,
        lambda: Lookup(_replace_keys_with_ranks(pairs, ranks), "rank"),
        lambda: materialize(
            ranks.joined_to_derived(
                customers.joined_to(purchases).drop("customer_id")
            ).select("customer", "rank", "own_items")
        ),
    )

    popular = _top_ranks_per_customer(customers.rows, count, popularity.rows.count())
    mean_contribution = f"CAST(chance / own_items AS {_WEIGHT_TYPE})"
    candidates = union_all(
        df.toDF("customer", "rank", "chance", "own")
        for df in (
            co_purchases.joined_to(purchased).selectExpr(
                "customer", "partner", mean_contribution, "false"
            ),
            popular.selectExpr(
                "customer", "rank", f"CAST(0 AS {_WEIGHT_TYPE})", "false"
            ),
            purchased.selectExpr("customer", "rank", "NULL", "true"),
        )
    )
    unpurchased = (
        candidates.groupBy("customer", "rank")
        .agg(expr("double(sum(chance)) AS chance"), expr("any(own) AS own"))
        .filter("NOT own")
    )
    scored = popularity.joined_to_derived(unpurchased).selectExpr(
        "customer", "item_key", "share + chance AS score"
    )
    top_items = top_per_key(
        scored, ["customer"], [desc("score"), "item_key"], count, "item_rank"
    )
    with_customer_ids = top_items.join(customers.rows.hint("merge"), "customer")
    return unpack_keys(with_customer_ids, *packed_customer_cols).select(
        "customer_id", "item_rank", "item_key", "score"
    )


def _compute_popularity(
    history: DataFrame, as_of: date, packed_cols: set[str]
) -> DataFrame:
    """Compute each item's time-decayed `share` of purchases and its zero-based `rank`.

    The item key is unpacked if it is in `packed_cols`, and its string value breaks ties.
    """
    age_days = f"datediff(DATE '{as_of}', order_timestamp)"
    weight = (
        f"CAST(pow(0.5, {age_days} / {POPULARITY_HALF_LIFE_DAYS}) AS {_WEIGHT_TYPE})"
    )
    # A global ranking is a single window partition, so slice it like any other skewed key.
    window_cols = partition_col, *order_cols = "ranking", "negated_weight", "item_key"
    weights = history.groupBy(lit(0).alias(partition_col), "item_key").agg(
        expr(f"-sum({weight}) AS negated_weight")
    )
    items = materialize(unpack_keys(weights, *packed_cols))
    slices = plan_slices(items, lambda df: df.select(*window_cols))
    ranked = with_running_measures(
        items, partition_col, order_cols, slices, {"rank": sum_before(lit(1))}
    )
    total_weight = float(items.selectExpr("-sum(negated_weight)").first()[0] or 1)
    return ranked.select(
        "item_key", "rank", (F.abs("negated_weight") / total_weight).alias("share")
    )


def _co_purchase_probabilities(baskets: Baskets) -> DataFrame:
    """Return P(`partner` | `item_key`) as `chance`, for both directions of each strong pair."""
    return find_strong_pairs(baskets, MIN_OVERLAP_PERCENT).selectExpr(
        """stack(2, item_a, item_b, baskets_both / baskets_a,
                    item_b, item_a, baskets_both / baskets_b) AS (item_key, partner, chance)"""
    )


def _replace_keys_with_ranks(pairs: DataFrame, ranks: Lookup) -> DataFrame:
    """Replace both item keys with ranks in checkpointed `_co_purchase_probabilities` output."""
    with_item_rank = ranks.joined_to(pairs).selectExpr(
        "rank AS own", "partner AS item_key", "chance"
    )
    return ranks.joined_to_derived(with_item_rank).selectExpr(
        "own AS rank", "rank AS partner", "chance"
    )


def _top_ranks_per_customer(
    customers: DataFrame, count: int, num_items: int
) -> DataFrame:
    """Generate the first `own_items + count` ranks for each customer, capped at `num_items`.

    Ranks are first split into blocks and repartitioned to avoid skew, since the guest account has
    bought nearly every item.
    """
    last_rank = f"least(own_items + {count - 1}, {num_items - 1})"
    return (
        customers.withColumn(
            "first", expr(f"explode(sequence(0, {last_rank}, {RANKS_PER_BLOCK}))")
        )
        .repartition("customer", "first")
        .selectExpr(
            "customer",
            f"explode(sequence(first, least(first + {RANKS_PER_BLOCK - 1}, {last_rank}))) AS rank",
        )
    )
