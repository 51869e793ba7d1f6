"""Tests for data skew: with about 50% of rows on one key, each task gets under 25% of all rows."""

from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_replace, spark_partition_id

from larder.mining.categories import predict_categories
from larder.mining.recommendations import recommend
from larder.models.orders import order_states
from larder.models.star import Star
from larder.operators.components import with_connected_components
from larder.operators.intervals import interval_join
from larder.operators.lookup import BROADCAST_SETTING, Lookup
from larder.operators.slices import SLICE_ROWS_SETTING, plan_slices
from larder.reports.customers import customer_slices, order_sequence
from larder.session import materialize
from larder.sources.feeds import Feeds
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def cluster(spark) -> SparkSession:
    """Return a session with many shuffle partitions and AQE coalescing and skew joins disabled."""
    session = spark.newSession()
    for name, value in {
        SLICE_ROWS_SETTING: 20,
        BROADCAST_SETTING: -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.skewJoin.enabled": False,
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def star(cluster, sample_dir) -> Star:
    """Return the sample star schema with item and customer keys starting with 0-7 set to "hot"."""

    def skew_keys(rows: DataFrame, *columns: str) -> DataFrame:
        key_pattern = r"\b[0-7][0-9a-f]{31}\b"
        return rows.withColumns(
            {name: regexp_replace(name, key_pattern, "hot") for name in columns}
        )

    feeds = Feeds.in_folder(cluster, sample_dir)
    return Star(
        Feeds.of(
            cluster,
            item_logs=skew_keys(feeds.item_logs, "item_key"),
            promos=skew_keys(feeds.promos, "item_key"),
            purchase_logs=skew_keys(
                feeds.purchase_logs, "customer_key", "item_basket_description"
            ),
        )
    )


def get_largest_group_share(rows: DataFrame, group_column) -> float:
    sizes = [
        size
        for _, size in rows.select(group_column.alias("g"))
        .groupBy("g")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("table", "key"), [("item_history", "item_key"), ("order_item_fact", "item_id")]
)
def test_hot_item_is_distributed_across_partitions(star, table, key):
    df = materialize(getattr(star, table))
    assert get_largest_group_share(df, col(key)) > 1 / 3
    assert get_largest_group_share(df, spark_partition_id()) < 1 / 4


def test_hot_customer_is_distributed_across_partitions(star):
    df = order_sequence(
        star.order_fact, customer_slices(order_states(star.staged_orders))
    )
    df = materialize(df)
    assert get_largest_group_share(df, col("customer_id")) > 1 / 3
    assert get_largest_group_share(df, spark_partition_id()) < 1 / 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_avoids_partition_skew(cluster, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    df = cluster.range(9000, numPartitions=8).selectExpr(key_expr, "id")
    counts_df = df.filter("id < 5000").groupBy("key").count()
    joined_df = materialize(Lookup(counts_df, "key").joined_to(df, how))
    assert_same_rows(joined_df, df.join(counts_df, "key", how))
    assert get_largest_group_share(joined_df, spark_partition_id()) < 1 / 4


def test_interval_join_distributes_hot_item_week_across_partitions(cluster):
    day = "DATE '2024-01-03'"
    points_df = cluster.range(3000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", f"{day} AS day", "id"
    )
    ranges_df = cluster.range(3000).selectExpr(
        "id AS key", f"{day} AS first", f"{day} + 9 AS last"
    )
    slices = plan_slices(points_df, lambda rows: rows)
    joined_df = materialize(
        interval_join(
            points_df,
            ranges_df,
            key="key",
            at="day",
            start="first",
            end="last",
            slices=slices,
        )
    )
    assert_same_rows(joined_df.select(*points_df.columns), points_df)
    assert get_largest_group_share(joined_df, spark_partition_id()) < 1 / 4


def categories_of_one_brand(rows: DataFrame) -> DataFrame:
    constant_exprs = [
        f"1 AS {name}" for name in ("brand_name", "vat_rate", "item_category")
    ]
    null_exprs = [
        f"int(NULL) AS {name}" for name in ("weight_in_grams", "product_base_price")
    ]
    items_df = rows.selectExpr(
        "id AS item_key", "'' AS product_name", *constant_exprs, *null_exprs
    )
    return predict_categories(items_df, expr("item_key % 2 = 0"))


def recommendations_of_two_items(rows: DataFrame) -> DataFrame:
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' AS order_timestamp"
    entries_df = rows.selectExpr(
        "id AS order_id", "id AS customer_id", "id % 2 AS item_key", timestamp_expr
    )
    return recommend(entries_df, date(2024, 2, 1), count=1)


def components_of_a_star(rows: DataFrame) -> DataFrame:
    return with_connected_components(rows, "id", rows.selectExpr("0L", "id"))


@pytest.mark.parametrize(
    "job", [categories_of_one_brand, recommendations_of_two_items, components_of_a_star]
)
def test_mining_job_lookups_avoid_partition_skew(cluster, monkeypatch, job):
    max_partition_shares = []
    original_join = Lookup.joined_to

    def join_and_record_skew(lookup: Lookup, *args) -> DataFrame:
        joined_df = materialize(original_join(lookup, *args))
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        if sum(sizes) >= 500:
            max_partition_shares.append(max(sizes) / sum(sizes))
        return joined_df

    monkeypatch.setattr(Lookup, "joined_to", join_and_record_skew)
    job(cluster.range(1000, numPartitions=8))
    assert 0 < max(max_partition_shares) < 1 / 4
