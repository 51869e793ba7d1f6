"""Helpers and synthetic data for measuring a job's shuffle volume."""

from collections.abc import Callable
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession

from larder.models.star import Star
from larder.storage.table import Table
from tests.support.rows import make_feeds, make_item_log, make_purchase

SHOP_LINES = 12_000
SALES = Table(
    "core",
    "sales",
    {"sale_id": "string", "sold_at": "timestamp_ntz"},
    key="sale_id",
    month_of="sold_at",
    key_fixes_month=True,
    mark="sold_at",
)


def make_sales_df(
    spark: SparkSession, duration_seconds: int, step: int = 1
) -> DataFrame:
    """Generate synthetic sales with hex IDs, one every `step` seconds."""
    sold_at_expr = (
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS sold_at"
    )
    return spark.range(0, duration_seconds, step, 2).selectExpr(
        "md5(string(id)) AS sale_id", sold_at_expr
    )


def make_synthetic_star(spark: SparkSession) -> Star:
    """Build a synthetic star schema with hex IDs, three lines per order and no duplicate order records."""

    def make_key(entity: str, index: int) -> str:
        return md5(f"{entity}{index}".encode()).hexdigest()

    def make_order(index: int) -> tuple:
        basket = [make_key("item", (index * step + step) % 997) for step in (1, 7, 31)]
        return make_purchase(
            make_key("order", index),
            "2024-02-01",
            basket,
            make_key("customer", index % 800),
        )

    logs = [
        make_item_log(make_key("log", index), make_key("item", index), "2024-01-01")
        for index in range(997)
    ]
    return Star(
        make_feeds(
            spark, logs, purchases=[make_order(n) for n in range(SHOP_LINES // 3)]
        )
    )


def shuffled_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the shuffle bytes that the local session wrote while it ran."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write() -> int:
        # Executor totals are refreshed when a job ends.
        spark.range(1, numPartitions=1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    job()
    return get_total_shuffle_write() - bytes_before
