"""Streaming metrics for the purchase feed: hourly order volume and daily data quality."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    count_if,
    current_timestamp,
    expr,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from larder.functions.amounts import MONEY_TYPE, total
from larder.functions.evaluation import with_pushdown_barrier
from larder.functions.json_fields import is_array, with_parsed_json
from larder.functions.times import truncate_to_hour, parse_timestamp
from larder.quality.rules import MAX_DISTANCE_METERS, violates_any, violated_rules
from larder.sources.feeds import PURCHASE_LOGS
from larder.storage.table import Table
from larder.storage.warehouse import Batch, Warehouse
from larder.streaming.sink import write_batches

PURCHASE_RULES = {
    "no_time": "order_time IS NULL",
    "no_customer": "customer_key IS NULL",
    "bad_basket": "NOT has_basket",
    "bad_amount": "least(service_fee, courier_base_fee, total_basket_value) < 0",
    "bad_distance": f"delivery_distance_line_meters NOT BETWEEN 0 AND {MAX_DISTANCE_METERS}",
}
LATE_ARRIVAL_CONDITION = "arrived_at - order_time > INTERVAL 24 HOURS"

_DAILY_COUNTS = ("row_count", *PURCHASE_RULES, "bad_rows", "late_rows")

HOURLY_ORDERS = Table(
    "monitoring",
    "hourly_orders",
    {"hour_start": "timestamp_ntz", "events": "bigint", "basket_value": MONEY_TYPE},
    key="hour_start",
)
FEED_QUALITY = Table(
    "monitoring",
    "feed_quality",
    {"arrival_date": "date"} | dict.fromkeys(_DAILY_COUNTS, "bigint"),
    key="arrival_date",
)
QUARANTINED_PURCHASES = Table(
    "audit",
    "quarantined_purchases",
    PURCHASE_LOGS.columns | {"faults": "array<string>"},
    stamped=True,
)

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def monitor_hourly_orders(
    purchases: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track the count and value of order events per hour of order time.

    Events are deduplicated on purchase key, time and value, so duplicates and resends count once.
    A resend can arrive at any time, so there is no watermark and state is retained indefinitely.
    """
    order_time = parse_timestamp("time_order_received_utc").alias("order_time")
    events = purchases.select("purchase_key", order_time, "total_basket_value")
    # Unlike `dropDuplicates`, an aggregate collapses duplicates before the shuffle. In a stream,
    # `current_timestamp` is the batch timestamp, which stays the same if the batch is replayed.
    deduplicated_df = (
        events.filter("order_time IS NOT NULL")
        .withColumn("seen_at", current_timestamp())
        .groupBy(*events.columns)
        .agg(expr("min(seen_at) = max(seen_at) AS is_new"))
    )
    with _use_rocksdb_state_store(purchases.sparkSession):
        return write_batches(
            deduplicated_df, warehouse, "hourly_order_stream", _count_events, every
        )


def monitor_feed_quality(
    purchases: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Quarantine invalid purchases and count violations of each rule by arrival date."""
    return write_batches(
        purchases, warehouse, "feed_quality_stream", _check_batch_quality, every
    )


def _count_events(warehouse: Warehouse, sightings: DataFrame, batch: Batch) -> None:
    if warehouse.holds(HOURLY_ORDERS, batch):
        # Spark commits the state of a replayed batch only if its rows are consumed.
        sightings.write.format("noop").mode("append").save()
        return
    hourly_totals = (
        sightings.filter("is_new")
        .groupBy(truncate_to_hour("order_time").alias("hour_start"))
        .agg(
            expr("count(*) AS events"),
            total("total_basket_value").alias("basket_value"),
        )
    )
    _increment_totals(warehouse, HOURLY_ORDERS, hourly_totals, batch)


def _check_batch_quality(
    warehouse: Warehouse, purchases: DataFrame, batch: Batch
) -> None:
    parsed_df = purchases.withColumn(
        "order_time", parse_timestamp("time_order_received_utc")
    )
    invalid_df = (
        with_parsed_json(parsed_df, "basket", "item_basket_description")
        .withColumn("has_basket", with_pushdown_barrier(is_array("basket", "$")))
        .filter(violates_any(PURCHASE_RULES))
        .select(*PURCHASE_LOGS.columns, violated_rules(PURCHASE_RULES).alias("faults"))
    )
    quarantined_df = warehouse.append(QUARANTINED_PURCHASES, invalid_df, batch=batch)

    # Count violations from the quarantined rows to avoid parsing the basket JSON twice.
    arrival_date = to_date("arrived_at").alias("arrival_date")
    violation_counts = quarantined_df.groupBy(arrival_date).agg(
        expr("count(*) AS bad_rows"),
        *[
            count_if(array_contains("faults", name)).alias(name)
            for name in PURCHASE_RULES
        ],
    )
    arrival_counts = parsed_df.groupBy(arrival_date).agg(
        expr("count(*) AS row_count"),
        expr(f"count_if({LATE_ARRIVAL_CONDITION}) AS late_rows"),
    )
    _increment_totals(
        warehouse,
        FEED_QUALITY,
        arrival_counts.unionByName(violation_counts, allowMissingColumns=True),
        batch,
    )


def _increment_totals(
    warehouse: Warehouse, table: Table, increments: DataFrame, batch: Batch
) -> None:
    """Add a batch's metrics to a table of hourly or daily totals, exactly once."""
    if warehouse.exists(table):
        increments = increments.unionByName(warehouse.read(table))
    metrics = {
        name: data_type
        for name, data_type in table.columns.items()
        if name != table.key
    }
    sums = [total(name, data_type).alias(name) for name, data_type in metrics.items()]
    warehouse.replace(table, increments.groupBy(table.key).agg(*sums), batch=batch)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless a provider is set."""
    configured_provider = spark.conf.get(_STATE_STORE_SETTING, None)
    if not configured_provider:
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        if not configured_provider:
            spark.conf.unset(_STATE_STORE_SETTING)
