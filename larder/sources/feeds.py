"""Schemas and readers for the three source feeds: item changes, promotions and purchases."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, unhex

from larder.functions.times import timestamp_ntz_literal
from larder.session import run_concurrently
from larder.storage.table import require_columns, schema_ddl

# Columns that define arrival order, for hourly extracts and CSV exports respectively.
EXTRACT_ARRIVAL = {"arrived_at": "timestamp_ntz"}
FILE_ARRIVAL = {"file_name": "string", "line_no": "bigint"}

# Approximate input size of each micro-batch, in bytes, when a stream processes a backlog.
BATCH_BYTES = 1 << 40


@dataclass(frozen=True)
class Feed:
    """A feed's schema, its source names, and the string field that holds its event time."""

    name: str
    csv_name: str
    fields: dict[str, str]
    arrival: dict[str, str]
    time: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        return self.fields | self.arrival


ITEM_LOGS = Feed(
    "item_logs",
    "item_log_csv",
    {
        "log_item_id": "string",
        "item_key": "string",
        "time_log_created_utc": "string",
        "payload": "string",
    },
    EXTRACT_ARRIVAL,
    time="time_log_created_utc",
)
PROMOS = Feed(
    "promos",
    "promo_csv",
    {
        "promo_start_date": "date",
        "promo_end_date": "date",
        "item_key": "string",
        "promo_type": "string",
        "discount_in_percentage": "int",
    },
    arrival={},
)
PURCHASE_LOGS = Feed(
    "purchase_logs",
    "purchase_log_csv",
    {
        "time_order_received_utc": "string",
        "purchase_key": "string",
        "customer_key": "string",
        "delivery_distance_line_meters": "int",
        "service_fee": "decimal(10,2)",
        "courier_base_fee": "decimal(10,2)",
        "total_basket_value": "decimal(10,2)",
        "item_basket_description": "string",
    },
    EXTRACT_ARRIVAL,
    time="time_order_received_utc",
)
ALL_FEEDS = (ITEM_LOGS, PROMOS, PURCHASE_LOGS)

# Promotions may also arrive as a change log, with one row per delivered version of a promotion.
PROMO_LOGS = "promo_logs"
PROMO_LOG_COLUMNS = {
    "promo_key": "bigint",
    **PROMOS.fields,
    "withdrawn": "boolean",
    **EXTRACT_ARRIVAL,
}


class Feeds:
    """DataFrames for the three feeds, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, load_feed: Callable[[Feed], DataFrame]):
        self.spark = spark
        self._open = load_feed

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Feeds":
        """Create feeds that read from `<folder>/<feed name>.parquet`."""
        return cls(
            spark, lambda feed: read_parquet(spark, folder, feed.name, feed.columns)
        )

    @classmethod
    def of(cls, spark: SparkSession, **feed_dfs: DataFrame) -> "Feeds":
        """Create feeds from DataFrames keyed by feed name."""
        return cls(spark, lambda feed: feed_dfs[feed.name])

    @classmethod
    def made_by(cls, spark: SparkSession, job: Callable[[Feed], DataFrame]) -> "Feeds":
        """Run `job` concurrently for each feed and return the results as new feeds."""
        feeds = cls(spark, job)
        feeds.open_all()
        return feeds

    @cached_property
    def item_logs(self) -> DataFrame:
        return self._open(ITEM_LOGS)

    @cached_property
    def promos(self) -> DataFrame:
        return self._open(PROMOS)

    @cached_property
    def purchase_logs(self) -> DataFrame:
        return self._open(PURCHASE_LOGS)

    def __getitem__(self, feed: Feed) -> DataFrame:
        return getattr(self, feed.name)

    def open_all(self) -> None:
        """Load every feed eagerly to fail fast on missing columns or type mismatches."""
        run_concurrently(
            self.spark, *[partial(self.__getitem__, feed) for feed in ALL_FEEDS]
        )

    def arrived(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> "Feeds":
        """Filter to rows that arrived in `[since, before)`. Promotions remain a full snapshot."""

        def load_feed(feed: Feed) -> DataFrame:
            df = self[feed]
            if feed.arrival and since:
                df = df.filter(col("arrived_at") >= timestamp_ntz_literal(since))
            if feed.arrival and before:
                df = df.filter(col("arrived_at") < timestamp_ntz_literal(before))
            return df

        return Feeds(self.spark, load_feed)

    def with_promos(self, promos: DataFrame) -> "Feeds":
        """Return a copy with the promotions feed replaced by `promos`."""
        return Feeds(self.spark, lambda feed: promos if feed == PROMOS else self[feed])


def arrival_columns(df: DataFrame) -> dict[str, str]:
    """Return the columns of `df` that define arrival order, most significant first."""
    df_columns = set(df.columns)
    candidates = EXTRACT_ARRIVAL | FILE_ARRIVAL
    return {
        name: data_type for name, data_type in candidates.items() if name in df_columns
    }


def state_digest(feed: Feed) -> Column:
    """Hash a row's fields with SHA-256, to compare versions without shuffling their JSON."""
    return unhex(sha2(to_json(struct(*feed.fields)), 256))


def read_parquet(
    spark: SparkSession, folder: str, name: str, columns: dict[str, str]
) -> DataFrame:
    """Read `columns` from `<folder>/<name>.parquet`, failing on a missing column or type mismatch.

    Passing the schema to the reader instead would silently read a renamed column as nulls.
    """
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    actual_columns = {
        column: data_type for column, data_type in df.dtypes if column in columns
    }
    require_columns(f"input {name}", actual_columns, columns)
    return df.selectExpr(*columns)


def read_promo_logs(
    spark: SparkSession, folder: str, before: datetime | None = None
) -> DataFrame:
    """Read the promotion change log, with `before` as an optional exclusive arrival cutoff."""
    logs = read_parquet(spark, folder, PROMO_LOGS, PROMO_LOG_COLUMNS)
    return (
        logs.filter(col("arrived_at") < timestamp_ntz_literal(before))
        if before
        else logs
    )


def stream_parquet(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: dict[str, str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the files of `<folder>/<name>.parquet`, in micro-batches of about `batch_bytes`."""
    reader = spark.readStream.schema(schema_ddl(columns)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source rejects a single file unless its path is a glob, which matches a directory too.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def stream_feed(
    spark: SparkSession, folder: str, feed: Feed, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a feed's files with its declared schema."""
    return stream_parquet(spark, folder, feed.name, feed.columns, batch_bytes)
