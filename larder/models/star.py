"""The assembled star schema, either derived from the feeds or read from a warehouse."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from larder.models import customers, items, order_items, orders, promotions
from larder.models.calendar import Calendar
from larder.models.legacy_lines import Scope, legacy_lines
from larder.operators.lookup import Lookup
from larder.operators.slices import Slices
from larder.session import run_concurrently, materialize
from larder.sources.feeds import Feed, Feeds
from larder.storage.table import LOAD_TIME, Table
from larder.storage.warehouse import Warehouse
from larder.tables import CORE_TABLES, ORDER_FACT, ORDER_ITEM_FACT, raw_table


class Star:
    """The star schema tables as lazy DataFrames over the feeds. Nothing is written to storage.

    Spark prunes each plan to what its consumer needs, so an ad hoc report on orders never parses
    a basket. Build a warehouse if the tables will be read repeatedly.
    """

    def __init__(self, feeds: Feeds, calendar: Calendar = Calendar()):
        self.spark = feeds.spark
        self.feeds = feeds
        self.calendar = calendar

    @staticmethod
    def in_folder(spark: SparkSession, data_dir: str) -> "Star":
        """Read the schema from the warehouse at `data_dir`, or else derive it from the feeds there."""
        warehouse = find_warehouse(spark, data_dir)
        return (
            StoredStar(warehouse)
            if warehouse
            else Star(Feeds.in_folder(spark, data_dir))
        )

    def read(self, table: Table) -> DataFrame:
        """Return the DataFrame for a core table."""
        return getattr(self, table.name)

    def sharing_inputs(self) -> "Star":
        """Materialize the deduplicated orders and item history for jobs that read many tables."""
        self.orders, self.item_history = run_concurrently(
            self.spark,
            lambda: materialize(self.orders_in_place),
            lambda: materialize(self.item_history),
        )
        self.orders_in_place = self.orders
        return self

    @cached_property
    def log_slices(self) -> Slices:
        """Slice boundaries for item keys that are skewed in the logs."""
        return items.log_slices(self.feeds.item_logs)

    @cached_property
    def basket_slices(self) -> Slices:
        """Slice boundaries for item keys that are skewed in the orders."""
        return order_items.basket_slices(self.staged_orders)

    @cached_property
    def item_slices(self) -> Slices:
        """Slice boundaries for item keys that are skewed in the logs, the orders or both."""
        log_slices, basket_slices = run_concurrently(
            self.spark, lambda: self.log_slices, lambda: self.basket_slices
        )
        return log_slices | basket_slices

    @cached_property
    def item_history(self) -> DataFrame:
        return items.build_history_from_logs(self.feeds.item_logs, self.log_slices)

    def history_of_items(self, item_keys: DataFrame) -> DataFrame:
        """Return the history for each `item_key` in `item_keys`, parsing only those items' logs."""
        return items.build_history_from_logs(
            _filter_by_items(self.feeds.item_logs, item_keys), self.log_slices
        )

    @cached_property
    def current_items(self) -> DataFrame:
        return items.current_items(self.item_history)

    @cached_property
    def promotion_dim(self) -> DataFrame:
        return promotions.promotion_dim(self.feeds.promos)

    @cached_property
    def calendar_dim(self) -> DataFrame:
        return self.calendar.dimension(self.spark)

    @cached_property
    def staged_orders(self) -> DataFrame:
        return orders.stage_orders(self.feeds.purchase_logs)

    @cached_property
    def orders(self) -> DataFrame:
        """The order fact rows, including the basket and arrival columns."""
        return orders.orders(self.staged_orders)

    @cached_property
    def orders_in_place(self) -> DataFrame:
        """The same rows as `orders`, for steps that don't need them partitioned by order."""
        return orders.orders_in_place(self.staged_orders)

    @cached_property
    def order_fact(self) -> DataFrame:
        return ORDER_FACT.project(self.orders)

    @cached_property
    def customer_dim(self) -> DataFrame:
        return customers.customer_dim(self.order_fact)

    @cached_property
    def basket_lines(self) -> DataFrame:
        return orders.basket_lines(self.orders)

    @cached_property
    def priced_lines(self) -> DataFrame:
        """The order-line fact rows, including the VAT rate."""
        slices = self.item_slices
        return order_items.priced_lines(
            orders.build_order_lines(self.orders_in_place),
            self.item_history,
            self.promotion_dim,
            slices,
        )

    @cached_property
    def order_item_fact(self) -> DataFrame:
        return ORDER_ITEM_FACT.project(self.priced_lines)

    def legacy_lines(self, scope: Scope, max_entries: int | None = None) -> DataFrame:
        """Build the order lines using the legacy rules."""
        slices = self.item_slices
        sources = (
            orders.basket_lines(self.orders_in_place),
            self.item_history,
            self.promotion_dim,
        )
        return legacy_lines(*sources, slices, scope, max_entries)


class StoredStar(Star):
    """A star schema backed by a warehouse's core tables, with feeds read from its raw layer."""

    def __init__(
        self,
        warehouse: Warehouse,
        read_table: Callable[[Table], DataFrame] | None = None,
    ):
        def read_feed(feed: Feed) -> DataFrame:
            return warehouse.read(warehouse.as_stored(raw_table(feed, {}))).drop(
                LOAD_TIME
            )

        self._warehouse = warehouse
        for table in CORE_TABLES:
            setattr(self, table.name, (read_table or warehouse.read)(table))
        date_range = self.calendar_dim.selectExpr(
            "min(calendar_date)", "max(calendar_date)"
        ).first()
        super().__init__(Feeds(warehouse.spark, read_feed), Calendar(*date_range))

    @cached_property
    def priced_lines(self) -> DataFrame:
        return self._warehouse.read(ORDER_ITEM_FACT, *ORDER_ITEM_FACT.carried)

    def sharing_inputs(self) -> "Star":
        return self

    def history_of_items(self, item_keys: DataFrame) -> DataFrame:
        return _filter_by_items(self.item_history, item_keys)


def find_warehouse(spark: SparkSession, data_dir: str) -> Warehouse | None:
    """Return the warehouse rooted at `data_dir`, or None if none has been built there."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse if warehouse.exists(ORDER_FACT) else None


def _filter_by_items(df: DataFrame, item_keys: DataFrame) -> DataFrame:
    lookup = Lookup(item_keys.select("item_key").distinct(), "item_key")
    return lookup.joined_to(df).select(*df.columns)
