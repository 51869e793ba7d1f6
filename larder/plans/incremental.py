"""Scheduled incremental loads that write only rows newer than each table's high-water mark.

A table's high-water mark is its maximum event time. These loads are cheap, but they permanently
skip late-arriving rows at or before the mark and never update older rows. The audits in
`larder.quality.load_audits` report the discrepancies, and `larder.plans.merge` avoids or repairs
them.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from larder import tables
from larder.functions.times import timestamp_ntz_literal, parse_timestamp
from larder.models import customers, items, order_items, orders
from larder.models.calendar import Calendar
from larder.models.promotions import promotion_dim
from larder.models.star import Star
from larder.operators.stack import union_all
from larder.plans.build import require_compatible_schemas, stage_promotions
from larder.session import run_concurrently, materialize
from larder.sources.feeds import Feeds, arrival_columns
from larder.storage.table import Table
from larder.storage.warehouse import Batch, Warehouse

JOB = "incremental"
REPORTED_TABLES = (tables.STAGED_ORDERS, *tables.CORE_TABLES)


class ScheduledRun:
    """A numbered incremental load from `feeds`, which contain all data received so far.

    Each table records its last committed run, so retrying an interrupted run with the same
    number skips the tables already loaded and completes the rest.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feeds: Feeds,
        number: int,
        calendar: Calendar = Calendar(),
    ):
        self.warehouse = warehouse
        self.number = number
        self._feeds = feeds
        self._star = Star(feeds, calendar)
        self._batch = Batch(JOB, number)

    def load_all(self) -> None:
        """Update the staging and core layers. A schema mismatch fails the run before any write."""
        self._feeds.open_all()
        require_compatible_schemas(
            self.warehouse, arrival_columns(self._feeds.purchase_logs)
        )
        run_concurrently(
            self.warehouse.spark,
            self._load_items_and_lines,
            self._load_orders_and_customers,
            self.load_staged_orders,
            self._rebuild_promotions_and_calendar,
        )

    def load_staged_orders(self) -> None:
        """Append the purchase rows newer than the high-water mark."""
        table = tables.STAGED_ORDERS.with_columns(
            arrival_columns(self._feeds.purchase_logs)
        )
        self._load(table, self._staged_after)

    def load_order_fact(self, lookback: timedelta = timedelta(0)) -> None:
        """Upsert the orders newer than the high-water mark.

        `lookback` moves the mark back by that interval. Orders in the lookback window are
        reprocessed, which picks up any late-arriving orders and corrections within it.
        """

        def get_latest_orders(mark: datetime | None) -> DataFrame:
            return tables.ORDER_FACT.storable(orders.orders(self._staged_after(mark)))

        self._load(tables.ORDER_FACT, get_latest_orders, lookback)

    def load_order_item_fact(self, history: DataFrame | None = None) -> None:
        """Upsert the order lines newer than the high-water mark, priced from all item logs so far.

        Pass `history` to reuse an item history already computed from those logs.
        """

        def build_priced_lines(mark: datetime | None) -> DataFrame:
            staged = self._staged_after(mark)
            log_slices, order_slices = run_concurrently(
                self.warehouse.spark,
                lambda: self._star.log_slices,
                lambda: order_items.basket_slices(staged),
            )
            versions = self._star.item_history if history is None else history
            promotions = self._star.promotion_dim
            if mark is not None:
                is_valid_after_mark = isnull("record_valid_to") | (
                    col("record_valid_to") > timestamp_ntz_literal(mark)
                )
                versions = versions.filter(is_valid_after_mark)
                promotions = promotions.filter(col("promo_end_date") >= mark.date())
            order_lines = orders.build_order_lines(orders.orders_in_place(staged))
            return order_items.priced_lines(
                order_lines, versions, promotions, log_slices | order_slices
            )

        self._load(tables.ORDER_ITEM_FACT, build_priced_lines)

    def load_item_history(self, history: DataFrame | None = None) -> None:
        """Upsert versions starting after the high-water mark into staging, then the dimension.

        Superseded versions are not closed. See `load_order_item_fact` for `history`.
        """
        staging_table = tables.STAGED_ITEM_LOGS
        get_versions = (
            self._versions_of_changed_items if history is None else lambda _: history
        )
        self._load(staging_table, get_versions)

        def read_staged_versions(mark: datetime | None) -> DataFrame:
            first_month = mark.isoformat()[:7] if mark else ""
            months = [
                month
                for month in self.warehouse.months(staging_table)
                if month >= first_month
            ]
            return self.warehouse.read(staging_table, months=months)

        self._load(tables.ITEM_HISTORY, read_staged_versions)

    def report(self) -> DataFrame:
        """Return each table's current row count and the high-water mark for the next run."""

        def summarize_table(table: Table) -> DataFrame:
            return self.warehouse.read(table).selectExpr(
                f"{self.number} AS run_no",
                f"'{table.name}' AS table_name",
                "count(*) AS row_count",
                mark_figure(table),
            )

        return union_all(summarize_table(table) for table in REPORTED_TABLES)

    def _load_items_and_lines(self) -> None:
        dependent_tables = (
            tables.ITEM_HISTORY,
            tables.CURRENT_ITEMS,
            tables.ORDER_ITEM_FACT,
        )
        if all(self.warehouse.holds(table, self._batch) for table in dependent_tables):
            return
        history = materialize(self._star.item_history)
        run_concurrently(
            self.warehouse.spark,
            lambda: self.load_order_item_fact(history),
            lambda: self.load_item_history(history),
            lambda: self._rebuild(tables.CURRENT_ITEMS, items.current_items(history)),
        )

    def _load_orders_and_customers(self) -> None:
        self.load_order_fact()
        order_fact = self.warehouse.read(tables.ORDER_FACT)
        self._rebuild(tables.CUSTOMER_DIM, customers.customer_dim(order_fact))

    def _rebuild_promotions_and_calendar(self) -> None:
        if not self.warehouse.holds(tables.PROMOTION_DIM, self._batch):
            staged = stage_promotions(self.warehouse, self._feeds.promos)
            self._rebuild(
                tables.PROMOTION_DIM, promotion_dim(staged), enforce_key=False
            )
        self._rebuild(tables.CALENDAR_DIM, self._star.calendar_dim)

    def _rebuild(self, table: Table, df: DataFrame, enforce_key: bool = True) -> None:
        self.warehouse.replace(table, df, enforce_key=enforce_key, batch=self._batch)

    def _load(
        self,
        table: Table,
        get_source_rows: Callable[[datetime | None], DataFrame],
        lookback: timedelta = timedelta(0),
    ) -> None:
        """Write source rows newer than the high-water mark, or do a full load if there is none."""
        if self.warehouse.holds(table, self._batch):
            return
        mark = self.warehouse.high_water_mark(table)
        if mark is None:
            self._rebuild(table, get_source_rows(None))
            return
        mark -= lookback
        new_rows = get_source_rows(mark).filter(
            col(table.mark) > timestamp_ntz_literal(mark)
        )
        write = self.warehouse.upsert if table.key else self.warehouse.append
        write(table, new_rows, batch=self._batch)

    def _staged_after(self, mark: datetime | None) -> DataFrame:
        """Return staged purchases newer than the high-water mark, filtered before any shuffle.

        Filtering early is safe because deduplication keeps each order's latest state, so rows at
        or before the mark can never supersede these.
        """
        purchases = self._feeds.purchase_logs
        if mark is not None:
            purchases = purchases.filter(_text_after("time_order_received_utc", mark))
        return orders.stage_orders(purchases)

    def _versions_of_changed_items(self, mark: datetime | None) -> DataFrame:
        """Return the history of the items that have a log newer than the high-water mark.

        Their older logs are needed too, because a new version may inherit its net price from one.
        """
        if mark is None:
            return self._star.item_history
        new_logs = self._feeds.item_logs.filter(
            _text_after("time_log_created_utc", mark)
        )
        return self._star.history_of_items(new_logs)


def mark_figure(table: Table) -> str:
    """Return SQL that computes a table's `high_water_mark` from its rows, for reporting."""
    return f"CAST(max({table.mark or 'NULL'}) AS timestamp_ntz) AS high_water_mark"


def _text_after(time_col: str, mark: datetime) -> Column:
    """Return a predicate that is true where a string timestamp column is later than `mark`.

    The string comparison is logically redundant, but can be pushed down to skip old Parquet files.
    """
    return (col(time_col) >= mark.date().isoformat()) & (
        parse_timestamp(time_col) > timestamp_ntz_literal(mark)
    )
