"""Warehouse table definitions, grouped by layer.

`raw` holds the feeds as delivered, `staging` their typed form and `core` the star schema.
`audit` holds rejected or quarantined records and data quality violations.
"""

from larder.sources.feeds import EXTRACT_ARRIVAL, FILE_ARRIVAL, PROMOS, Feed
from larder.storage.table import Table

_ORDER_AMOUNTS = {
    "delivery_distance_line_meters": "int",
    "service_fee": "decimal(10,2)",
    "courier_base_fee": "decimal(10,2)",
    "total_basket_value": "decimal(10,2)",
}
_ITEM_STATE = {
    "brand_name": "string",
    "item_category": "string",
    "product_name": "string",
    "number_of_units": "int",
    "weight_in_grams": "int",
    "currency": "string",
    "product_base_price": "decimal(10,4)",
    "product_base_price_ex_vat": "double",
    "vat_rate": "decimal(10,2)",
}
_ITEM_VERSION = {
    "log_item_id": "string",
    "item_key": "string",
    **_ITEM_STATE,
    "record_valid_from": "timestamp_ntz",
    "record_valid_to": "timestamp_ntz",
}
# Partition by end time. New logs mostly close open versions, which then share one partition.
_VERSION_LAYOUT = {
    "key": "log_item_id",
    "incremental": True,
    "month_of": "record_valid_to",
    "mark": "record_valid_from",
}


def raw_table(feed: Feed, arrival_columns: dict[str, str]) -> Table:
    """Define a feed's raw table: its source fields plus the columns that give arrival order."""
    return Table("raw", feed.name, arrival_columns | feed.fields, stamped=True)


PARSED_ITEM_LOGS = Table(
    "staging",
    "parsed_item_logs",
    {
        "log_item_id": "string",
        "item_key": "string",
        "log_time": "timestamp_ntz",
        **_ITEM_STATE,
    },
    incremental=True,
)
STAGED_ITEM_LOGS = Table(
    "staging", "staged_item_logs", _ITEM_VERSION, **_VERSION_LAYOUT
)
STAGED_PROMOTIONS = Table("staging", "staged_promotions", PROMOS.fields, stamped=True)
STAGED_ORDERS = Table(
    "staging",
    "staged_orders",
    {
        "time_order_received_utc": "timestamp_ntz",
        "purchase_key": "string",
        "customer_key": "string",
        **_ORDER_AMOUNTS,
        "basket_items": "string",
    },
    stamped=True,
    incremental=True,
    mark="time_order_received_utc",
)

ITEM_HISTORY = Table("core", "item_history", _ITEM_VERSION, **_VERSION_LAYOUT)
CURRENT_ITEMS = Table(
    "core",
    "current_items",
    {"item_key": "string", **_ITEM_STATE, "record_valid_from": "timestamp_ntz"},
    key="item_key",
)
PROMOTION_DIM = Table(
    "core",
    "promotion_dim",
    {"promo_id": "string", **PROMOS.fields},
    key="promo_id",
    stamped=True,
)
CALENDAR_DIM = Table(
    "core",
    "calendar_dim",
    {
        "calendar_date": "date",
        "year": "bigint",
        "month": "bigint",
        "day": "bigint",
        "day_of_week": "bigint",
    },
    key="calendar_date",
)
CUSTOMER_DIM = Table(
    "core",
    "customer_dim",
    {
        "customer_id": "string",
        "first_order_date": "date",
        "total_orders": "bigint",
        "is_repeat_customer": "boolean",
        "total_spent": "decimal(38,2)",
    },
    key="customer_id",
)
ORDER_FACT = Table(
    "core",
    "order_fact",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_date": "date",
        "order_timestamp": "timestamp_ntz",
        **_ORDER_AMOUNTS,
    },
    key="order_id",
    stamped=True,
    incremental=True,
    # A merge compares the stored row's arrival columns with those of later deliveries.
    carried=EXTRACT_ARRIVAL,
    month_of="order_timestamp",
    mark="order_timestamp",
)
ORDER_ITEM_FACT = Table(
    "core",
    "order_item_fact",
    {
        "customer_id": "string",
        "order_id": "string",
        "order_item_id": "string",
        "item_id": "string",
        "order_date": "date",
        "order_timestamp": "timestamp_ntz",
        "item_count": "bigint",
        "product_name": "string",
        "brand_name": "string",
        "item_category": "string",
        "currency": "string",
        "product_price": "decimal(10,4)",
        "product_price_ex_vat": "double",
        "weight_in_grams": "int",
        "had_promotion": "boolean",
        "promo_id": "string",
        "discount": "int",
    },
    key="order_item_id",
    stamped=True,
    incremental=True,
    carried={"vat_rate": "decimal(10,2)"},
    month_of="order_timestamp",
    key_fixes_month=True,
    mark="order_timestamp",
)
CORE_TABLES = (
    ITEM_HISTORY,
    CURRENT_ITEMS,
    PROMOTION_DIM,
    CALENDAR_DIM,
    ORDER_FACT,
    ORDER_ITEM_FACT,
    CUSTOMER_DIM,
)

KEY_VIOLATIONS = Table(
    "audit",
    "key_violations",
    {"table_name": "string", "key_value": "string", "row_count": "bigint"},
    stamped=True,
)
QUARANTINED_ITEM_LOGS = Table(
    "audit",
    "unplaced_item_logs",
    {
        "log_item_id": "string",
        "item_key": "string",
        "time_log_created_utc": "string",
        "payload": "string",
        "reason": "string",
    },
    stamped=True,
)
REJECTED_LINES = Table(
    "audit",
    "rejected_lines",
    {
        "source": "string",
        **FILE_ARRIVAL,
        "reason": "string",
        "bad_column": "string",
        "line": "string",
    },
    stamped=True,
)


def rejected_lines_table(feed: Feed) -> Table:
    """Define the audit table for a feed's rejected CSV lines."""
    return Table("audit", f"rejected_{feed.name}", REJECTED_LINES.columns, stamped=True)


def rejected_files_table(feed: Feed) -> Table:
    """Define the audit table for a feed's rejected CSV files and their header errors."""
    string_cols = dict.fromkeys(
        ("file_name", "reason", "missing_columns", "extra_columns"), "string"
    )
    return Table(
        "audit",
        f"refused_{feed.name}",
        string_cols | {"data_lines": "bigint"},
        stamped=True,
    )


def seen_files_table(feed: Feed) -> Table:
    """Define the table of a feed's CSV files processed by a build or load, with the run number."""
    return Table(
        "audit", f"seen_{feed.name}", {"file_name": "string"}, incremental=True
    )


def revised_periods_table(job: str) -> Table:
    """Define the table of per-item time ranges revised by the job's last batch of item logs.

    A null `until` means the range is open-ended.
    """
    columns = {"item_key": "string", "since": "timestamp_ntz", "until": "timestamp_ntz"}
    return Table("staging", f"revised_by_{job}", columns)
