"""Build orders from purchase logs and explode their JSON baskets into entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    sort_array,
    to_date,
    transform,
    when,
)

from larder.functions.json_fields import (
    array_field,
    explode_array,
    is_array,
    with_parsed_json,
)
from larder.functions.times import parse_timestamp
from larder.operators.latest import latest_per_key
from larder.operators.repeats import known_unique_rows, candidate_duplicate_rows
from larder.sources.feeds import arrival_columns
from larder.tables import STAGED_ORDERS


def stage_orders(purchase_logs: DataFrame) -> DataFrame:
    """Convert purchase logs to the staging schema, keeping all rows and their arrival columns."""
    typed = purchase_logs.withColumns(
        {
            "time_order_received_utc": parse_timestamp("time_order_received_utc"),
            "basket_items": col("item_basket_description"),
        }
    )
    return typed.selectExpr(*STAGED_ORDERS.columns, *arrival_columns(purchase_logs))


def order_states(staged_orders: DataFrame) -> DataFrame:
    """Return every received version of each order, using the core layer's column names."""
    return staged_orders.withColumnsRenamed(
        {
            "purchase_key": "order_id",
            "customer_key": "customer_id",
            "time_order_received_utc": "order_timestamp",
        }
    ).withColumn("order_date", to_date("order_timestamp"))


def orders(staged_orders: DataFrame) -> DataFrame:
    """Return the latest record for each order, by order time and then by arrival.

    This removes duplicates and redeliveries and applies corrections. The result has the order fact
    columns, the basket and the arrival columns.
    """
    order_by = ["order_timestamp", *arrival_columns(staged_orders)]
    return latest_per_key(order_states(staged_orders), ["order_id"], order_by)


def orders_in_place(staged_orders: DataFrame) -> DataFrame:
    """Return the same rows as `orders`, for jobs that need the baskets and can rescan the input.

    Most orders arrive only once and need no deduplication, so their baskets are not shuffled.
    """
    unique_orders = order_states(known_unique_rows(staged_orders, "purchase_key"))
    return unique_orders.unionByName(
        orders(candidate_duplicate_rows(staged_orders, "purchase_key"))
    )


def basket_lines(orders: DataFrame) -> DataFrame:
    """Explode each order's basket into one row per entry, with its 1-based position.

    Malformed entries are kept with null fields. A basket that is not an array produces no rows.
    """
    return _explode_entries(
        with_parsed_json(orders, "basket", "basket_items")
    ).selectExpr(
        "order_id",
        "position",
        "customer_id",
        "order_timestamp",
        "item_key",
        "item_count",
    )


def build_order_lines(orders: DataFrame) -> DataFrame:
    """Return one row per order and item with the summed `item_count` (null if all counts are null).

    Empty item keys are treated as null, since both would produce the same line id. Each basket is
    sorted and aggregated within its row, so no shuffle is needed regardless of partitioning.
    """

    def nullify_empty_key(entry: Column) -> Column:
        return entry.withField("item_key", when(entry.item_key != "", entry.item_key))

    entries = array_field("basket", "$", texts=["item_key"], ints=["item_count"])
    group_starts = """filter(transform(items, (item, at) -> at),
                       at -> at = 0 OR NOT get(items, at - 1) <=> items[at])"""
    group_counts = "slice(counts, start + 1, coalesce(get(starts, line + 1), size(counts)) - start)"
    group_total = f"aggregate({group_counts}, bigint(NULL), (sum, count) -> coalesce(sum + count, sum, count))"
    line_struct = f"struct(items[start] AS item_key, {group_total} AS item_count)"
    return (
        with_parsed_json(orders, "basket", "basket_items")
        .withColumn("entries", sort_array(transform(entries, nullify_empty_key)))
        .withColumns(
            {"items": col("entries.item_key"), "counts": col("entries.item_count")}
        )
        .withColumn("starts", expr(group_starts))
        .selectExpr(
            "order_id",
            "customer_id",
            "order_timestamp",
            f"inline(transform(starts, (start, line) -> {line_struct}))",
        )
    )


def basket_sizes(orders: DataFrame) -> DataFrame:
    """Return each order's basket status (`ok`, `missing` or `invalid`) and, if `ok`, its size."""
    status = (
        when(isnull("basket_items"), "missing")
        .when(is_array("basket", "$"), "ok")
        .otherwise("invalid")
    )
    baskets = with_parsed_json(orders, "basket", "basket_items").withColumn(
        "status", status
    )
    return (
        _explode_entries(baskets, outer=True)
        .groupBy("order_id", "status")
        .agg(
            expr("if(status = 'ok', count(position), NULL) AS entries"),
            expr("if(status = 'ok', count(DISTINCT item_key), NULL) AS distinct_items"),
            expr("if(status = 'ok', coalesce(sum(item_count), 0), NULL) AS units"),
        )
    )


def _explode_entries(baskets: DataFrame, outer: bool = False) -> DataFrame:
    return explode_array(
        baskets, "basket", "$", texts=["item_key"], ints=["item_count"], outer=outer
    )
