"""Tests for shuffle volume when building orders and order lines from purchases."""

from larder.models.orders import build_order_lines
from larder.models.star import Star
from larder.plans.merge_orders import merge_purchases
from larder.storage.warehouse import Batch
from larder.tables import ORDER_FACT
from tests.support.compare import sorted_tuples
from tests.support.rows import make_df
from tests.support.traffic import SHOP_LINES, make_synthetic_star, shuffled_bytes


def test_legacy_lines_join_on_packed_keys(spark):
    lines_df = make_synthetic_star(spark).legacy_lines("item")
    assert shuffled_bytes(spark, lines_df.collect) < 230 * SHOP_LINES


def test_aggregates_basket_entries_into_lines_without_shuffle(spark):
    basket_json = """[{"item_key": "b", "item_count": 2147483647}, {"item_key": "a"}, 7,
                 {"item_key": "", "item_count": 2}, {"item_key": "b", "item_count": 1},
                 {"item_count": 3}, {"item_key": "b"}, {"item_key": "a"}]"""
    columns = dict.fromkeys(("order_id", "customer_id", "basket_items"), "string")
    rows = [
        (payload, "ann", payload, None) for payload in (basket_json, "[]", "{}", None)
    ]
    lines_df = build_order_lines(
        make_df(spark, columns | {"order_timestamp": "timestamp_ntz"}, rows)
    )
    assert shuffled_bytes(spark, lines_df.collect) == 0
    actual = [(line.item_key, line.item_count) for line in lines_df.collect()]
    assert actual == [(None, 5), ("a", None), ("b", 2**31)]


def test_deduplication_does_not_shuffle_baskets_of_unique_orders(spark):
    assert (
        shuffled_bytes(spark, make_synthetic_star(spark).orders_in_place.collect)
        < 10 * SHOP_LINES
    )


def test_in_place_deduplication_returns_same_orders(spark, messy_dir):
    star = Star.in_folder(spark, messy_dir)
    assert sorted_tuples(star.orders_in_place) == sorted_tuples(star.orders)


def test_new_orders_are_shuffled_only_for_time_partitioning(spark, warehouse):
    purchases_df = make_synthetic_star(spark).feeds.purchase_logs

    def merge_in_two_batches() -> None:
        for batch_id, predicate in enumerate(
            ("purchase_key < '8'", "purchase_key >= '8'")
        ):
            merge_purchases(
                warehouse, purchases_df.filter(predicate), Batch("merge", batch_id)
            )

    assert shuffled_bytes(spark, merge_in_two_batches) < 45 * SHOP_LINES
    assert warehouse.read(ORDER_FACT).count() == SHOP_LINES // 3
