"""Tests that keys are packed as binary for shuffles and round-trip without loss."""

from larder.functions.keys import pack_keys, unpack_keys
from larder.operators.asof import Timeline, asof_join
from larder.operators.slices import Slices
from tests.support.rows import make_df
from tests.support.traffic import SALES, make_sales_df, shuffled_bytes


def test_packing_halves_hex_key_size_and_round_trips_without_collisions(spark):
    # Synthetic keys: two valid hex identifiers, plus edge cases that could be mistaken for them.
    keys = [
        "61" * 16,
        "ab" * 16,
        "AB" * 16,
        "a" * 16,
        "ab" * 16 + "\n",
        "",
        "\0",
        "ä",
        None,
    ]
    packed_df = pack_keys(
        make_df(spark, {"key": "string"}, [(key,) for key in keys]), "key"
    )
    packed_keys = [value for (value,) in packed_df.collect()]
    assert len(packed_keys[0]) == len(packed_keys[1]) == 16
    assert len(set(packed_keys)) == len(keys)
    assert [key for (key,) in unpack_keys(packed_df, "key").collect()] == keys


def test_month_partitioned_write_shuffles_packed_keys(spark, warehouse):
    def write_sales() -> None:
        warehouse.replace(SALES, make_sales_df(spark, 20_000), enforce_key=False)

    assert shuffled_bytes(spark, write_sales) < 32 * 20_000


def test_asof_join_shuffles_packed_keys(spark):
    events_df = make_sales_df(spark, 20_000).selectExpr("*", "md5(sale_id) AS item_key")
    intervals_df = events_df.limit(1).selectExpr(
        "item_key", "sold_at AS since", "sold_at AS until"
    )
    join_kwargs = {"key": "item_key", "at": "sold_at", "event_id": "sale_id"}
    timelines = {"price": Timeline(intervals_df, "since", "until")}
    joined_df = asof_join(events_df, timelines, slices=Slices(), **join_kwargs)
    assert shuffled_bytes(spark, joined_df.collect) < 60 * 20_000
    assert joined_df.drop("price").exceptAll(events_df).isEmpty()
