"""Tests comparing generic operators with brute-force results on random data with one hot key."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col

from larder.operators.asof import Timeline, asof_join
from larder.operators.changes import diff_rows
from larder.operators.components import with_connected_components
from larder.operators.cooccurrence import frequent_pairs
from larder.operators.intervals import (
    interval_join,
    with_overlap_count,
    with_period_start,
)
from larder.operators.itemsets import frequent_subsets
from larder.operators.latest import latest_per_key
from larder.operators.lookup import (
    BROADCAST_SETTING,
    Lookup,
    fits_broadcast,
    prefilter_by_keys,
)
from larder.operators.median import exact_median
from larder.operators.running import (
    lead_value,
    max_before,
    last_non_null_before,
    sum_before,
    with_running_measures,
)
from larder.operators.slices import SLICE_ROWS_SETTING, Slices, plan_slices
from tests.support.compare import sorted_tuples
from tests.support.rows import make_df

EVENT_SCHEMA = {"key": "string", "time": "timestamp_ntz", "id": "int"}
KEYS = ["hot"] * 6 + ["a", "b", 'it\'s "é"\\', None]


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def moment(step: int) -> datetime:
    return datetime(2024, 3, 10) + step * timedelta(minutes=7, microseconds=1)


def date_at_offset(step: int) -> date:
    return date(1969, 12, 1) + timedelta(days=step)


def make_slices(df, *position_columns: str) -> Slices:
    slices = plan_slices(df, lambda sample_df: sample_df.select(*position_columns))
    assert slices
    return slices


def test_slices_balance_hot_key_without_splitting_other_keys(spark, setting):
    setting(SLICE_ROWS_SETTING, 1000)
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 500)) AS key", "id"
    )
    slices = make_slices(df, "key", "id")
    sizes = sorted_tuples(df.groupBy("key", slices.number(df, "key", "id")).count())
    assert max(size for _, _, size in sizes) < 2000
    assert {key for key, slice_number, _ in sizes if slice_number > 0} == {"hot"}
    assert not slices.piled


def test_slices_detect_heavily_duplicated_positions(spark, setting):
    setting(SLICE_ROWS_SETTING, 1000)
    df = spark.range(30_000).selectExpr(
        "'hot' AS key", "if(id % 3 = 0, 0, id) AS place"
    )
    assert make_slices(df, "key", "place").piled


@pytest.mark.parametrize("sliced", [False, True])
def test_running_measures_carry_across_slice_boundaries(strained_spark, dice, sliced):
    # Values are sparse, so some slices are all null and must propagate state from earlier slices.
    rows = [
        (
            dice.choice(KEYS),
            moment(dice.randrange(150)),
            n,
            dice.choice([None] * 8 + [n, -n]),
        )
        for n in range(400)
    ]
    timelines = defaultdict(dict)
    for key, time, event_id, value in rows:
        timelines[key][time] = (event_id, value)
    expected = []
    for timeline in timelines.values():
        preceding = []
        for time, next_time in pairwise([*sorted(timeline), None]):
            event_id, value = timeline[time]
            last_value = preceding[-1] if preceding else None
            expected.append(
                (
                    event_id,
                    next_time,
                    last_value,
                    max(preceding, default=None),
                    sum(preceding),
                )
            )
            preceding += [] if value is None else [value]

    events_df = make_df(strained_spark, EVENT_SCHEMA | {"value": "int"}, rows)
    value = col("value")
    measures = {
        "next": lead_value(col("time")),
        "last": last_non_null_before(value),
        "peak": max_before(value),
        "total": sum_before(value),
    }
    slices = make_slices(events_df, "key", "time") if sliced else Slices()
    result_df = with_running_measures(
        events_df, "key", ["time"], slices, measures, keep_greatest="id"
    )
    assert sorted_tuples(result_df, "id", *measures) == sorted(expected)


@pytest.mark.parametrize("closed", ["left", "both"])
@pytest.mark.parametrize("cut_by", [None, "events", "ranges"])
def test_asof_join_matches_ranges_valid_at_event_time(
    strained_spark, dice, closed, cut_by
):
    events = [
        (dice.choice(KEYS), moment(dice.randrange(-2, 45)), n) for n in range(300)
    ]
    events += [("hot", None, 300 + n) for n in range(20)]
    events += [("hot", moment(20), 400 + n) for n in range(60)]
    ranges = [
        (key, start, end)
        for key in ("hot", "a", None)
        for start, end in pairwise(
            [*map(moment, sorted({20, *dice.sample(range(40), 18)})), None]
        )
        if dice.random() < 0.8
    ]
    expected = []
    for key, time, event_id in events:
        starts = [
            start
            for range_key, start, end in ranges
            if key and time and range_key == key and start <= time
            if end is None or time < end or (closed == "both" and time == end)
        ]
        expected += [(event_id, start) for start in starts or [None]]

    events_df = make_df(strained_spark, EVENT_SCHEMA, events)
    range_schema = {"key": "string", "start": "timestamp_ntz", "end": "timestamp_ntz"}
    ranges_df = make_df(strained_spark, range_schema, ranges)
    slices = Slices()
    if cut_by:
        slices = (
            make_slices(events_df, *EVENT_SCHEMA)
            if cut_by == "events"
            else make_slices(ranges_df, "key", "start")
        )
    timelines = {"range": Timeline(ranges_df, "start", "end")}
    result_df = asof_join(
        events_df,
        timelines,
        key="key",
        at="time",
        event_id="id",
        slices=slices,
        closed=closed,
    )
    assert sorted_tuples(result_df, "id", "range.start") == sorted(expected)


@pytest.fixture
def date_ranges(dice) -> list[tuple]:
    starts = [dice.randrange(200) for _ in range(80)]
    return [
        (
            dice.choice(KEYS),
            date_at_offset(start),
            date_at_offset(start + dice.choice([-1, 0, 3, 6, 6, 20])),
            n,
        )
        for n, start in enumerate(starts)
    ] + [("a", date_at_offset(150), date.max, 80), ("a", None, date_at_offset(9), 81)]


def make_ranges_df(spark, date_ranges):
    return make_df(
        spark,
        {"key": "string", "start": "date", "end": "date", "id": "int"},
        date_ranges,
    )


def test_interval_join_handles_inclusive_bounds_and_open_ended_ranges(
    spark, dice, date_ranges
):
    # Week buckets wrap around, so points one full cycle apart have the same join key.
    points = [
        (dice.choice(KEYS), date_at_offset(dice.randrange(200) + 1792 * (n % 2)), n)
        for n in range(300)
    ]
    expected = []
    for key, day, point_id in points:
        key_ranges = [row[1:] for row in date_ranges if key and row[0] == key]
        range_ids = [
            range_id
            for start, end, range_id in key_ranges
            if start and start <= day <= end
        ]
        expected += [(point_id, i) for i in range_ids or [None]]
    points_df = make_df(spark, {"key": "string", "day": "date", "point": "int"}, points)
    ranges_df = make_ranges_df(spark, date_ranges)
    result_df = interval_join(
        points_df, ranges_df, key="key", at="day", start="start", end="end", how="left"
    )
    assert sorted_tuples(result_df, "point", "id") == sorted(expected)


def test_overlap_count_matches_pairwise_comparison(spark, date_ranges):
    valid_ranges = [
        row for row in date_ranges if row[0] and row[1] and row[1] <= row[2]
    ]
    expected = [
        (
            range_id,
            sum(k == key and s <= end and start <= e for k, s, e, _ in valid_ranges)
            - 1,
        )
        for key, start, end, range_id in valid_ranges
    ]
    ranges_df = make_ranges_df(spark, valid_ranges)
    result_df = with_overlap_count(
        ranges_df, key="key", start="start", end="end", name="others"
    )
    assert sorted_tuples(result_df, "id", "others") == expected


def test_nested_and_adjacent_ranges_share_a_period(spark):
    spans = [(0, 10), (2, 3), (11, 12), (14, 14)]
    ranges_df = make_ranges_df(
        spark,
        [
            ("a", date_at_offset(start), date_at_offset(end), start)
            for start, end in spans
        ],
    )
    result_df = with_period_start(ranges_df, key="key", start="start", end="end")
    expected = {
        0: date_at_offset(0),
        2: date_at_offset(0),
        11: date_at_offset(0),
        14: date_at_offset(14),
    }
    assert dict(sorted_tuples(result_df, "id", "period_start")) == expected


def test_median_is_exact(spark, dice):
    def make_random_amount() -> Decimal:
        return (
            Decimal(dice.randint(-(10 ** dice.randint(1, 9)), 10 ** dice.randint(1, 9)))
            / 100
        )

    rows = [
        (dice.choice([*range(25), None]), make_random_amount(), dice.randint(1, 3))
        for _ in range(150)
    ]
    groups = defaultdict(list)
    for group, value, weight in rows:
        groups[group] += [value] * weight
    schema = {"team": "int", "value": "decimal(10,2)", "weight": "int"}
    result_df = exact_median(
        make_df(spark, schema, [*rows, (99, None, 1)]), ["team"], "value", "weight"
    )
    expected = {team: statistics.median(values) for team, values in groups.items()}
    assert dict(result_df.collect()) == expected


@pytest.mark.parametrize("large_sizes", [[], [9, 10], [9, 25, 30, 40, 40]])
def test_frequent_pairs_counts_large_sets_without_truncation(spark, dice, large_sizes):
    sizes = [dice.randint(1, 5) for _ in range(150)] + large_sizes
    sets = [sorted(dice.sample(range(45), size)) for size in sizes]
    counts = Counter(pair for members in sets for pair in combinations(members, 2))
    df = spark.createDataFrame(enumerate(sets), "set_id int, members array<int>")
    expected = sorted((a, b, count) for (a, b), count in counts.items() if count >= 3)
    assert expected
    assert sorted_tuples(frequent_pairs(df, min_count=3, small_set=8)) == expected


def test_frequent_subsets_finds_itemsets_of_all_sizes(spark, dice):
    sets = [sorted(dice.sample(range(9), dice.randint(0, 7))) for _ in range(120)]
    counts = Counter(
        subset
        for members in sets
        for size in range(1, 8)
        for subset in combinations(members, size)
    )
    expected = {subset: count for subset, count in counts.items() if count >= 5}
    assert max(map(len, expected)) >= 5
    df = spark.createDataFrame(enumerate(sets), "set_id int, members array<int>")
    assert {
        tuple(subset): n for subset, n in frequent_subsets(df, 5).collect()
    } == expected


def test_frequent_subsets_handles_set_with_1000_frequent_members(spark):
    singletons_df = spark.range(2000).selectExpr("array(id % 1000) AS members")
    result_df = frequent_subsets(
        singletons_df.union(spark.sql("SELECT sequence(0L, 20000L)")), 3
    )
    assert (
        sorted_tuples(result_df.selectExpr("size(subset)", "count")) == [(1, 3)] * 1000
    )


def test_connected_components_handles_long_chains_and_hubs(spark, dice):
    chain = dice.sample(range(120), 120)
    edges = [
        *pairwise(chain),
        *[(200, spoke) for spoke in range(201, 240)],
        (300, 300),
        (201, 200),
    ]
    vertices_df = make_df(
        spark, {"v": "int"}, [(v,) for v in [*chain, *range(200, 240), 300, 301]]
    )
    result_df = with_connected_components(
        vertices_df, "v", make_df(spark, {"a": "int", "b": "int"}, edges)
    )
    components = defaultdict(list)
    for vertex, component in sorted_tuples(result_df):
        components[component].append(vertex)
    assert sorted(components.values()) == [
        sorted(chain),
        list(range(200, 240)),
        [300],
        [301],
    ]


def test_latest_per_key_treats_null_as_oldest(spark):
    events = [("a", None, 9), ("a", moment(0), 1), ("a", moment(0), 2), ("b", None, 3)]
    df = make_df(spark, EVENT_SCHEMA, events)
    assert sorted_tuples(latest_per_key(df, ["key"], ["time", "id"]), "id") == [
        (2,),
        (3,),
    ]


def test_diff_rows_is_null_safe_and_applies_tolerance(spark):
    def make_prices_df(values: str):
        return spark.sql(
            f"SELECT id, double(price) AS price FROM VALUES {values} AS t(id, price)"
        )

    old_df = make_prices_df("(1, NULL), (2, 100), (3, 100), (4, 100), (5, NULL)")
    new_df = make_prices_df("(1, NULL), (2, 100.5), (3, 102), (4, NULL), (6, NULL)")
    result_df = diff_rows(old_df, new_df, "id", {"price": 0.01})
    expected = {3: "update", 4: "update", 5: "delete", 6: "insert"}
    assert dict(sorted_tuples(result_df, "id", "action")) == expected


@pytest.mark.parametrize("limit", ["10000", "10000b", "10k", "10KB"])
def test_fits_broadcast_uses_measured_size(spark, setting, limit):
    setting(BROADCAST_SETTING, limit)
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(2).selectExpr("repeat('x', 6000) AS wide"))


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, setting):
    setting(BROADCAST_SETTING, "8k")
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)
    assert not fits_broadcast(keys_df)
    candidate_ids = {
        row_id for (row_id,) in sorted_tuples(prefilter_by_keys(df, keys_df))
    }
    assert candidate_ids >= set(range(0, 100_000, 100))
    assert len(candidate_ids) < 1500
    assert (
        Lookup(keys_df.selectExpr("int(id) AS id"), "id").joined_to(df).count() == 1000
    )
