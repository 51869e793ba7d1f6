"""Tests that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from larder.mining import queries, sketches
from larder.models.star import Star
from tests.support.compare import run_reference_sql, sorted_tuples


@pytest.fixture(params=["large_sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_are_within_five_percent(spark, data_dir):
    orders = (
        run_reference_sql(data_dir, "order_fact")
        .select(["order_date", "customer_id"])
        .drop_null()
    )
    days, customers = orders.to_pydict().values()
    customers_by_period = defaultdict(list)
    first_day = min(days, default=None)
    for day, customer in zip(days, customers):
        for period in (("day", day), ("month", day.replace(day=1)), ("all", first_day)):
            customers_by_period[period].append(customer)

    actual = sorted_tuples(queries.approx_active_customers(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(customers_by_period)
    for level, start, order_count, estimate in actual:
        exact_count = len(set(customers_by_period[level, start]))
        assert order_count == len(customers_by_period[level, start])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    measures = {
        "basket_value": "total_basket_value",
        "distance": "delivery_distance_line_meters",
    }
    groups = defaultdict(list)
    for order in run_reference_sql(data_dir, "order_fact").to_pylist():
        for measure, column in measures.items():
            if order["order_date"] and order[column] is not None:
                groups[order["order_date"].replace(day=1), measure].append(
                    order[column]
                )

    actual = sorted_tuples(queries.approx_order_quantiles(spark, data_dir))
    expected_keys = [
        (*group, percentile) for group in sorted(groups) for percentile in (50, 90, 99)
    ]
    assert [row[:3] for row in actual] == expected_keys
    for month, measure, percentile, count, estimate in actual:
        values = sorted(groups[month, measure])
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert count == len(values)
        assert any(
            abs(rank - count * percentile / 100) <= 0.002 * count + 1 for rank in ranks
        )


def test_top_items_include_all_frequent_items(spark, data_dir):
    orders, items = run_reference_sql(data_dir, "basket_items").to_pydict().values()
    top_items_df = sketches.find_top_items(Star.in_folder(spark, data_dir).basket_lines)
    assert_top_items(sorted_tuples(top_items_df), Counter(items), len(set(orders)))


def test_frequent_items_are_found_in_long_tailed_data(spark):
    basket_count = 200_000
    basket_lines_df = spark.range(basket_count).selectExpr(
        "id AS order_id",
        "if(id % 100 < 3, concat('common ', id % 100), string(id)) AS item_key",
    )
    exact_counts = Counter({f"common {n}": basket_count // 100 for n in range(3)})
    assert_top_items(
        sorted_tuples(sketches.find_top_items(basket_lines_df)),
        exact_counts,
        basket_count,
    )


def assert_top_items(
    actual: list[tuple], exact_counts: Counter, basket_count: int
) -> None:
    expected = [
        (item, count, basket_count)
        for item, count in exact_counts.items()
        if 100 * count >= basket_count
    ]
    assert actual == sorted(expected)
