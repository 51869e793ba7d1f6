"""Tests for the ML models: performance against simple baselines on holdout data, and edge cases."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, to_date, when

from larder.definitions import get_sql_definition
from larder.mining import queries
from larder.mining.anomalies import score_order_anomalies
from larder.mining.forecast import category_demand
from larder.mining.recommendations import recommend
from larder.mining.repeat_purchase import repeat_purchase
from larder.models.star import Star
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    run_sql,
    sorted_tuples,
)
from tests.support.messy_shop import DirtyFeedGenerator

MODELS = (
    queries.customer_segments,
    queries.repeat_purchase_model,
    queries.item_recommendations,
    queries.category_demand_forecast,
    queries.item_category_model,
    queries.order_anomaly_scores,
)


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("model", MODELS)
def test_model_handles_empty_and_tiny_inputs(spark, empty_dir, tmp_path, model):
    empty_df = model(spark, empty_dir)
    tiny_df = model(spark, DirtyFeedGenerator(orders=4).write(tmp_path))
    assert empty_df.collect() == []
    assert tiny_df.toArrow().column_names == empty_df.columns
    assert tiny_df.dtypes == empty_df.dtypes


def test_segments_have_lower_inertia_than_spend_quintiles(spark, data_dir):
    segments_df = queries.customer_segments(spark, data_dir)
    rfm_sql = f"""
        SELECT customer_id, (DATE '2024-12-30' - max(order_date))::INTEGER AS recency_days,
               count(*) AS orders, greatest(sum(total_basket_value), 0) AS spend
        FROM ({get_sql_definition("order_fact")})
        WHERE customer_id IS NOT NULL AND order_date BETWEEN '2020-01-01' AND '2024-12-30'
        GROUP BY customer_id"""
    assert_same_rows(segments_df.drop("segment"), run_sql(data_dir, rfm_sql))

    customers = segments_df.toPandas().sort_values(["spend", "customer_id"])
    points = np.log1p(customers[["recency_days", "orders", "spend"]].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(points))
    segments = customers["segment"].to_numpy()
    quintiles = indices * 5 // len(points)
    assert set(segments) == set(range(5))
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.9
    inertia, baseline = (
        compute_squared_distances(labels)[indices, labels].sum()
        for labels in (segments, quintiles)
    )
    assert inertia <= 0.8 * baseline


def test_repeat_purchase_probabilities_beat_constant_baseline(spark, data_dir):
    predictions_df = queries.repeat_purchase_model(spark, data_dir)
    expected_sql = f"""
        SELECT customer_id, count(*) FILTER (order_date < '2024-10-01') AS past_orders,
               bool_or(order_date BETWEEN '2024-10-01' AND '2024-12-29') AS returned
        FROM ({get_sql_definition("order_fact")})
        WHERE customer_id IS NOT NULL
        GROUP BY customer_id
        HAVING past_orders > 0"""
    assert_same_rows(
        predictions_df.drop("probability"), run_sql(data_dir, expected_sql)
    )
    returned, probability = np.array(
        sorted_tuples(predictions_df, "returned", "probability"), float
    ).T
    assert ((0 <= probability) & (probability <= 1)).all()
    assert ((probability - returned) ** 2).mean() <= 0.8 * returned.var()


@pytest.mark.parametrize(
    ("folder", "least_lift"),
    [("messy_dir", 0), ("sample_dir", 0.8), ("large_sample_dir", 1.1)],
)
def test_recommendations_exclude_past_purchases_and_meet_minimum_lift(
    spark, request, folder, least_lift
):
    data_dir = request.getfixturevalue(folder)
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    columns = ["customer_id", "order_timestamp", "item_key"]
    basket_lines = run_reference_sql(data_dir, "basket_lines").select(columns)
    for customer, order_time, item in zip(
        *basket_lines.drop_null().to_pydict().values()
    ):
        (train_items if order_time.date() < queries.HOLDOUT_START else holdout_items)[
            customer
        ].add(item)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    recommendations = defaultdict(list)
    for customer, *recommendation in sorted_tuples(
        queries.item_recommendations(spark, data_dir)
    ):
        recommendations[customer].append(recommendation)
    assert set(recommendations) <= set(train_items)
    hits = baseline_hits = 0
    for customer, purchased in train_items.items():
        baseline = set(
            islice((item for item in popular_items if item not in purchased), 10)
        )
        ranks, items, scores = (
            zip(*recommendations[customer])
            if recommendations[customer]
            else ((), (), ())
        )
        assert list(ranks) == list(range(1, len(baseline) + 1))
        assert len({item for item in items if item in buyer_counts} - purchased) == len(
            baseline
        )
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(holdout_items[customer].intersection(items))
        baseline_hits += len(holdout_items[customer] & baseline)
    assert hits >= least_lift * baseline_hits


def test_forecast_error_is_within_tolerance_of_recent_mean_baseline(spark, data_dir):
    first_week = queries.FIRST_FORECAST_WEEK
    order_lines = (
        run_reference_sql(data_dir, "order_item_fact")
        .select(["item_category", "order_date"])
        .drop_null()
    )
    demand = Counter(
        (category, (day - first_week).days // 7)
        for category, day in zip(*order_lines.to_pydict().values())
    )
    categories = sorted({category for category, week in demand if week < 0})
    recent_means = {
        name: sum(demand[name, week] for week in range(-8, 0)) / 8
        for name in categories
    }

    forecasts = sorted_tuples(queries.category_demand_forecast(spark, data_dir))
    assert [row[:3] for row in forecasts] == [
        (name, first_week + timedelta(weeks=week), demand[name, week])
        for name in categories
        for week in range(8)
    ]
    assert all(forecast >= 0 for *_, forecast in forecasts)
    error = sum(abs(forecast - actual) for _, _, actual, forecast in forecasts)
    assert error <= 1.2 * sum(
        abs(recent_means[name] - actual) for name, _, actual, _ in forecasts
    )


def test_predicted_categories_beat_majority_class_baseline(spark, data_dir):
    items = run_reference_sql(data_dir, "current_items").to_pydict()
    categories = dict(zip(items["item_key"], items["item_category"]))
    items_to_predict = {
        item for item, label in categories.items() if label is None or item[-1] in "012"
    }
    train_counts = Counter(
        label for item, label in categories.items() if item not in items_to_predict
    )
    majority_class = min(
        train_counts, key=lambda category: (-train_counts[category], category)
    )

    predictions = sorted_tuples(queries.item_category_model(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        (item, categories[item]) for item in sorted(items_to_predict)
    ]
    assert all(predicted in train_counts for *_, predicted in predictions)
    labeled = [
        (label, predicted) for _, label, predicted in predictions if label is not None
    ]
    accuracy_gain = np.mean(
        [
            int(label == predicted) - (label == majority_class)
            for label, predicted in labeled
        ]
    )
    assert accuracy_gain >= 0.2


def test_no_data_leakage_from_holdout_period(spark, messy_dir):
    star = Star.in_folder(spark, messy_dir)
    holdout_start = date(2024, 6, 3)
    for full_df, predict, label_columns in (
        (star.order_fact, repeat_purchase, ["returned"]),
        (star.order_item_fact, category_demand, ["actual"]),
        (star.basket_lines, recommend, []),
    ):
        train_df = full_df.where(to_date("order_timestamp") < holdout_start)
        with_holdout, without_holdout = (
            predict(df, holdout_start).drop(*label_columns)
            for df in (full_df, train_df)
        )
        assert not without_holdout.isEmpty()
        assert_same_rows(with_holdout, without_holdout)


def test_injected_errors_within_valid_ranges_are_flagged_as_anomalies(
    spark, sample_dir
):
    star = Star.in_folder(spark, sample_dir)
    # Injected errors: a basket value inflated tenfold, and a courier fee in cents instead of euros.
    injected_errors = {
        "total_basket_value": ("00", 10),
        "courier_base_fee": ("11", 100),
    }
    corrupted_df = star.order_fact.withColumns(
        {
            column: col(column)
            * when(col("order_id").endswith(id_suffix), factor).otherwise(1)
            for column, (id_suffix, factor) in injected_errors.items()
        }
    )
    scores = score_order_anomalies(corrupted_df, star.order_item_fact).toPandas()
    is_corrupted = scores["order_id"].str.endswith(("00", "11"))
    assert len(scores) == star.order_fact.count()
    assert scores["is_anomaly"][is_corrupted].mean() >= 0.8
    assert scores["is_anomaly"][~is_corrupted].mean() <= 0.05
