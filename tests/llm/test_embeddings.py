"""Test embedding deduplication against the full cosine similarity matrix."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.embeddings import with_embedding_clusters
from tests.llm import plain
from tests.llm.corpus import results, make_df_with_extra_columns


def run_deduplication(spark, rows: list[tuple], **options) -> list[tuple]:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    clustered = with_embedding_clusters(
        make_df_with_extra_columns(spark, table, "n_links", "id"), **options
    )
    clustered = results(clustered, rows, *schema.names)
    return [(row["n_links"], row["component_id"], row["kept"]) for row in clustered]


@pytest.mark.parametrize(
    ("length", "options"),
    [(64, {}), (13, {"block_size": 2, "cell_rows": 30, "tile_rows": 100})],
)
def test_counts_each_pair_at_or_above_threshold_once(spark, length, options):
    rng = np.random.default_rng(length)
    centroids = rng.normal(size=(60, length))[[0] * 200 + list(range(60)) * 6]
    noise = rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.05, 0.3, 0.45], (len(centroids), 1)
    )
    matrix = (centroids + noise) * rng.choice([1, 1, 0.01, 50], (len(centroids), 1))
    edges = plain.similar_vectors(matrix, 0.9)
    degrees = Counter(np.ravel(edges))
    component_ids = plain.classes(range(len(matrix)), edges)
    expected = [
        (degrees[i], component_ids[i], component_ids[i] == i)
        for i in range(len(matrix))
    ]
    assert (
        run_deduplication(spark, list(enumerate(matrix.tolist())), **options)
        == expected
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    cases = [
        ((i, vector), (0, i, True)) for i, vector in enumerate(invalid_vectors)
    ] + [
        ((20, [1.0, 0.0]), (4, 20, True)),
        ((20, [1.0, 0.0]), (4, 20, True)),
        ((21, [1.0, -0.0]), (4, 20, False)),
        ((22, [1e300, 1e299]), (4, 20, False)),
        ((23, [1e-300, 0.0]), (4, 20, False)),
        ((24, [1.0, 0.0, 0.0]), (0, 24, True)),
        ((25, [-1.0, 0.0]), (0, 25, True)),
        ((None, [1.0, 0.0]), (0, None, True)),
    ]
    assert run_deduplication(spark, [row for row, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_deduplication(spark, []) == []
