"""Test source mixing against hand-computed targets, and the guarantees of pivotal sampling."""

import random
from collections import Counter

import numpy as np
import pytest

from larder.llm.mixing import mixed, pivotal_sample, with_copy_counts
from tests.llm import plain
from tests.llm.corpus import make_documents_df, edge_case_rows, results


def test_pivotal_sample_preserves_inclusion_probabilities_and_total_size():
    rng = random.Random(0)
    probs = [0.1, 0.9, 0.5, 0.0, 0.3, 0.7, 0.4]
    sizes = [50, 3, 20, 9, 0, 7, 1]
    samples = np.array(
        [
            pivotal_sample(probs, sizes, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.015)
    assert samples @ sizes == pytest.approx(np.dot(probs, sizes))
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() == 1


def test_sources_reach_targets_regardless_of_row_order(spark):
    # In code point order, the sources get weights 5, 2, 1, 5 of a 4,000-word budget. "Z" is capped
    # at 3 * 100, and the remaining 3,700 words are split 2 : 1 : 5.
    sizes = {"Z": 100, "a": 1000, "é": 1900, None: 1000}
    targets = {"Z": 300, "a": 925, "é": 462.5, None: 2312.5}
    docs = [
        (n * "w ", "aa", s)
        for s, size in sizes.items()
        for n in [1, 2, 7] * (size // 10)
    ]
    rows = [(doc_id, *doc) for doc_id, doc in enumerate(docs)]
    outputs = [
        results(
            with_copy_counts(
                make_documents_df(spark, input_rows, "size"), (5, 2, 1), fan_in=20
            ),
            rows,
        )
        for input_rows in (rows, rows[::-1])
    ]
    assert outputs[0] == outputs[1]
    sampled_words = Counter()
    for row in outputs[0]:
        source = row["source"]
        assert (row["source_size"], row["target"]) == (sizes[source], targets[source])
        assert abs(row["copies"] - targets[source] / sizes[source]) < 1
        sampled_words[source] += row["copies"] * row["size"]
    assert all(
        abs(sampled_words[source] - target) <= 3.5 for source, target in targets.items()
    )


def test_mixes_edge_case_rows_with_weights_keyed_by_source(spark):
    rows = edge_case_rows(0) + [
        (50, "", "aa", "hollow"),
        (51, "not wanted", "aa", "unlisted"),
    ]
    input_df = make_documents_df(spark, rows, "copies")
    mixed_df = mixed(
        input_df, {None: 1, "web": 1, "hollow": 1}, budget=10, max_copies=2
    )
    expected = [row for row in rows if row[3:] in ((), ("web",))]
    assert mixed_df.columns == input_df.columns
    assert {row["copies"] for row in results(mixed_df, expected * 2)} == {"mine"}
    assert any(not plain.words(row[1]) for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert with_copy_counts(make_documents_df(spark, []), (5, 2, 1)).collect() == []
