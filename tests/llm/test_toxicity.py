"""Tests for toxicity scoring on synthetic texts, with made-up words standing in for insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.boosting import fit_classifier, fit_isotonic
from larder.llm.toxicity import Lexicon, features, fit_toxicity, with_toxicity
from larder.llm.words import Words
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text, results

INSULTS = ("grobnax", "wuzzle", "dweevil")
LABEL_SCHEMA = "doc_id long, toxic int"


def add_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    for insult in rng.choices(INSULTS, k=rng.randint(1, 3)):
        words.insert(rng.randint(0, len(words)), insult)
    return " ".join(words)


def test_model_detects_insults_anywhere_in_text(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(5, 300)) for _ in range(700)]
    rows = [
        (n, add_insults(rng, text) if n % 5 == 0 else text)
        for n, text in enumerate(texts)
    ]
    hard_positives = [
        f"{generate_text(rng, 30_000)} Wuzzle!",
        f"{generate_text(rng, 50)} gr0bn@x",
        "DWEEVIL",
    ]
    rows += [(700 + 5 * n, text) for n, text in enumerate(hard_positives)]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] * 2 + [
        (1000, 0),
        (1001, None),
        (None, 1),
    ]
    documents_df = make_documents_df(spark, rows + edge_case_rows(1000), "score")
    model = fit_toxicity(
        documents_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_training_rows=400
    )
    actual = results(with_toxicity(documents_df, model), rows + edge_case_rows(1000))
    assert all(
        (row["score"] >= 0.7) == (row["doc_id"] % 5 == 0)
        for row in actual[500 : len(rows)]
    )
    assert all(0 <= row["score"] < 0.3 for row in actual[len(rows) :])


def test_score_is_zero_without_training_labels(spark):
    model = fit_toxicity(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert with_toxicity(make_documents_df(spark, []), model).collect() == []
    assert (
        with_toxicity(make_documents_df(spark, [(1, "wuzzle")]), model).first().score
        == 0
    )


def test_second_person_and_style_features_are_computed_per_text():
    lexicon = Lexicon(Words.of(pa.array(["wuzzle"])).hashes(), np.array([20.0]))
    feature_matrix = features(
        pa.array(["YOU big w*zzle!", "thank you", "wuzzle"]), lexicon
    )
    (
        proximity,
        targeted,
        second_person,
        capitals,
        punctuation,
        exclamations,
        obfuscated,
        _,
    ) = feature_matrix.T[-8:]
    assert proximity == pytest.approx([1 / 2, 0, 0])
    assert targeted == pytest.approx([1 / 3, 0, 0]) == obfuscated
    assert second_person == pytest.approx([1 / 3, 1 / 2, 0])
    assert (capitals[0], punctuation[0], exclamations[0]) == (3 / 16, 2 / 16, 1 / 16)


def test_boosted_trees_learn_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    samples = rng.random((6000, 3))
    true_probs = np.where((samples[:, 0] > 0.5) & (samples[:, 1] < 0.4), 0.8, 0.1)
    labels = (rng.random(len(samples)) < true_probs).astype(int)
    model = fit_classifier(
        samples[:5000], labels[:5000], np.arange(5000) % 3, trees=30, depth=3
    )
    assert np.abs(model.probabilities(samples[5000:]) - true_probs[5000:]).mean() < 0.04


def test_isotonic_regression_pools_adjacent_violators():
    curve = fit_isotonic(np.array([1.0, 2, 3, 3, 4]), np.array([0, 1, 0, 0, 1]))
    assert np.interp([0, 2, 3, 9], *curve) == pytest.approx([0, 1 / 3, 1 / 3, 1])
