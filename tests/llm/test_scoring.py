"""Test the attention network's mathematical properties and its scores on held-out text."""

import math
import random
import re

import numpy as np
import pytest

from larder.llm.attention import (
    NUM_CLASSES,
    PAD_TOKEN_ID,
    STRIDE,
    Pass,
    init_weights,
    build_windows,
)
from larder.llm.queries import load_default_vocabulary
from larder.llm.scoring import count_words, fit_attention, score_documents
from larder.llm.words import lengths_to_offsets
from tests.llm import plain
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text, results

IDENTITY_CLASS_MAP = np.arange(NUM_CLASSES)


@pytest.fixture
def weights() -> dict:
    rng = np.random.default_rng(0)
    initial_weights = init_weights(NUM_CLASSES, np.ones(NUM_CLASSES))
    return {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in initial_weights.items()
    }


def token_scores(weights: dict, ids: list[int]) -> np.ndarray:
    windows, _ = build_windows(
        np.array(ids), lengths_to_offsets([len(ids)]), begin=1, end=2
    )
    return Pass(weights, IDENTITY_CLASS_MAP, windows).log_probabilities().ravel()


def test_each_token_and_eos_are_predicted_once():
    lengths = [0, 1, STRIDE - 1, STRIDE, 3 * STRIDE + 2]
    ids = np.arange(sum(lengths)) + 10
    offsets = lengths_to_offsets(lengths)
    windows, counts = build_windows(ids, offsets, begin=1, end=2)
    for doc_windows, tokens in zip(
        np.split(windows, counts.cumsum()), np.split(ids, offsets[1:-1])
    ):
        targets = doc_windows[:, STRIDE + 1 :]
        assert targets[targets != PAD_TOKEN_ID].tolist() == [*tokens, 2]
        assert set(doc_windows.ravel()) <= {*tokens, 1, 2, PAD_TOKEN_ID}


def test_predictions_are_normalized_and_causal(weights):
    prefix = list(range(3, 3 + STRIDE + 1))
    probs = [
        np.exp(token_scores(weights, [*prefix, token])[len(prefix)])
        for token in IDENTITY_CLASS_MAP
    ]
    assert sum(probs) == pytest.approx(1)
    scores_a = token_scores(weights, [*prefix, 5, 6])
    scores_b = token_scores(weights, [*prefix, 9, 9])
    assert scores_a[: len(prefix)] == pytest.approx(scores_b[: len(prefix)])
    assert token_scores(weights, [40, *prefix[1:], 5])[len(prefix)] != pytest.approx(
        scores_a[len(prefix)]
    )


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(1)
    windows, _ = build_windows(
        rng.integers(3, NUM_CLASSES, 50), lengths_to_offsets([45, 5]), begin=1, end=2
    )
    for name, rows, grad in Pass(weights, IDENTITY_CLASS_MAP, windows).gradients():
        step = rng.normal(0, 1e-6, weights[name].shape)
        f_plus, f_minus = (
            Pass(weights | {name: perturbed}, IDENTITY_CLASS_MAP, windows)
            .log_probabilities()
            .sum()
            for perturbed in (weights[name] + step, weights[name] - step)
        )
        assert (f_plus - f_minus) / 2 == pytest.approx(
            (grad * step[rows]).sum(), rel=1e-4
        ), name


def test_base_scores_match_reference_and_model_learns_word_order(spark):
    rng = random.Random(0)
    cycle = "One two three four five six seven eight nine ten".split() * 9
    train_texts = [" ".join(cycle[rng.randrange(10) :]) for _ in range(700)]
    train_rows = list(enumerate(train_texts)) + edge_case_rows(1000, long_words=3000)
    test_texts = [
        " ".join(cycle),
        " ".join(cycle[::-1]),
        generate_text(rng, 40),
        "never seen ONE",
    ]
    test_rows = list(enumerate(test_texts)) + edge_case_rows(2000)

    train_df = make_documents_df(spark, train_rows)
    counts = count_words(train_df, max_common_words=20)
    model = fit_attention(
        train_df, counts, load_default_vocabulary(), warm_up_windows=3000
    )
    test_df = make_documents_df(spark, test_rows, "score").selectExpr(
        "*", "text AS original"
    )
    actual = results(
        score_documents(test_df, counts, model), test_rows, "doc_id", "original"
    )
    assert 0 < len(counts.common) <= 20 < counts.distinct
    expected = plain.unigram_scores(
        [row[1] for row in train_rows], [row[1] for row in test_rows]
    )
    for row, scores in zip(actual, expected):
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == pytest.approx(
            scores
        )
        assert -math.inf < row["score"] < 0
    forward_row, reversed_row = actual[:2]
    assert forward_row["score"] > forward_row["base_score"] / 2 > reversed_row["score"]
    class_totals = np.bincount(model.classes, np.exp(model.log_share_in_class))
    assert class_totals[model.classes] == pytest.approx(1)
    piece_ids = np.arange(len(model.classes))
    first_windows, _ = build_windows(
        piece_ids, lengths_to_offsets(np.ones_like(piece_ids)), begin=1, end=2
    )
    class_log_probs = Pass(
        model.weights, model.classes, first_windows
    ).log_probabilities()[:, 0]
    assert np.exp(class_log_probs + model.log_share_in_class).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_training_covers_every_word_of_every_document(spark):
    vocabulary = load_default_vocabulary()
    surfaces = vocabulary.surfaces
    # Each word is one piece and occurs once, so only training on that position updates its embedding.
    ids = [
        i for i, piece in enumerate(surfaces) if re.fullmatch(rb" [a-z]{4,}", piece)
    ][:3000]
    texts = [
        b"".join(surfaces[i] for i in chunk).decode()
        for chunk in np.split(ids, [1, 65, 600])
    ]
    train_df = make_documents_df(spark, list(enumerate(texts)))
    model = fit_attention(
        train_df, count_words(train_df), vocabulary, warm_up_windows=0
    )
    initial_embedding = init_weights(len(surfaces), np.ones(NUM_CLASSES))["embedding"]
    is_updated = (model.weights["embedding"] != initial_embedding).any(axis=1)
    assert is_updated[ids].sum() == 3000
    assert set(np.flatnonzero(is_updated)) == {vocabulary.begin_id, *ids}


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    empty_df = make_documents_df(spark, [])
    counts = count_words(empty_df)
    model = fit_attention(empty_df, counts, load_default_vocabulary())
    assert score_documents(empty_df, counts, model).collect() == []
    row = score_documents(
        make_documents_df(spark, [(1, "two words")]), counts, model
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert -math.inf < row.score < 0
