"""Test that training and scoring optimizations reduce work without changing results."""

import copy
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import scoring
from larder.llm.attention import (
    BATCH_WINDOWS,
    NUM_CLASSES,
    LEARNING_RATE,
    STRIDE,
    WINDOW,
    Pass,
    Trainer,
    iter_batches,
    init_weights,
    build_windows,
)
from larder.llm.last_pieces import ID_BITS, memoised
from larder.llm.pieces import Vocabulary
from larder.llm.queries import load_default_vocabulary
from larder.llm.scoring import (
    AttentionModel,
    count_words,
    fit_attention,
    score_documents,
)
from larder.llm.words import lengths_to_offsets
from tests.llm import plain
from tests.llm.corpus import make_documents_df, generate_text

IDENTITY_CLASS_MAP = np.arange(NUM_CLASSES)


def test_training_step_peak_memory_is_close_to_inference():
    trainer = Trainer(
        init_weights(NUM_CLASSES, np.ones(NUM_CLASSES)), IDENTITY_CLASS_MAP
    )
    windows = np.random.default_rng(0).integers(
        0, NUM_CLASSES, (BATCH_WINDOWS, WINDOW + 1)
    )

    def measure_peak_bytes(func) -> int:
        func()
        tracemalloc.start()
        try:
            func()
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    inference_bytes = measure_peak_bytes(
        lambda: Pass(trainer.weights, IDENTITY_CLASS_MAP, windows)
    )
    assert measure_peak_bytes(lambda: trainer.learn(windows)) < 1.5 * inference_bytes


def test_trainer_matches_reference_adagrad():
    lengths = [0, 1500, 3, 900]
    ids = np.random.default_rng(1).zipf(1.3, sum(lengths)) % NUM_CLASSES
    windows, _ = build_windows(ids, lengths_to_offsets(lengths), begin=1, end=2)
    initial_weights = init_weights(NUM_CLASSES, np.ones(NUM_CLASSES))
    trainer = Trainer(initial_weights, IDENTITY_CLASS_MAP)
    trainer.learn(windows)

    weights = {name: values.astype(float) for name, values in initial_weights.items()}
    squared_grad_sums = {
        name: np.ones(values.shape) for name, values in initial_weights.items()
    }
    for batch in iter_batches(np.random.default_rng(0).permutation(windows)):
        for name, rows, grad in list(
            Pass(weights, IDENTITY_CLASS_MAP, batch).gradients()
        ):
            squared_grad_sums[name][rows] += grad**2
            weights[name][rows] += (
                LEARNING_RATE * grad / squared_grad_sums[name][rows] ** 0.5
            )
    for name, values in weights.items():
        assert trainer.weights[name] == pytest.approx(values, abs=1e-5), name


def test_encodes_each_distinct_word_once_across_documents(spark):
    encoded_count = spark.sparkContext.accumulator(0)

    class CountingVocabulary(Vocabulary):
        def encode_words(self, words, indices):
            encoded_count.add(len(words))
            return super().encode_words(words, indices)

    vocabulary = copy.copy(load_default_vocabulary())
    vocabulary.__class__ = CountingVocabulary
    input_df = spark.range(0, 9000, 1, 1).selectExpr(
        "id AS doc_id", "concat('w', id % 50) AS text"
    )
    counts = count_words(input_df)
    model = fit_attention(input_df, counts, vocabulary, warm_up_windows=0)
    # Each word is encoded once to count piece frequencies and once for training.
    assert encoded_count.value == 2 * 50
    assert len(score_documents(input_df, counts, model).collect()) == 9000
    assert encoded_count.value == 3 * 50


def test_memoised_computes_uncached_pairs_once_without_sorting():
    computed_pairs = []

    def sum_pairs(keys: np.ndarray) -> np.ndarray:
        first, second = np.divmod(keys, 1 << ID_BITS)
        computed_pairs.extend(zip(first.tolist(), second.tolist()))
        return first + second

    lookup = memoised(sum_pairs)
    assert lookup(np.array([9, 2, 9, 0]), np.array([1, 5, 1, 0])).tolist() == [
        10,
        7,
        10,
        0,
    ]
    assert lookup(2, np.array([5, 8, 3, 8])).tolist() == [7, 10, 5, 10]
    assert computed_pairs == [(9, 1), (2, 5), (0, 0), (2, 8), (2, 3)]


def test_batching_shares_forward_passes_without_changing_scores(monkeypatch):
    rng, batch_sizes = np.random.default_rng(2), []
    initial_weights = init_weights(NUM_CLASSES, np.ones(NUM_CLASSES))
    weights = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in initial_weights.items()
    }
    model = AttentionModel(
        load_default_vocabulary(), IDENTITY_CLASS_MAP, -rng.random(NUM_CLASSES), weights
    )
    sequences = rng.integers(3, NUM_CLASSES, (80, 2 * STRIDE + 5))
    unbatched_scores = [
        model.log10_probabilities(ids, lengths_to_offsets([len(ids)])).item()
        for ids in sequences
    ]

    def record_pass(weights: dict, classes: np.ndarray, windows: np.ndarray) -> Pass:
        batch_sizes.append(len(windows))
        return Pass(weights, classes, windows)

    monkeypatch.setattr(scoring, "Pass", record_pass)
    batched_scores = model.log10_probabilities(
        sequences.ravel(), lengths_to_offsets(list(map(len, sequences)))
    )
    assert batched_scores == pytest.approx(unbatched_scores, rel=1e-12)
    assert (len(batch_sizes), sum(batch_sizes)) == (2, 3 * len(sequences))


def test_scores_are_consistent_across_chunks_and_blocks(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50_000)
    rng = random.Random(0)
    text_pool = [generate_text(rng, rng.randrange(1, 12)) for _ in range(200)]
    # New words keep appearing, and one chunk has no words at all.
    texts = [text_pool[rng.randrange(1 + i // 170)] for i in range(34_000)]
    texts[3000:3000] = [""] * 9000
    input_df = (
        make_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", "text")
        .coalesce(1)
    )
    counts = count_words(input_df, max_common_words=100)
    model = fit_attention(
        input_df, counts, load_default_vocabulary(), warm_up_windows=0
    )
    scores_df = (
        score_documents(input_df, counts, model).toArrow().sort_by("doc_id").to_pandas()
    )

    expected = np.array(plain.unigram_scores(texts, texts))
    assert np.allclose(
        scores_df[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-9
    )
    ids, offsets = model.vocabulary.encode(pa.array(texts))
    assert list(scores_df.n_pieces) == list(np.diff(offsets))
    assert np.allclose(
        scores_df.score, model.log10_probabilities(ids, offsets), rtol=1e-5
    )
