"""Toxicity scoring with gradient-boosted trees over a few dense, document-level features.

The features are the densities of lexicon words and stems, their proximity to second-person
pronouns, and the rates of capitals, punctuation and leetspeak. The lexicon is learned from the
labels, so no per-language word list is needed. Training features use out-of-fold lexicons to
prevent target leakage; otherwise the trees would rely on terms that a text itself contributed to
the lexicon.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod

from larder.llm.boosting import CalibratedClassifier, fit_classifier
from larder.llm.frames import (
    deterministic_uniform,
    flat_map_texts,
    checkpoint_and_cleanup,
    make_text_udf,
    valid_utf8_text,
    with_struct_fields,
)
from larder.llm.words import Words, to_list_array, to_bytes

NUM_FOLDS = 4
# Maximum byte length of each term type: whole words (None) and prefix stems.
TERM_BYTES = (None, 7, 5)
# Minimum log-likelihood ratios for a term to enter the wide and the narrow lexicon.
WIDE_EVIDENCE, NARROW_EVIDENCE = 5.0, 12.0
NEARBY_WORDS = 5
NUM_FEATURES = 5 * len(TERM_BYTES) + 8
# Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine euch euer tu toi ton ta tes vous votre vos"
    " tú te ti tus usted ustedes vosotros"
)
# Leetspeak characters used inside a word, and the letters they map to.
LEETSPEAK_SUBSTITUTIONS = b"013457@$!*", b"oieastasiu"

LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(*LEETSPEAK_SUBSTITUTIONS), np.uint8)
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


class Lexicon(NamedTuple):
    """Hashes of toxic terms and their log-likelihood ratios (`evidence`)."""

    terms: np.ndarray
    evidence: np.ndarray

    def hits(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `terms` that match the lexicon, and their evidence."""
        indices = (
            pc.index_in(terms, value_set=pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        matches = np.flatnonzero(indices >= 0)
        return matches, self.evidence[indices[matches]]


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    classifier: CalibratedClassifier


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 40_000,
    max_terms: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit the model on at most `max_training_rows` documents with a `toxic` label in `labels`.

    Null labels and ids are ignored, and an id with conflicting labels counts as toxic. Duplicate
    ids use the lexicographically smallest text. With no labels, the model scores every text 0.
    """
    sample = checkpoint_and_cleanup(
        _sample_labelled_texts(documents, labels, max_training_rows)
    )
    class_counts = np.zeros((NUM_FOLDS, 2))
    for fold, toxic, count in sample.groupBy("fold", "toxic").count().collect():
        class_counts[fold, toxic] = count
    terms, doc_freqs = _select_candidate_terms(
        sample, class_counts.sum(axis=0), max_terms
    )
    out_of_fold_lexicons = [
        _build_lexicon(
            terms,
            doc_freqs.sum(axis=1) - doc_freqs[:, fold],
            class_counts.sum(axis=0) - class_counts[fold],
        )
        for fold in range(NUM_FOLDS)
    ]

    def extract_features(batch: pa.RecordBatch) -> list:
        folds = batch["fold"].to_numpy()
        matrix = np.zeros((len(batch), NUM_FEATURES), np.float32)
        for fold in np.unique(folds):
            matrix[folds == fold] = features(
                batch["text"].filter(folds == fold), out_of_fold_lexicons[fold]
            )
        feature_lists = to_list_array(
            np.arange(len(batch) + 1) * NUM_FEATURES, matrix.ravel()
        )
        return [batch["doc_id"], folds, batch["toxic"], feature_lists]

    schema = "doc_id long, fold int, toxic int, features array<float>"
    table = flat_map_texts(sample, extract_features, schema).toArrow().sort_by("doc_id")
    matrix = pc.list_flatten(table["features"]).to_numpy().reshape(-1, NUM_FEATURES)
    targets = table["toxic"].to_numpy()
    folds = table["fold"].to_numpy()
    lexicon = _build_lexicon(terms, doc_freqs.sum(axis=1), class_counts.sum(axis=0))
    return ToxicityModel(
        lexicon, fit_classifier(matrix, targets, folds, num_trees, max_depth)
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, the calibrated probability that the whole text is toxic.

    The score depends only on the text, so identical texts tie. Duplicate rows are preserved. Null
    text is scored as an empty string, and empty input produces empty output.
    """

    def score_texts(texts: pa.Array) -> list:
        return [model.classifier.probabilities(features(texts, model.lexicon))]

    return with_struct_fields(
        documents, make_text_udf(score_texts, "score double")(valid_utf8_text())
    )


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a row per text: five lexicon features per term type, then pronoun and style ones."""
    words, leetspeak_counts = _normalise_words(texts)
    text_indices = words.owners()
    word_counts = np.maximum(words.counts, 1)
    columns, toxic_positions = [], []
    for terms in _hash_terms(words):
        hits, evidence = lexicon.hits(terms)
        narrow_hits = hits[evidence >= NARROW_EVIDENCE]
        for positions in (narrow_hits, hits):
            hit_counts = np.bincount(text_indices[positions], minlength=len(texts))
            columns += [hit_counts, hit_counts / word_counts]
        columns.append(_max_per_text(evidence, text_indices[hits], len(texts)))
        toxic_positions.append(narrow_hits)

    pronouns = Words.of(pa.array([SECOND_PERSON])).hashes()
    pronoun_positions, _ = Lexicon(pronouns, np.ones(len(pronouns))).hits(
        words.hashes()
    )
    toxic_positions = np.unique(np.concatenate(toxic_positions))
    proximity = _inverse_nearest_distance(
        toxic_positions, pronoun_positions, text_indices
    )
    targeted_counts = np.bincount(
        text_indices[toxic_positions], proximity >= 1 / NEARBY_WORDS, len(texts)
    )
    columns += [
        _max_per_text(proximity, text_indices[toxic_positions], len(texts)),
        targeted_counts / word_counts,
    ]
    columns.append(
        np.bincount(text_indices[pronoun_positions], minlength=len(texts)) / word_counts
    )

    data, offsets = to_bytes(texts, after=b" ")
    is_punctuation = (data - 33 < 94) & (data - 48 > 9) & ((data | 32) - 97 > 25)
    for mask in (data - 65 < 26, is_punctuation, data == ord("!")):
        columns.append(
            np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.diff(offsets)
        )
    return np.column_stack(
        [*columns, leetspeak_counts / word_counts, words.counts]
    ).astype(np.float32)


def _normalise_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return lower-case alphabetic tokens with leetspeak decoded, and substitutions per text."""
    data, offsets = to_bytes(pc.utf8_lower(texts), after=b" ")
    normalised = np.frombuffer(bytearray(data).translate(LETTERS_ONLY), np.uint8)
    candidates = np.flatnonzero(normalised != data)
    candidates = candidates[LEETSPEAK_TABLE[data[candidates]] != data[candidates]]
    leetspeak_positions = candidates[
        (normalised[candidates - 1] != 32) & (normalised[candidates + 1] != 32)
    ]
    normalised[leetspeak_positions] = LEETSPEAK_TABLE[data[leetspeak_positions]]
    return Words(normalised, offsets), np.diff(
        np.searchsorted(leetspeak_positions, offsets)
    )


def _hash_terms(words: Words) -> list[np.ndarray]:
    return [
        words.hashes(max_bytes) + term_type
        for term_type, max_bytes in enumerate(TERM_BYTES)
    ]


def _max_per_text(
    values: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    maxima = np.zeros(num_texts)
    np.maximum.at(maxima, text_indices, values)
    return maxima


def _inverse_nearest_distance(
    positions: np.ndarray, targets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each position's inverse distance to the nearest target in its text, or 0 if none."""
    if not len(targets):
        return np.zeros(len(positions))
    neighbours = targets.take(
        np.searchsorted(targets, positions) - [[1], [0]], mode="clip"
    )
    same_text = text_indices[neighbours] == text_indices[positions]
    return (same_text / np.abs(neighbours - positions).clip(min=1)).max(axis=0)


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Sample labelled texts and assign folds by text hash, so duplicates share a fold."""
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).cast("int").alias("toxic")
    )
    doc_labels = checkpoint_and_cleanup(doc_labels.dropna())
    candidates = doc_labels.filter(
        deterministic_uniform("doc_id") * doc_labels.count() < 1.25 * size
    )
    sampled_labels = broadcast(
        candidates.orderBy(deterministic_uniform("doc_id")).limit(size)
    )
    texts = documents.select(col("doc_id").cast("long"), valid_utf8_text()).join(
        sampled_labels, "doc_id"
    )
    sample = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return sample.withColumn("fold", pmod(F.hash("text"), lit(NUM_FOLDS)))


def _select_candidate_terms(
    sample: DataFrame, class_counts: np.ndarray, max_terms: int
) -> tuple[np.ndarray, ...]:
    """Return the terms most linked to toxicity and their document frequencies by fold and label."""
    count_cols = [f"texts_{bucket}" for bucket in range(2 * NUM_FOLDS)]

    def count_doc_freqs(batch: pa.RecordBatch) -> list:
        words, _ = _normalise_words(batch["text"])
        terms = pa.array(
            np.concatenate(_hash_terms(words)).view(np.int64)
        ).dictionary_encode()
        text_indices = np.tile(words.owners(), len(TERM_BYTES))
        postings = np.sort(
            terms.indices.to_numpy().astype(np.int64) << 32 | text_indices
        )
        postings = postings[np.diff(postings, prepend=-1) > 0]
        buckets = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy())[
            postings & 0xFFFFFFFF
        ]
        num_terms = len(terms.dictionary)
        doc_freqs = np.bincount(
            buckets * num_terms + (postings >> 32),
            minlength=len(count_cols) * num_terms,
        )
        return [terms.dictionary, *doc_freqs.reshape(len(count_cols), num_terms)]

    schema = ", ".join(f"{name} long" for name in ["term", *count_cols])
    partial_counts = flat_map_texts(sample, count_doc_freqs, schema, max_bytes=2 << 20)
    totals = partial_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    non_toxic_count, toxic_count = (
        expr("+".join(count_cols[label::2])) for label in (0, 1)
    )
    excess = toxic_count - 4 * non_toxic_count * (class_counts[1] + 1) / (
        class_counts[0] + 1
    )
    table = (
        totals.filter(excess >= 2).orderBy(-excess, "term").limit(max_terms).toArrow()
    )
    doc_freqs = np.column_stack([table[name].to_numpy() for name in count_cols])
    return table["term"].to_numpy().view(np.uint64), doc_freqs.reshape(-1, NUM_FOLDS, 2)


def _build_lexicon(
    terms: np.ndarray, doc_freqs: np.ndarray, class_counts: np.ndarray
) -> Lexicon:
    """Build a lexicon of the terms that are strongly over-represented in toxic texts."""
    priors = (class_counts + 1) / (class_counts + 1).sum()
    class_rates = doc_freqs / doc_freqs.sum(axis=1, keepdims=True).clip(min=1)
    evidence = (doc_freqs * np.log(class_rates.clip(min=1e-12) / priors)).sum(axis=1)
    is_toxic_term = (evidence >= WIDE_EVIDENCE) & (
        class_rates[:, 1] >= (1 + priors[1]) / 2
    )
    return Lexicon(terms[is_toxic_term], evidence[is_toxic_term])
