"""Language identification using a nearest-centroid classifier on TF-IDF vectors.

Each text is represented as a unit vector of hashed n-grams of its lowercased UTF-8 bytes. Spherical
k-means fits several centroids per language to cover multiple scripts or registers. A text is
rejected if it is much farther from its nearest centroid than training texts of the same language
and length. The threshold depends on length because short texts are far from every centroid.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from larder.llm.frames import (
    sample_per_group,
    make_text_udf,
    valid_utf8_text,
    with_struct_fields,
)
from larder.llm.words import chunks, sliding_uints, to_bytes

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
FEATURE_BITS = 14
NUM_FEATURES = 1 << FEATURE_BITS
NUM_LENGTH_BUCKETS = 32
MAX_LANGUAGES = 1000
K_MEANS_ITERATIONS = 8
CHUNK_LIMITS = {"max_bytes": 1 << 17, "max_rows": 32}
# Translation table that maps every non-letter ASCII byte to a space.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


class LanguageModel(NamedTuple):
    """Fitted model with one row per centroid, at most `MAX_LANGUAGES * centroids_per_language`."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    max_distances: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest centroid index, cosine similarity to it and length bucket."""
        cosines = _tfidf_vectors(texts, self.idf) @ self.centroids.T
        lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        max_cosines = cosines.max(axis=1).clip(0, 1).astype(np.float64)
        return (
            cosines.argmax(axis=1),
            max_cosines,
            np.log2(lengths + 1.0).astype(np.int64),
        )


def fit_language_model(
    documents: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    tolerance: float = 0.5,
) -> LanguageModel:
    """Fit a model on the documents with a non-null `lang` and at least one letter in `text`.

    Centroids are fitted on at most `sample_per_language` texts per language. Document frequencies
    and rejection thresholds use all texts. A text is accepted if its cosine similarity is at least
    `tolerance` times the mean for its language and length bucket.
    """
    training_docs = documents.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    training_docs = training_docs.select("doc_id", valid_utf8_text(), "lang")
    language_counts = dict(
        training_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    idf = _compute_idf(training_docs, sum(language_counts.values()))

    def fit_group(group: pa.Table) -> pa.Table:
        texts = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])["text"]
        group_centroids = _fit_centroids(
            texts.combine_chunks(), idf, centroids_per_language
        )
        serialised = [centroid.tobytes() for centroid in group_centroids]
        return pa.table(
            {"lang": [group["lang"][0]] * len(serialised), "centroid": serialised}
        )

    sample = sample_per_group(
        training_docs, "lang", language_counts, sample_per_language
    )
    fitted = sample.groupBy("lang").applyInArrow(
        fit_group, "lang string, centroid binary"
    )
    rows = sorted(fitted.collect())
    centroids = np.array([np.frombuffer(row.centroid, np.float32) for row in rows])
    default_max_distances = np.ones((len(rows), NUM_LENGTH_BUCKETS))
    model = LanguageModel(
        idf, [row.lang for row in rows], centroids, default_max_distances
    )
    return _with_max_distances(model, training_docs, tolerance) if rows else model


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` (cosine similarity) and `rejected`, using only each row's full text.

    Texts that are null or have no letters are labelled `und` with score 0 and rejected. A model
    fitted on no rows also labels all other texts `und`, but does not reject them. Ties are broken
    by language name, in ascending order. Duplicate rows are preserved, and existing columns with
    the output names are overwritten. Empty input produces empty output.
    """

    def predict(texts: pa.Array) -> list:
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        if not model.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), ~has_letter]
        centroid, cosine, length_bucket = model.nearest(texts)
        is_outlier = 1 - cosine > model.max_distances[centroid, length_bucket]
        languages = np.where(
            has_letter, np.array(model.languages)[centroid], UNDETERMINED
        )
        return [languages.tolist(), cosine * has_letter, is_outlier | ~has_letter]

    predict_udf = make_text_udf(
        predict, "lang_pred string, score double, rejected boolean", **CHUNK_LIMITS
    )
    return with_struct_fields(documents, predict_udf(valid_utf8_text()))


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Return a matrix of hashed n-gram counts with one row per text."""
    data, offsets = to_bytes(
        pc.utf8_lower(texts), before=b" ", after=b" " * max(NGRAM_SIZES)
    )
    data = np.frombuffer(data.tobytes().translate(LETTERS_ONLY), np.uint8)
    # Map spaces to zero so that n-grams with no letters hash to feature 0, which is dropped below.
    ngrams = sliding_uints(data ^ 32, 4).copy()
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) * NUM_FEATURES, np.diff(offsets)
    )
    flat_indices = [
        row_offsets
        + (
            (ngrams & (256**size - 1)) * (0x9E3779B1 + 0x1234568 * size)
            >> (32 - FEATURE_BITS)
        )
        for size in NGRAM_SIZES
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * NUM_FEATURES
    )
    counts[::NUM_FEATURES] = 0
    return counts.reshape(-1, NUM_FEATURES)


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Return unit TF-IDF vectors, using square-root counts so repeated words do not dominate."""
    vectors = np.sqrt(_count_ngrams(texts).astype(np.float32))
    vectors *= idf
    return _l2_normalise(vectors)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors *= 1 / np.sqrt(np.vecdot(vectors, vectors)).clip(min=1e-12)[:, None]
    return vectors


def _compute_idf(documents: DataFrame, num_documents: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"], **CHUNK_LIMITS):
                counts += (_count_ngrams(batch["text"][chunk]) > 0).sum(
                    axis=0, dtype=np.uint8
                )
        features = np.flatnonzero(counts)
        yield pa.record_batch({"feature": features, "texts": counts[features]})

    partial_counts = documents.select("text").mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_frequencies = np.zeros(NUM_FEATURES)
    doc_frequencies[total_counts["feature"].to_numpy()] = total_counts[
        "texts"
    ].to_numpy()
    return (np.log((1 + num_documents) / (1 + doc_frequencies)) + 1).astype(np.float32)


def _fit_centroids(texts: pa.Array, idf: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run spherical k-means, dropping very small clusters so that noise gets no centroid."""
    vectors = np.empty((len(texts), NUM_FEATURES), np.float32)
    for chunk in chunks(texts, **CHUNK_LIMITS):
        vectors[chunk] = _tfidf_vectors(texts[chunk], idf)
    centroids = vectors[
        np.random.default_rng(0).permutation(len(vectors))[:num_clusters]
    ]
    for _ in range(K_MEANS_ITERATIONS):
        membership = np.arange(len(centroids))[:, None] == (
            vectors @ centroids.T
        ).argmax(axis=1)
        membership = membership[
            membership.sum(axis=1) >= len(vectors) / (8 * num_clusters)
        ]
        centroids = _l2_normalise(membership.astype(np.float32) @ vectors)
    return centroids


def _with_max_distances(
    model: LanguageModel, training_docs: DataFrame, tolerance: float
) -> LanguageModel:
    """Calibrate the rejection thresholds on the training texts the model classifies correctly."""
    nearest_udf = make_text_udf(
        model.nearest, "centroid long, cosine double, length long", **CHUNK_LIMITS
    )
    predictions = with_struct_fields(training_docs, nearest_udf("text"))
    predictions = predictions.filter(
        lit(model.languages)[col("centroid")] == col("lang")
    )
    mean_cosines = predictions.groupBy("lang", "length").agg(
        F.round(avg("cosine"), 6).alias("cosine")
    )
    curves = mean_cosines.groupBy("lang").agg(
        sort_array(collect_list(struct("length", "cosine")))
    )
    max_distances = model.max_distances.copy()
    for language, curve in curves.collect():
        expected_cosines = np.interp(
            np.arange(NUM_LENGTH_BUCKETS), *zip((0, 0.0), *curve)
        )
        max_distances[np.array(model.languages) == language] = (
            1 - tolerance * expected_cosines
        )
    return model._replace(max_distances=max_distances)
