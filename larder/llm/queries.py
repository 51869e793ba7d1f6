"""Queries that run each corpus operator with production settings on the tables in a directory.

Large outputs are reported as SHA-256 digests, which is enough to compare two runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, btrim, col, crc32, lit, sha2, to_json

from larder.llm.embeddings import with_embedding_clusters
from larder.llm.language import fit_language_model, with_language
from larder.llm.lines import deduplicate_lines
from larder.llm.minhash import with_near_duplicate_clusters
from larder.llm.mixing import with_copy_counts
from larder.llm.pieces import Vocabulary, read_vocabulary, with_piece_ids
from larder.llm.quality_rules import apply_quality_rules
from larder.llm.scoring import count_words, fit_attention, score_documents
from larder.llm.substrings import remove_duplicate_passages
from larder.llm.toxicity import fit_toxicity, with_toxicity

PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`, selecting `columns` (all by default)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(
        *columns or ["*"]
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 32k SentencePiece model from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return read_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 35 words that occur more than once in the corpus."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    return remove_duplicate_passages(documents, min_words=35).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under models trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    documents = documents.withColumn("held_out", _in_fold(2, of=7))
    training = documents.filter("NOT held_out")
    counts = count_words(training)
    scores = score_documents(
        documents, counts, fit_attention(training, counts, load_default_vocabulary())
    )
    train_tokens = lit(counts.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_pieces",
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate embeddings at a cosine similarity threshold of 0.9."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return with_embedding_clusters(vectors, threshold=0.9).drop("embedding")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2, 1."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    return with_copy_counts(
        documents, SOURCE_WEIGHTS, budget=1.0, max_copies=3
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flags, with cutoffs certified per language."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    flagged = apply_quality_rules(documents, read_table(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    reasons = array_join("failed_rules", ",").alias("failed_rules")
    return flagged.select(
        "doc_id", *count_cols, "base_failed", "kept", "certified", reasons
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using MinHash over four-word shingles."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    return with_near_duplicate_clusters(documents, shingle_words=4, threshold=0.8).drop(
        "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 2/3 of the labels."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = with_toxicity(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    cleaned = deduplicate_lines(documents, max_edits=2)
    return cleaned.select("doc_id", "n_lines", "n_removed", "kept_text")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 4/5 of the corpus."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    documents = documents.withColumn("held_out", _in_fold(0, of=5))
    predictions = with_language(
        documents, fit_language_model(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids and decode them back to text."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    return with_piece_ids(documents, load_default_vocabulary(), decode=True).select(
        "doc_id",
        "n_tokens",
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC32 modulo `of` equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
