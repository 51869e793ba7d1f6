"""Pipeline that turns raw documents into the token ids of a training data mix.

Each stage consumes the previous stage's output. Results are checkpointed to the cluster's shared
storage and read back, so losing an executor recomputes at most part of one stage. Every stage
except the last preserves its input columns, whatever their names, and maps empty input to empty
output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from larder.llm.frames import pack_passthrough_columns, unpack_passthrough_columns
from larder.llm.language import fit_language_model, with_language
from larder.llm.lines import deduplicate_lines
from larder.llm.minhash import drop_near_duplicates
from larder.llm.mixing import mixed
from larder.llm.pieces import with_piece_ids
from larder.llm.queries import SOURCE_WEIGHTS, load_default_vocabulary, read_table
from larder.llm.words import WORD_PATTERN
from larder.session import scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in the corpus.

    The model is trained on the documents' own `lang` column, which is nullable and left unchanged.
    """
    identified_df = with_language(
        pack_passthrough_columns(docs), fit_language_model(docs)
    )
    return unpack_passthrough_columns(identified_df.filter("NOT rejected"), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result.

    `n_chars` is recomputed from the new text. Documents with null or empty text are retained.
    """
    deduped_df = deduplicate_lines(pack_passthrough_columns(docs)).withColumn(
        "text", col("kept_text")
    )
    filtered_df = unpack_passthrough_columns(
        deduped_df.filter((col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)),
        docs,
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and deduplicate repeated rows."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight."""
    return mixed(docs, SOURCE_WEIGHTS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (no tokens for null text) and whether they decode losslessly."""
    encoded_df = with_piece_ids(docs, load_default_vocabulary(), decode=True)
    is_lossless = (col("decoded") == coalesce("text", lit(""))).alias("lossless")
    return encoded_df.select("doc_id", "lang", "source", "n_tokens", "ids", is_lossless)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the `sf_dir` directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
