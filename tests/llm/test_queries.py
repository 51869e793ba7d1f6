"""Test the built-in queries on the sample corpus, against reference SQL or by held-out accuracy."""

import hashlib
import os

import duckdb
import pandas as pd
import pytest
import sentencepiece

from larder.definitions import get_sql_definition
from larder.llm import queries
from tests.llm import plain
from tests.support.compare import assert_same_rows


@pytest.fixture
def beside_truth(spark, sample_dir):
    """Return a function that runs a query and joins in the documents and ground-truth labels."""

    def run_query(query) -> pd.DataFrame:
        documents_df = pd.read_parquet(f"{sample_dir}/documents.parquet")
        labels_df = pd.read_parquet(f"{sample_dir}/labels.parquet")
        result_df = query(spark, sample_dir).toArrow().to_pandas()
        assert sorted(result_df.doc_id) == sorted(documents_df.doc_id)
        return result_df.merge(documents_df).merge(labels_df, how="left")

    return run_query


@pytest.mark.parametrize(
    "query",
    [queries.substring_dedup, queries.minhash_near_dedup, queries.embedding_near_dedup],
)
def test_query_matches_sql_definition(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(get_sql_definition(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, sample_dir), expected)


def test_held_out_low_quality_text_scores_below_high_quality_text(beside_truth):
    df = beside_truth(queries.lm_scores)
    expected = plain.unigram_scores(list(df.text[~df.held_out]), list(df.text))
    assert list(df.base_score) == pytest.approx([score for _, _, score in expected])
    assert set(df.train_tokens) == {df.n_tokens[~df.held_out].sum()}
    score_per_token = (df.score / df.n_tokens)[df.held_out].groupby(df.quality).median()
    assert score_per_token[0] < score_per_token[1]


def test_attention_outperforms_unigram_on_held_out_text(spark, large_sample_dir):
    held_out_df = (
        queries.lm_scores(spark, large_sample_dir)
        .where("held_out")
        .toArrow()
        .to_pandas()
    )
    assert (held_out_df.score > held_out_df.base_score).mean() > 0.5


def test_each_source_is_within_half_a_document_of_target(beside_truth):
    df = beside_truth(queries.source_mix)
    source_stats = df.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(df["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_certified_rules_keep_high_quality_and_drop_low_quality_documents(beside_truth):
    df = beside_truth(queries.quality_filter)
    pass_rate = df[df.certified & ~df.base_failed].groupby("quality").kept.mean()
    assert pass_rate[0] <= 0.1
    assert pass_rate[1] >= 0.95


def test_predicts_held_out_toxicity(beside_truth):
    df = beside_truth(queries.toxicity_scores)
    positive_rate = df[df.held_out].groupby("toxic").predicted.mean()
    assert positive_rate[0] <= 0.02
    assert positive_rate[1] >= 0.7


def test_predicts_held_out_languages(beside_truth):
    df = beside_truth(queries.language_id)
    assert (df.lang == df.lang_pred)[df.held_out].mean() >= 0.97
    assert df.rejected[df.quality == 1].mean() <= 0.01


def test_line_dedup_leaves_no_duplicate_lines(beside_truth):
    df = beside_truth(queries.line_dedup)
    lines = [
        line for text in df.kept_text for line in text.split("\n") if plain.words(line)
    ]
    assert len(lines) == len(set(lines)) > df.n_lines.sum() / 2


def test_round_trip_digests_match_sentencepiece(beside_truth):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in beside_truth(queries.piece_round_trip).itertuples():
        ids = tokenizer.encode(row.text)
        texts = ",".join(map(str, ids)), tokenizer.decode(ids)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]
