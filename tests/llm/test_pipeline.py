"""Test the pipeline stages in sequence, each on the output of the previous stage."""

import random

from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES, run
from larder.session import materialize
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text


def test_each_stage_takes_effect(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, 200) for _ in range(30)]
    dirty_texts = {
        30: "βγδ εζη θικ λμν ξοπ ρστ " * 30,
        31: texts[0],
        32: f"{texts[1]}!\n{generate_text(rng, 100)}",
        33: f"some more words {texts[2]}",
    }
    rows = [(doc_id, text, "aa", "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)]
    rows += [(doc_id, text, None, "a") for doc_id, text in dirty_texts.items()]
    docs_df = make_documents_df(spark, rows, "kept", "rejected", "kept_text", "copies")
    input_df = docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    outputs = []
    for _, stage in STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        outputs.append(docs_df.collect())

    ids = [sorted(row.doc_id for row in output) for output in outputs]
    assert ids[:3] == [[*range(30), 31, 32, 33], [*range(30), 32, 33], [*range(30), 32]]
    assert all(
        row.n_chars == len(row.text) and "\n" not in row.text for row in outputs[1]
    )
    assert {
        row.kept + row.rejected + row.kept_text + row.copies for row in outputs[3]
    } == {"mine" * 4}
    source_a_word_count = sum(
        len(row.text.split()) for row in outputs[3] if row.source == "a"
    )
    assert abs(source_a_word_count - 6100 * 5 / 7) <= 100
    assert ids[4] == ids[3]
    assert all(row.lossless and row.n_tokens == len(row.ids) > 0 for row in outputs[4])


def test_each_stage_handles_edge_case_rows(spark):
    rows = edge_case_rows(0)
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", lit(None).cast("long")
    )
    counts = [len(stage(spark, docs_df, "").collect()) for _, stage in STAGES]
    n_language_rejects, n_duplicates = 5, 1
    assert counts[:3] == [
        len(rows) - n_language_rejects,
        len(rows),
        len(rows) - n_duplicates,
    ]
    assert counts[3] > 0
    assert counts[4] == len(rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
