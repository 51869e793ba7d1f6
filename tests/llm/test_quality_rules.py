"""Test quality metrics against reference counts, and thresholds on unlabelled documents."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from larder.llm.quality_rules import (
    binomial_tail,
    apply_quality_rules,
    with_quality_metrics,
)
from tests.llm import plain
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text, results

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABEL_SCHEMA = "doc_id long, quality int"


def test_metrics_match_reference_without_python_udfs(spark, capsys):
    rng = random.Random(0)
    fragments = ["a", "b", "🍫#", "<&>", " ", " ", " ", "\n", "\r\n", " "]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([5, 12, 300]))) for _ in range(200)
    ]
    repeated_span = " ".join(map(str, range(15)))
    boundary_text = (
        f"{repeated_span} {' '.join(map(str, range(20, 50)))} {repeated_span}"
    )
    rows = list(
        enumerate([*texts, "a a a", "a a a a", boundary_text])
    ) + edge_case_rows(1000)
    metrics_df = with_quality_metrics(make_documents_df(spark, rows, "n_words"))
    for row in results(metrics_df, rows):
        expected = n_words, *_, n_repeat_words = plain.quality_metrics(row["text"])
        assert tuple(row[name] for name in METRIC_COLUMNS) == expected
        assert row["base_failed"] == (n_words < 50 or 2 * n_repeat_words > n_words)
    metrics_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_binomial_tail_is_exact(spark):
    cases = [(0, 0), (0, 59), (3, 100), (100, 100), (80, 2000), (130, 2000)]
    df = spark.createDataFrame(cases, "k long, n long")
    p = Fraction(1, 20)
    for k, n, tail in df.select("*", binomial_tail(col("k"), col("n"), 0.05)).collect():
        expected = sum(
            math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)
        )
        assert tail == pytest.approx(float(expected), rel=1e-9)


def test_each_stratum_uses_thresholds_certified_by_its_labels(spark):
    # Synthetic strata. Uppercase indicates low quality in "plain" and "rare" and is normal in "loud".
    # In "mixed" it also appears in 10% of the good texts, above the allowed false rejection rate.
    rng = random.Random(0)
    strata = {
        "plain": [(str.lower, 1, 300), (str.upper, 0, 60)],
        "loud": [(str.upper, 1, 300), (lambda text: text.replace(" ", "## "), 0, 60)],
        "mixed": [(str.lower, 1, 450), (str.upper, 1, 50), (str.upper, 0, 900)],
        "rare": [(str.lower, 1, 20), (str.upper, 0, 20)],
    }
    labelled = [
        (transform(generate_text(rng, 60)), lang, quality)
        for lang, specs in strata.items()
        for transform, quality, count in specs
        for _ in range(count)
    ]
    rows = [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(labelled)]
    labels = [(i, row[2]) for i, row in enumerate(labelled) if i % 10] + [
        (0, None),
        (None, 1),
    ]
    input_df = make_documents_df(spark, rows + edge_case_rows(9000), "kept")
    result_df = apply_quality_rules(
        input_df, spark.createDataFrame(labels * 2, LABEL_SCHEMA)
    )
    actual = results(result_df, rows + edge_case_rows(9000), "doc_id")
    for row, (_, lang, quality) in list(zip(actual, labelled))[::10]:
        assert row["certified"] == (lang != "rare")
        assert row["kept"] == (quality == 1 or lang in ("mixed", "rare"))
    assert actual[300]["failed_rules"] == ["capitals"]
    assert all(row["kept"] != row["base_failed"] for row in actual[len(rows) :])


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_quality_rules(
            make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
        ).collect()
        == []
    )
