"""Test language identification on synthetic languages."""

import random

from larder.llm.language import fit_language_model, with_language
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    edge_case_rows,
    generate_text,
    results,
)


def generate_samples(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (i, generate_text(rng, rng.randint(8, 200), lang), lang)
        for i, lang in enumerate(languages)
    ]


def test_identifies_known_languages_and_rejects_unknown(spark):
    # One label covers two scripts, so it needs more than one centroid.
    label_map = {"aa": "aa", "bb": "bc", "cc": "bc"}
    train_rows = [
        (i, text, label_map[lang]) for i, text, lang in generate_samples(0, 400)
    ] + edge_case_rows(1000)
    model = fit_language_model(
        make_documents_df(spark, train_rows), sample_per_language=80
    )
    assert model.languages.count("bc") > 1

    held_out_rows = generate_samples(1, 100)
    unknown_lang_rows = [
        (200, "βγδ εζη θικ λμν ξοπ ρστ υφχ ψωα " * 9),
        (201, "wxq jvy fdx qqj " * 20),
    ]
    rows = (
        held_out_rows
        + unknown_lang_rows
        + [(202, "12 + 3 = 15 🍫")]
        + edge_case_rows(1000)
    )
    actual = results(
        with_language(make_documents_df(spark, rows, "Score"), model), rows
    )
    assert all(0 <= row["score"] <= 1 for row in actual)
    assert all(row["lang_pred"] == label_map[row["lang"]] for row in actual[:100])
    assert not any(row["rejected"] for row in actual[:100])
    assert all(row["rejected"] and row["lang_pred"] != "und" for row in actual[100:102])
    predictions = [(row["lang_pred"], row["score"], row["rejected"]) for row in actual]
    assert predictions[102:106] == [("und", 0, True)] * 4
    assert predictions[107][::2] == ("aa", False)


def test_model_fit_on_empty_corpus_predicts_undetermined(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert with_language(make_documents_df(spark, []), model).collect() == []
    rows = [(1, "some text"), (2, None)]
    actual = results(with_language(make_documents_df(spark, rows), model), rows)
    assert [(row["lang_pred"], row["rejected"]) for row in actual] == [
        ("und", False),
        ("und", True),
    ]
