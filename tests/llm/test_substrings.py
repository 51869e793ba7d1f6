"""Test duplicate passage removal against a brute-force count of every window."""

import random

import pytest

from larder.llm.substrings import remove_duplicate_passages
from tests.llm import plain
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text, results


def overlapping_text_rows(window: int) -> list[tuple]:
    """Build texts from slices of a few passages, so that matches end at every possible offset."""
    rng = random.Random(window)
    passages = [generate_text(rng, 3 * window).split() for _ in range(4)] + [
        ["ho"] * 99,
        ["a", "b"] * 50,
    ]
    texts = []
    for _ in range(60):
        words = []
        for passage in rng.choices(passages, k=3):
            start = rng.randrange(2 * window)
            words += passage[start : start + rng.randint(window - 3, window + 4)]
            words += rng.choices("xy", k=rng.randrange(window))
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    unshared_passage = generate_text(rng, window)
    return list(
        enumerate(
            [
                *texts,
                f"{unshared_passage} once more {unshared_passage}",
                unshared_passage.upper(),
            ]
        )
    )


@pytest.mark.parametrize(("window", "anchor", "crowd"), [(35, 12, 10**6), (9, 3, 5)])
def test_removes_only_words_in_duplicate_windows(spark, window, anchor, crowd):
    rows = overlapping_text_rows(window) + edge_case_rows(100)
    deduplicated_df = remove_duplicate_passages(
        make_documents_df(spark, rows, "N_WORDS"), window, anchor, crowd
    )
    expected = plain.repeated_positions([row[1] for row in rows], window)
    assert sum(map(bool, expected)) > 30
    for row, removed in zip(results(deduplicated_df, rows), expected):
        words = plain.words(row["text"])
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert row["kept_text"] == " ".join(
            w for pos, w in enumerate(words) if pos not in removed
        )
        assert {
            pos for span in row["repeats"] for pos in range(*span.values())
        } == removed
        assert not any(span["stop"] in removed for span in row["repeats"])


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(make_documents_df(spark, [])).collect() == []
