"""Test line deduplication and banded edit distance against full-matrix Levenshtein distance."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from larder.llm.edit_distance import within_edit_distance
from larder.llm.lines import deduplicate_lines
from tests.llm import plain
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text, results

LETTERS = "ab é🍫."


def apply_character_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randint(0, 1) :]
    return text


def test_banded_edit_distance_matches_reference(spark):
    rng = random.Random(0)
    originals = [
        "".join(rng.choices(LETTERS, k=rng.choice([0, 1, 3, 8, 90])))
        for _ in range(1200)
    ]
    edited = [apply_character_edits(rng, text, rng.randrange(8)) for text in originals]
    bounds = (0, 1, 2, 5)
    predicates = [
        within_edit_distance(col("one"), col("other"), bound) for bound in bounds
    ]
    pairs_df = spark.createDataFrame(pa.table({"one": originals, "other": edited}))
    for left, right, *actual in pairs_df.select("*", *predicates).collect():
        assert actual == [plain.edit_distance(left, right) <= bound for bound in bounds]


@pytest.mark.parametrize(("max_edits", "slice_lines"), [(2, 2048), (3, 3)])
def test_removes_only_near_duplicates_of_earlier_lines(spark, max_edits, slice_lines):
    rng = random.Random(max_edits)
    lengths = [4, 19, 20, 21, 22, 46, 47, 48, 49, 59, 60, 63, 64, 65, 80]
    originals = [generate_text(rng, 40)[:length] for length in lengths] + [
        "",
        " ",
        "aaaa" * 9,
    ]
    texts = [
        "\n".join(
            apply_character_edits(rng, line, rng.randrange(5))
            for line in rng.choices(originals, k=6)
        )
        for _ in range(45)
    ]
    rows = list(enumerate(texts))
    deduplicated_df = deduplicate_lines(
        make_documents_df(spark, rows[::-1]), max_edits, 20, slice_lines
    )
    expected = plain.without_repeated_lines(texts, max_edits, 20)
    assert expected != plain.without_repeated_lines(texts, max_edits - 1, 20)
    assert [row["kept_text"] for row in results(deduplicated_df, rows)] == expected


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows(0)
    long_line, null_id_text = rows[4][1], rows[7][1]
    rows.append((99, f"x{long_line[1:-1]}\n\nnew\n{null_id_text}\nnew"))
    deduplicated_df = deduplicate_lines(
        make_documents_df(spark, rows, "n_lines", "line")
    )
    *unchanged, last = results(deduplicated_df, rows)
    assert all(
        row["kept_text"] == row["text"] and row["n_removed"] == 0 for row in unchanged
    )
    assert [row["n_lines"] for row in unchanged[:3]] == [0, 1, 2]
    assert (last["n_lines"], last["removed_lines"], last["kept_text"]) == (
        5,
        [0, 3, 4],
        "\nnew",
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).collect() == []
