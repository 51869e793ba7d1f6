"""Test MinHash near-duplicate clusters against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest

from larder.llm.graph import connected_components
from larder.llm.minhash import (
    compute_signatures,
    with_near_duplicate_clusters,
    drop_near_duplicates,
)
from larder.llm.words import lengths_to_offsets
from tests.llm import plain
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text, results


def apply_word_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_match_pairwise_comparison(spark):
    rng = random.Random(0)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 100)
    revisions = [generate_text(rng, 150)]
    for _ in range(25):
        revisions.append(apply_word_edits(rng, revisions[-1], rng.choice([3, 4, 4, 5])))
    texts = [
        *revisions,
        *[apply_word_edits(rng, original, rng.randint(1, 5)) for _ in range(60)],
        *[f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(40)],
        *["Same Words here", "same\nwords  HERE", "same words", "É", "é"] * 8,
        *["a b c d e f g h", "a b c d e f g", "k l m n o p q", "k l m n o p"],
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + edge_case_rows(1000)
    clustered_df = with_near_duplicate_clusters(
        make_documents_df(spark, rows, "kept"), shingle_words=4
    )
    expected = plain.classes(
        range(len(texts)), plain.similar_texts(dict(enumerate(texts)), 4)
    )
    assert (
        expected[texts.index("a b c d e f g h")]
        == expected[texts.index("a b c d e f g")]
    )
    for row in results(clustered_df, rows):
        assert row["n_shingles"] == len(plain.shingles(row["text"], 4))
        assert row["component_id"] == expected.get(row["doc_id"], row["doc_id"])
        assert row["kept"] == (row["component_id"] == row["doc_id"])


def test_links_similar_members_that_do_not_match_bucket_centre(spark):
    rng = random.Random(1)
    prefix = generate_text(rng, 400)
    suffixes = [generate_text(rng, 120) for _ in range(8)]
    rows = list(
        enumerate(
            f"{prefix} {suffix} {last}" for suffix in suffixes for last in ("yes", "no")
        )
    )
    single_bucket_df = with_near_duplicate_clusters(
        make_documents_df(spark, rows), bands=1, band_bins=1
    )
    component_ids = [row["component_id"] for row in results(single_bucket_df, rows)]
    assert component_ids == [doc_id // 2 * 2 for doc_id in range(16)]


def test_keeps_one_row_per_cluster_with_single_payload_shuffle(spark, capsys):
    text = generate_text(random.Random(2), 200)
    expected = [
        (1, text, "a"),
        (None, text, "a"),
        (4, None, "a"),
        (4, "", "a"),
        (5, "", None),
    ]
    duplicates = [
        (1, text, "b"),
        (2, text, "a"),
        (3, f"{text} more", "a"),
        (4, None, "a"),
    ]
    input_df = spark.createDataFrame(
        duplicates + expected, "doc_id int, text string, key string"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    deduplicated_df.explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    shuffle_cols = [set(re.findall(r"(\w+)#", shuffle)) for shuffle in shuffles]
    assert (
        sum(
            not cols <= {"key", "size", "vertex", "component_id"}
            for cols in shuffle_cols
        )
        == 1
    )
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert with_near_duplicate_clusters(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signatures_estimate_jaccard_similarity_despite_empty_bins(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(200, size * 4 // 3), dtype=np.uint64
    )
    offsets = lengths_to_offsets([size] * len(hashes))
    left, right = (
        compute_signatures(x.ravel(), offsets, 128)
        for x in (hashes[:, :size], hashes[:, -size:])
    )
    assert all(
        np.isin(signature, row_hashes).all()
        for signature, row_hashes in zip(left, hashes)
    )
    assert (left == right).mean() == pytest.approx(0.5, abs=0.02)


def test_connected_components_of_chain_and_star_exceeding_block_size(spark):
    edges = (
        [(n + 1, n) for n in range(40)]
        + [(500, n) for n in range(-30, -1)]
        + [(77, 77)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), block_edges=30
    )
    expected = dict.fromkeys(range(41), 0) | dict.fromkeys([500, *range(-30, -1)], -30)
    assert dict(components_df.collect()) == expected
