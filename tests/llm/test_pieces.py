"""Test encoding and decoding against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece

from larder.llm.pieces import with_decoded_text, with_piece_ids
from larder.llm.queries import PIECE_MODEL, load_default_vocabulary
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text, results


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_ids_and_decoded_text_match_sentencepiece(spark, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(len(library))
    ]
    edge_cases = [
        " ",
        "  ",
        "▁",
        "\n",
        "\t",
        "a",
        "-",
        "=",
        ".",
        "🫖",
        "\x00",
        "Á",
        "�",
        "<s>",
    ]
    pools = [pieces, pieces[259:1000], edge_cases]

    def sample_fragment() -> str:
        return rng.choice(rng.choice(pools)) * rng.choice([1, 1, 1, 2, 19])

    texts = [
        "".join(sample_fragment() for _ in range(size))
        for size in rng.choices(range(14), k=4000)
    ]
    long_runs = ["a" * 200_001, " " * 1001, generate_text(rng, 3000).replace(" ", "")]
    rows = list(enumerate([*texts, "".join(pieces), *long_runs])) + edge_case_rows(9000)
    encoded_df = with_piece_ids(
        make_documents_df(spark, rows, "ids"), load_default_vocabulary(), decode=True
    )
    for row in results(encoded_df, rows):
        ids = library.encode(row["text"] or "")
        assert (row["ids"], row["n_tokens"], row["decoded"]) == (
            ids,
            len(ids),
            library.decode(ids),
        )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(1)
    pools = [[0, 1, 2, library.piece_to_id("▁")], range(259), range(len(library))]
    id_sequences = [
        [rng.choice(rng.choice(pools)) for _ in range(6)] for _ in range(1000)
    ]
    input_df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, [], None]], "ids array<int>"
    )
    for ids, text in with_decoded_text(input_df, load_default_vocabulary()).collect():
        assert text == (library.decode(ids) if ids else "")


def test_invalid_utf8_is_encoded_as_replacement_character(spark, library):
    # The invalid UTF-8 byte is synthetic test data.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert with_piece_ids(
        invalid_df, load_default_vocabulary()
    ).first().ids == library.encode("a�b")


def test_empty_input_returns_no_rows(spark):
    assert (
        with_piece_ids(
            make_documents_df(spark, []), load_default_vocabulary()
        ).collect()
        == []
    )
