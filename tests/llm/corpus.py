"""Synthetic test documents: random text, plus edge-case rows that every operator must handle."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names the operators use internally. Input columns with these names must be preserved.
INTERNAL_COLUMN_NAMES = "key salt rest words count _key _found _FIELDS _row a.b".split()
SYLLABLES = {
    "aa": "ka lo mi ta su ne ri po".split(),
    "bb": "sch ung ber ein keit pf zu lich".split(),
    "cc": "да не ко ра ви ст ол ьк".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate `num_words` random words in a synthetic language."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows(first_id: int, long_words: int = 30_000) -> list[tuple]:
    """Return null, empty, blank, one-word and long texts, duplicate rows and null/duplicate ids."""
    rng = random.Random(first_id)
    texts = [None, "", " \t\n\r\x0b\x0c", "Grüße 🍫", generate_text(rng, long_words)]
    rows = [(first_id + i, text) for i, text in enumerate(texts)]
    duplicate_row = (first_id + 10, generate_text(rng, 60), "aa", "web")
    null_id_rows = [(None, generate_text(rng, 60)), (None, None)]
    duplicate_id_rows = [
        (first_id + 11, generate_text(rng, num_words)) for num_words in (9, 70)
    ]
    return [*rows, duplicate_row, duplicate_row, *null_id_rows, *duplicate_id_rows]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Build a (doc_id, text, lang, source) DataFrame with extra columns; missing fields are null."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return make_df_with_extra_columns(spark, table, *extra_columns)


def make_df_with_extra_columns(
    spark: SparkSession, table: pa.Table, *extra_columns: str
) -> DataFrame:
    extra_exprs = [
        f"'mine' AS `{name}`" for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)
    ]
    return spark.createDataFrame(table).coalesce(3).selectExpr("*", *extra_exprs)


def results(df: DataFrame, input_rows: list[tuple], *key_columns: str) -> list[dict]:
    """Collect rows in input order, asserting that each appears once with its extra columns intact."""
    output_rows = df.toArrow().to_pylist()
    key_columns = key_columns or ("doc_id", "text")
    actual_keys = [
        repr(tuple(row[name] for name in key_columns)) for row in output_rows
    ]
    expected_keys = [repr(row[: len(key_columns)]) for row in input_rows]
    assert Counter(actual_keys) == Counter(expected_keys)
    assert all(
        row[name] == "mine" for row in output_rows for name in INTERNAL_COLUMN_NAMES
    )
    assert len(df.columns) == len({name.lower() for name in df.columns})
    rows_by_key = dict(zip(actual_keys, output_rows))
    return [rows_by_key[key] for key in expected_keys]
