"""Tests for the timestamp, JSON and key column functions."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

from pyspark.sql.functions import col

from larder.functions import json_fields
from larder.functions.keys import is_identifier, surrogate_key
from larder.functions.times import (
    day_of_week,
    truncate_to_hour,
    micros_between,
    parse_timestamp,
)
from tests.support.compare import sorted_tuples
from tests.support.rows import make_df


def evaluate_on_texts(spark, texts, expr) -> dict:
    """Map each text to the value of `expr`, which can reference `text` (raw) or `document` (parsed JSON)."""
    df = make_df(spark, {"text": "string"}, [(text,) for text in texts])
    return dict(
        json_fields.with_parsed_json(df, "document", "text")
        .select("text", expr)
        .collect()
    )


def test_parse_timestamp_accepts_only_feed_format(spark):
    expected = {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2024-02-29 23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        # This hour does not exist in the session's time zone.
        "2024-03-10T02:30:00.000001Z": datetime(2024, 3, 10, 2, 30, 0, 1),
        "2023-02-29T00:00:00Z": None,
        "2024-01-01": None,
        "2024-01-01T24:00:00": None,
        "2024-01-01T00:00:00+01:00": None,
        "2024-01-01T00:00:00.1234567": None,
        "2024-01-01T00:00:00Z\n": None,
        " 2024-01-01T00:00:00": None,
        None: None,
    }
    assert evaluate_on_texts(spark, expected, parse_timestamp("text")) == expected


def test_time_arithmetic_ignores_daylight_saving(spark):
    df = make_df(
        spark,
        {"start": "timestamp_ntz", "end": "timestamp_ntz"},
        [(datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 4, 30, 0, 7))],
    )
    actual_df = df.select(
        truncate_to_hour("start"),
        micros_between(col("start"), col("end")),
        day_of_week("start"),
    )
    assert sorted_tuples(actual_df) == [(datetime(2024, 3, 10, 2), 7_200_000_007, 0)]


def test_text_field_extracts_only_strings_from_valid_json(spark):
    # The malformed documents are synthetic test data.
    expected = {
        r'{"a": " grü\"n "}': ' grü"n ',
        '\n{ "b": 1,\n "a": "12" }\n': "12",
        '{"a": ""}': "",
        '{"a": 12}': None,
        '{"a": true}': None,
        '{"a": ["x"]}': None,
        '{"A": "x"}': None,
        '{"a": "x"': None,
        '{"a": "x"} tail': None,
        '{"a": "x"}, 1': None,
        '{"a": "x"}]': None,
        '{"a": "x"},"larder:end"': None,
        '{"a": "x"}, 0] tail': None,
        '{"a": "x",}': None,
        "{'a': 'x'}": None,
        '{"a": "x", "b": NaN}': None,
        "": None,
    }
    assert (
        evaluate_on_texts(spark, expected, json_fields.text_field("document", "$.a"))
        == expected
    )


def test_oversized_or_duplicate_field_does_not_affect_other_fields(spark, setting):
    # These documents and their malformed variants are synthetic test data.
    setting(json_fields.ALLOW_DUPLICATE_KEYS_CONF, False)
    deeply_nested = '[{"]": ' * 1100 + "1" + "}]" * 1100
    valid = [
        '"x": 1, "x": {"y": 1, "y": 2}',
        f'"x": {"9" * 1100}',
        f'"x": {deeply_nested}, "y": [{deeply_nested}, {deeply_nested}]',
        f'"x": "{"s" * 20_100_000}"',
        f'"{"n" * 60_000}": 1',
    ]
    malformed = [
        f'"x": {deeply_nested.replace("1", "1,")}',
        f'"x": {deeply_nested[:-1]}',
        f'"x": 0{"9" * 1100}',
        f'"{"n" * 60_000}\\q": 1',
    ]
    texts = [
        (f'[{{"k": "[7", {fragment}, "n": 2.4{"9" * 20}}}, {{"n": 3}}]',)
        for fragment in valid + malformed
    ]
    texts.append(
        (f'[{{"k": "a", "k": "[7", "n": {"9" * 1100}}}, {{"n": 3.{"1" * 1100}}}]',)
    )
    df = make_df(
        spark, {"case": "int", "text": "string"}, [(n, *t) for n, t in enumerate(texts)]
    )
    parsed_df = json_fields.with_parsed_json(df, "doc", "text")
    exploded_df = json_fields.explode_array(
        parsed_df, "doc", "$", texts=["k"], ints=["n"]
    )
    expected = [
        (case, *entry) for case in range(len(valid)) for entry in ((None, 3), ("[7", 2))
    ]
    assert sorted_tuples(exploded_df, "case", "k", "n") == [
        *expected,
        (9, None, 3),
        (9, "[7", None),
    ]


def test_decimals_round_half_away_from_zero(spark):
    expected = {
        "2.345": Decimal("2.35"),
        "-2.345": Decimal("-2.35"),
        '"2.344"': Decimal("2.34"),
        "1.5e1": Decimal("15.00"),
        "1e-7": Decimal("0.00"),
        "999.995": None,
        "1e400": None,
        '"1e1"': None,
        '" 1"': None,
        '"1,5"': None,
        "true": None,
        "null": None,
        "[1]": None,
    }
    assert (
        evaluate_on_texts(
            spark, expected, json_fields.decimal_field("document", "$", 5, 2)
        )
        == expected
    )


def test_int_field_rounds_and_returns_null_on_overflow(spark):
    expected = {
        "2.5": 3,
        '"-2.5"': -3,
        "2147483647": 2**31 - 1,
        "2147483647.5": None,
        "{}": None,
    }
    assert (
        evaluate_on_texts(spark, expected, json_fields.int_field("document", "$"))
        == expected
    )


def test_json_text_distinguishes_null_from_missing(spark):
    expected = {
        r'{"a": " é\/\n"}': '" é/\\n"',
        '{"a": null}': "null",
        "{}": None,
        "[": None,
    }
    assert (
        evaluate_on_texts(spark, expected, json_fields.json_text("document", "$.a"))
        == expected
    )


def test_invalid_array_element_or_field_does_not_affect_others(spark):
    text = '[{"k": "a", "n": "x"}, null, 7, [1], {"n": 1.5, "k": 3}]'
    df = make_df(spark, {"text": "string"}, [(text,), ("{}",)])
    parsed_df = json_fields.with_parsed_json(df, "doc", "text")
    exploded_df = json_fields.explode_array(
        parsed_df, "doc", "$", texts=["k"], ints=["n"]
    )
    assert sorted_tuples(exploded_df, "position", "k", "n") == [
        (1, "a", None),
        (2, None, None),
        (3, None, None),
        (4, None, None),
        (5, None, 2),
    ]


def test_surrogate_keys_skip_nulls_and_trailing_zeros(spark):
    columns = {"day": "date", "name": "string", "time": "timestamp_ntz"}
    df = make_df(
        spark,
        columns,
        [(date(2024, 1, 2), None, datetime(2024, 1, 2, 3, 4, 5, 120_000))],
    )
    expected = md5(b"2024-01-022024-01-02 03:04:05.12").hexdigest()
    assert df.select(surrogate_key(*columns)).first()[0] == expected


def test_identifiers_are_32_lower_case_hex_digits(spark):
    valid_id = "0123456789abcdef" * 2
    expected = {
        valid_id: True,
        valid_id.upper(): False,
        f"{valid_id}\n": False,
        valid_id[1:]: False,
        None: None,
    }
    assert evaluate_on_texts(spark, expected, is_identifier("text")) == expected
