"""Strict per-field extraction from JSON strings.

Each document is parsed once into a variant, from which all fields are extracted. A field of the
wrong type becomes null without affecting other fields. `from_json` with a schema cannot guarantee
this: it coerces numbers to strings and discards an entire array over one mismatched element.

Any JSON value can be cast to a Spark string, but only a JSON string can be cast to binary. This
module relies on that to distinguish strings from other types.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from larder.functions.json_limits import enforce_parser_limits

DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def with_parsed_json(df: DataFrame, document: str, json_col: str) -> DataFrame:
    """Parse `json_col` into the variant column `document`, for use by this module's extractors.

    Duplicate keys resolve to the last value. This requires a Spark setting, which is enabled here
    for the whole session. If parsing fails, it is retried without the oversized values.

    The parser ignores trailing content after the first value. To detect it, the input is wrapped
    in an array with its own hash as the second element, which any trailing content displaces.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    sentinel = f"xxhash64({json_col})"
    payloads = json_col, enforce_parser_limits(json_col)
    parse_attempts = [
        expr(f"try_parse_json(concat('[', {payload}, ',', {sentinel}, ']'))")
        for payload in payloads
    ]
    validated_sql = f"if(try_variant_get({document}, '$[1]', 'bigint') = {sentinel}, {document}, NULL)"
    return df.withColumn(document, coalesce(*parse_attempts)).withColumn(
        document, expr(validated_sql)
    )


def text_field(document: str, path: str) -> Column:
    """Extract the unescaped JSON string at `path`, or null for any other type."""
    return expr(f"string({_variant_get_sql(document, path, 'binary')})")


def decimal_field(document: str, path: str, precision: int, scale: int) -> Column:
    """Extract the JSON number or plain decimal string at `path` as a decimal.

    Rounds half away from zero. Returns null for other types and on overflow.
    """
    numeric_sql = _numeric_text_sql(
        _variant_get_sql(document, path, "binary"),
        _variant_get_sql(document, path, "string"),
    )
    return expr(f"try_cast({numeric_sql} AS decimal({precision},{scale}))")


def int_field(document: str, path: str) -> Column:
    """Extract a number like `decimal_field`, rounded to a 32-bit integer."""
    return expr(
        _round_to_int_sql(
            _numeric_text_sql(
                _variant_get_sql(document, path, "binary"),
                _variant_get_sql(document, path, "string"),
            )
        )
    )


def json_text(document: str, path: str) -> Column:
    """Serialize the value at `path` as compact JSON: `null` for JSON null, SQL NULL if missing."""
    return expr(f"to_json({_variant_get_sql(document, path, 'variant')})")


def is_array(document: str, path: str) -> Column:
    """Check whether the value at `path` is a JSON array, regardless of its element types."""
    return expr(f"{_variant_get_sql(document, path, 'array<binary>')} IS NOT NULL")


def is_object(document: str, path: str) -> Column:
    """Check whether the value at `path` is a JSON object, regardless of its fields."""
    return expr(f"{_variant_get_sql(document, path, 'map<string,binary>')} IS NOT NULL")


def explode_array(
    df: DataFrame,
    document: str,
    path: str,
    *,
    texts: Sequence[str] = (),
    ints: Sequence[str] = (),
    outer: bool = False,
) -> DataFrame:
    """Explode the JSON array at `path` into one row per element, with a 1-based `position`.

    The fields listed in `texts` and `ints` become columns, which are null for non-object
    elements. With `outer`, rows without elements are retained with a null position.
    """
    elements_sql = _array_elements_sql(document, path, texts, ints)
    generator = "posexplode_outer" if outer else "posexplode"
    passthrough_cols = [column for column in df.columns if column != document]
    exploded_df = df.selectExpr(
        *passthrough_cols, f"{generator}({elements_sql}) AS (_index, _element)"
    )
    return exploded_df.selectExpr(
        *passthrough_cols, "_index + 1 AS position", *_element_fields_sql(texts, ints)
    )


def array_field(
    document: str, path: str, *, texts: Sequence[str] = (), ints: Sequence[str] = ()
) -> Column:
    """Extract the JSON array at `path` as structs, with fields parsed as in `explode_array`."""
    fields_sql = ", ".join(_element_fields_sql(texts, ints))
    elements_sql = _array_elements_sql(document, path, texts, ints)
    return expr(f"transform({elements_sql}, _element -> struct({fields_sql}))")


def _array_elements_sql(
    document: str, path: str, texts: Sequence[str], ints: Sequence[str]
) -> str:
    element_schema = ", ".join(
        [f"{name} binary" for name in texts] + [f"{name} variant" for name in ints]
    )
    return _variant_get_sql(document, path, f"array<struct<{element_schema}>>")


def _element_fields_sql(texts: Sequence[str], ints: Sequence[str]) -> list[str]:
    fields = [f"string(_element.{name}) AS {name}" for name in texts]
    for name in ints:
        casts = [
            f"try_cast(_element.{name} AS {data_type})"
            for data_type in ("binary", "string")
        ]
        fields.append(f"{_round_to_int_sql(_numeric_text_sql(*casts))} AS {name}")
    return fields


def _variant_get_sql(document: str, path: str, data_type: str) -> str:
    return f"try_variant_get({document}, '$[0]{path.removeprefix('$')}', '{data_type}')"


def _numeric_text_sql(binary_sql: str, string_sql: str) -> str:
    """Build SQL for a value as text, or null for a JSON string that is not a plain decimal."""
    return (
        f"if(string({binary_sql}) NOT RLIKE r'{DECIMAL_PATTERN}', NULL, {string_sql})"
    )


def _round_to_int_sql(numeric_sql: str) -> str:
    return f"try_cast(try_cast({numeric_sql} AS decimal(10,0)) AS int)"
