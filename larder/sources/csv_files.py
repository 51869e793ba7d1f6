"""Strict parsing of the feeds' CSV exports, with per-line validation.

Spark's CSV reader repairs malformed quoting, pads short lines and does not report line numbers.
Loads must account for every line, so files are read as rows of (file_name, line_no, line) and
split with a regular expression. Records contain no line breaks, so a large file can be read by
many tasks in parallel.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    when,
)

from larder.functions.evaluation import with_pushdown_barrier
from larder.operators.lookup import Lookup, materialize_lookup
from larder.session import materialize
from larder.sources.feeds import BATCH_BYTES, FILE_ARRIVAL, Feed, read_parquet

LINE_COLUMNS = FILE_ARRIVAL | {"line": "string"}

_LINE_ORIGIN = (
    "_metadata.file_name",
    "_metadata.file_block_start AS block",
    "value AS line",
)

# Matches a field and its comma, anchored at the end of the previous match. A field with doubled
# quotes matches as consecutive quoted segments. Possessive quantifiers prevent a stack overflow on
# long fields.
FIELD_PATTERN = r'\G((?:"[^"]*+")++|[^,"]*+),'

# The required text format for each non-string type.
TYPE_PATTERNS = {
    "date": r"\A(?!0000)\d{4}-\d\d-\d\d\z",
    "int": r"\A-?\d+\z",
    "decimal(10,2)": r"\A-?\d{1,8}(?:\.\d{1,2})?\z",
}


def read_line_table(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's CSV exports from a Parquet table of raw lines."""
    return read_parquet(spark, folder, feed.csv_name, LINE_COLUMNS)


def list_csv_files(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """List the `file_name` of each of a feed's exports in `folder`, without opening the files."""
    files = spark.read.format("binaryFile").load(_file_glob(folder, feed))
    return files.select("_metadata.file_name")


def read_csv_lines(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    files: DataFrame | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read numbered lines from the files `<folder>/*<feed name>*.csv`, which may be compressed.

    `files` restricts the read by `file_name`; other files are not opened. `renames` maps header
    column names to the declared ones.
    """
    raw_lines = spark.read.text(_file_glob(folder, feed)).selectExpr(*_LINE_ORIGIN)
    if files is not None:
        raw_lines = raw_lines.filter(
            col("file_name").isin([r.file_name for r in files.collect()])
        )
    lines = number_lines(raw_lines)
    header = col("line")
    for old_name, new_name in (renames or {}).items():
        header = regexp_replace(header, rf"(?i)(?<=^|,)\Q{old_name}\E(?=,|$)", new_name)
    return lines.withColumn(
        "line", when(col("line_no") == 1, header).otherwise(col("line"))
    )


def stream_csv_lines(
    spark: SparkSession, folder: str, feed: Feed, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the lines of a feed's CSV files. Line numbers can only be assigned per micro-batch."""
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return reader.text(_file_glob(folder, feed)).selectExpr(*_LINE_ORIGIN)


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Assign each line its `line_no`. The input must still be in its original read order.

    Each task numbers the file block that it reads. The numbers are then offset by the line count
    of the file's preceding blocks, so no file has to be processed by a single task.
    """
    lines = materialize(raw_lines.withColumn("serial", monotonically_increasing_id()))
    block_stats = lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = block_stats.withColumn("offset", last_line_no - col("last_serial"))
    return lines.join(materialize_lookup(offsets), ["file_name", "block"]).selectExpr(
        "file_name", "serial + offset AS line_no", "line"
    )


def is_expected_header(feed: Feed) -> Column:
    """Return a predicate for a first line that lists the feed's fields in order, ignoring case."""
    return expr(f"line_no = 1 AND lower(line) = '{','.join(feed.fields)}'")


def validate_files(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file with its header validation result and data line count."""
    # Computed separately, so the counts read no text and the headers need only the first lines.
    line_counts = lines.groupBy("file_name").agg(
        expr("count_if(line_no > 1) AS data_lines")
    )
    headers = lines.filter("line_no = 1").selectExpr(
        "file_name", "split(lower(line), ',') AS names"
    )
    expected = lit(list(feed.fields))
    actual = coalesce("names", array())
    extra_columns = F.filter(actual, lambda name: ~array_contains(expected, name))
    return line_counts.join(headers, "file_name", "left").select(
        lit(feed.csv_name).alias("source"),
        "file_name",
        array_join(array_except(expected, actual), ",").alias("missing_columns"),
        array_join(extra_columns, ",").alias("extra_columns"),
        (actual == expected).alias("accepted"),
        "data_lines",
    )


def validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each data line into typed fields and add a rejection reason if it is invalid.

    `reason` is null for a valid line. Otherwise it is the first failed check: `header` (unexpected
    file header), `shape` (malformed quoting or wrong field count) or `type`. For `type`,
    `bad_column` names the leftmost field that is not valid for its type.
    """
    valid_files = lines.filter(is_expected_header(feed)).selectExpr(
        "file_name", "true AS accepted"
    )
    fields = regexp_extract_all(concat("line", lit(",")), lit(FIELD_PATTERN))
    flagged_lines = Lookup(valid_files, "file_name").joined_to(lines, "left")
    split_lines = flagged_lines.filter("line_no > 1").withColumn("fields", fields)
    raw_records = split_lines.selectExpr(
        *LINE_COLUMNS,
        "accepted",
        f"size(fields) = {len(feed.fields)} AND array_join(fields, ',') = line AS in_shape",
        *[
            f"{_unquote_field_sql(index)} AS {name}_text"
            for index, name in enumerate(feed.fields)
        ],
    )
    typed_records = raw_records.withColumns(
        {
            name: _cast_field(f"{name}_text", data_type)
            for name, data_type in feed.fields.items()
        }
    )
    type_checks = [
        f"if({name} IS NULL AND {name}_text != '', '{name}', NULL)"
        for name, data_type in feed.fields.items()
        if data_type in TYPE_PATTERNS
    ]
    first_invalid_column = expr(
        f"coalesce({', '.join([*type_checks, 'string(NULL)'])})"
    )
    reason = expr("""CASE WHEN accepted IS NULL THEN 'header'
                WHEN NOT in_shape THEN 'shape'
                WHEN misfit IS NOT NULL THEN 'type' END""")
    return (
        typed_records.withColumn("misfit", first_invalid_column)
        .withColumn("reason", with_pushdown_barrier(reason))
        .selectExpr(
            *LINE_COLUMNS,
            *feed.fields,
            "reason",
            "if(reason = 'type', misfit, NULL) AS bad_column",
        )
    )


def records_and_rejects(lines: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Return valid records and rejected lines from a single pass of `validate_lines`.

    The raw text is kept only for rejected lines, to avoid storing valid records twice.
    """
    validated = validate_lines(lines, feed).withColumn(
        "line", expr("nvl2(reason, line, NULL)")
    )
    validated = materialize(validated)
    return loadable_records(validated, feed), rejected_lines(validated, feed)


def loadable_records(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return the typed records of the valid lines, each with its file name and line number."""
    return validated.filter("reason IS NULL").selectExpr(*FILE_ARRIVAL, *feed.fields)


def rejected_lines(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid lines with their raw text and rejection reason."""
    return validated.filter("reason IS NOT NULL").selectExpr(
        f"'{feed.csv_name}' AS source", *FILE_ARRIVAL, "reason", "bad_column", "line"
    )


def _file_glob(folder: str, feed: Feed) -> str:
    return f"{folder}/*{feed.name}*.csv*"


def _unquote_field_sql(index: int) -> str:
    """Build SQL that unquotes a field. Slicing bytes avoids the cost of counting characters."""
    field = f"get(fields, {index})"
    inner = f"string(substring(binary({field}), 2, octet_length({field}) - 2))"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def _cast_field(column: str, data_type: str) -> Column:
    """Cast a string column to `data_type`, returning null for empty or invalid values."""
    if data_type == "string":
        return expr(f"nullif({column}, '')")
    matches_format = f"{column} RLIKE r'{TYPE_PATTERNS[data_type]}'"
    return expr(f"if({matches_format}, try_cast({column} AS {data_type}), NULL)")
