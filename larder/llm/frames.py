"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    create_map,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.words import chunks
from larder.operators.lookup import Lookup
from larder.session import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
NUM_SALTS = 64


def document_key(*content_columns: str) -> Column:
    """Build a key that distinguishes rows with null or reused ids. Duplicate rows share a key."""
    digest = xxhash64(*content_columns or ["text"])
    return struct(col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))


def valid_utf8_text() -> Column:
    """Return `text` with invalid UTF-8, which Spark does not reject, replaced by U+FFFD."""
    return make_valid_utf8("text").alias("text")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` and its nested lambdas reference it."""
    return transform(array(value), body)[0]


def checkpoint_and_cleanup(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def pack_passthrough_columns(documents: DataFrame, *required_columns: str) -> DataFrame:
    """Select `doc_id`, `text` and the required columns, and pack all but `text` into `rest`."""
    return documents.select(
        "doc_id", "text", *required_columns, expr("struct(* EXCEPT (text)) AS rest")
    )


def unpack_passthrough_columns(rows: DataFrame, original: DataFrame) -> DataFrame:
    """Reverse `pack_passthrough_columns`, preserving any changes to `text`."""
    quoted_names = [f"`{name.replace('`', '``')}`" for name in original.columns]
    return rows.select("text", "rest.*").select(*quoted_names)


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, overwriting columns with the same names."""
    temp_name = unique_column_name(rows, "_fields")
    rows = rows.withColumn(temp_name, struct_column)
    columns = {
        field: col(temp_name)[field] for field in rows.schema[temp_name].dataType.names
    }
    return rows.withColumns(columns).drop(temp_name)


def with_lookup_fields(
    rows: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left-join `lookup` on its `key` column and add the fields returned by `build_fields`.

    `build_fields` receives the matching row's other columns as a struct, or null if unmatched.
    """
    key_name = unique_column_name(rows, "_key")
    match_name = unique_column_name(rows, "_found")
    values = struct(*lookup.drop("key").columns)
    lookup = lookup.select(col("key").alias(key_name), values.alias(match_name))
    joined = rows.withColumn(key_name, join_key).join(
        lookup.hint("merge"), key_name, "left"
    )
    return with_struct_fields(joined, build_fields(col(match_name))).drop(
        key_name, match_name
    )


def make_text_udf(
    compute: Callable[..., Sequence], schema: str, **chunk_limits: int
) -> Callable:
    """Create an Arrow UDF that takes a text column and any extra columns, and returns a struct.

    `compute` receives Arrow arrays, one chunk of texts at a time, and returns one array per field.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in chunks(columns[0], **chunk_limits):
                results = compute(*[column[chunk] for column in columns])
                yield pa.record_batch(
                    list(results), schema=arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would evaluate it again for a filter on its result.
    udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    return lambda *columns: udf(struct(*columns))


def flat_map_texts(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    **chunk_limits: int,
) -> DataFrame:
    """Flat-map chunks of rows with a `text` column. `compute` returns one array per output field."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], **chunk_limits):
                yield pa.record_batch(list(compute(batch[chunk])), schema=arrow_schema)

    return rows.mapInArrow(process_batches, spark_schema)


def salt_column(*spread_by: str) -> Column:
    """Return a `salt` column that distributes the rows of a hot key across tasks."""
    return pmod(xxhash64(*spread_by), lit(NUM_SALTS)).cast("int").alias("salt")


def with_salt(rows: DataFrame, *spread_by: str) -> DataFrame:
    return rows.select("*", salt_column(*spread_by))


def salt_bitmask() -> Column:
    """Aggregate the salt values present in a group into a `salts` bitmask."""
    return expr("bit_or(shiftleft(1L, salt)) AS salts")


def replicate_by_salt(groups: DataFrame) -> DataFrame:
    """Replicate each group once for every `salt` set in its `salts` bitmask."""
    replicated = groups.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return replicated.where("getbit(salts, salt) = 1").drop("salts")


def salted_join(rows: DataFrame, groups: DataFrame, *join_keys: str) -> DataFrame:
    """Join salted rows to their groups."""
    return rows.join(
        replicate_by_salt(groups).hint("merge"), [*join_keys, "salt"]
    ).drop("salt")


def with_group_aggregates(
    rows: DataFrame,
    group_key: str,
    *aggregates: str,
    spread_by: str,
    having: str = "true",
) -> DataFrame:
    """Add SQL aggregates per `group_key`, keeping only rows whose group satisfies `having`.

    Unlike a window function, this avoids shuffling a whole group to one partition: it uses partial
    aggregation and a salted join back to the rows. `rows` is scanned twice.
    """
    rows = with_salt(rows, spread_by)
    groups = (
        rows.groupBy(group_key)
        .agg(salt_bitmask(), *map(expr, aggregates))
        .where(having)
    )
    return salted_join(rows, checkpoint_and_cleanup(groups), group_key)


def assign_tiles(
    members: DataFrame, group_key: str, chosen: str, digest: str, share: str
) -> DataFrame:
    """Partition the cross join of each group's `chosen` members with all its members into tiles.

    The string arguments are SQL: `digest` is the hash that assigns a member to a row and a column
    of tiles, and `share` is the fraction of a tile's side it occupies. Returns one row per member
    and `tile`, with `is_left` and `is_right` flags. `members` is scanned more than once.
    """
    grid_sizes = members.groupBy(group_key).agg(
        expr(f"bigint(ceil(sum({share}) FILTER (WHERE {chosen}))) AS rows"),
        expr(f"bigint(ceil(sum({share}))) AS columns"),
    )
    tile_row = f"pmod({digest}, rows)"
    tile_column = f"pmod({digest}, columns)"
    column_tiles = (
        f"transform(sequence(0, rows - 1), other -> other * columns + {tile_column})"
    )
    row_tiles = (
        f"transform(sequence(0, columns - 1), other -> {tile_row} * columns + other)"
    )
    tiles = expr(
        f"explode(array_union({column_tiles}, if({chosen}, {row_tiles}, array())))"
    )
    tiled_members = (
        Lookup(grid_sizes.where("rows > 0"), group_key)
        .joined_to(members)
        .withColumn("tile", tiles)
    )
    return tiled_members.selectExpr(
        *members.columns,
        "tile",
        f"({chosen}) AND tile div columns = {tile_row} AS is_left",
        f"tile % columns = {tile_column} AS is_right",
    )


def sample_per_group(
    rows: DataFrame, group_key: str, group_counts: dict, size: int
) -> DataFrame:
    """Deterministically sample at most `size` documents per group, given each group's row count."""
    fractions = [
        lit(x)
        for name, count in group_counts.items()
        for x in (name, 1.25 * size / count)
    ]
    random_value = deterministic_uniform("doc_id", "text")
    candidates = (
        rows.where(random_value < create_map(*fractions)[col(group_key)])
        if group_counts
        else rows
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_key).orderBy(random_value)
    )
    return (
        candidates.withColumn("place", row_number)
        .where(col("place") <= size)
        .drop("place")
    )
