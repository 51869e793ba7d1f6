"""Find the few null or duplicate keys in a large table without shuffling all its keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from larder.operators.lookup import prefilter_by_keys, excluded_by_prefilter


def candidate_duplicate_digests(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return each 64-bit key `_digest` that occurs more than once or matches an all-null key.

    An empty result guarantees that the key is unique and never entirely null.
    """
    digest_counts = df.groupBy(xxhash64(*key_cols).alias("_digest")).count()
    return digest_counts.filter("count > 1 OR _digest = xxhash64(NULL)").select(
        "_digest"
    )


def candidate_duplicate_rows(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return rows with an all-null or duplicate key, and a few false positives. Reads `df` twice."""
    hashed = df.withColumn("_digest", xxhash64(*key_cols))
    return prefilter_by_keys(hashed, candidate_duplicate_digests(df, *key_cols)).drop(
        "_digest"
    )


def known_unique_rows(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the rows that `candidate_duplicate_rows` excludes."""
    hashed = df.withColumn("_digest", xxhash64(*key_cols))
    return excluded_by_prefilter(
        hashed, candidate_duplicate_digests(df, *key_cols)
    ).drop("_digest")
