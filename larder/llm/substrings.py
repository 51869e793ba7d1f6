"""Substring deduplication: remove long repeated passages using seed-and-extend matching.

Seed: winnowing selects the word n-gram with the lowest hash in each window as that window's anchor
(Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same anchor, so joining on
anchors finds every repeat while shuffling only about one position in twelve. A seed is one
occurrence of an anchor, and its span (`stretch`) is the text of the windows that selected it.

Extend: seeds that share an anchor are compared word by word to the left and right, and matches
that reach the threshold are merged into maximal repeats. Two cases avoid shuffling the words. If
all spans of an anchor have the same fingerprint (`alike`), they match in full. If the anchor is a
hot key (`crowded`), every extension of a seed to the threshold length is fingerprinted and counted,
which allows partial aggregation regardless of the number of seeds.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    expr,
    inline,
    lit,
    struct,
)

from larder.llm.frames import (
    document_key,
    flat_map_texts,
    checkpoint_and_cleanup,
    make_text_udf,
    with_lookup_fields,
    with_group_aggregates,
)
from larder.llm.words import (
    RollingHashes,
    Words,
    to_list_array,
    lengths_to_offsets,
    splitmix64,
    expand_run_lengths,
)

# `first` and `last` are the start word positions of the first and last of consecutive windows.
WINDOWS_SCHEMA = "doc_id long, digest long, first int, last int"
RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<start:int,stop:int>>, kept_text string"


def remove_duplicate_passages(
    documents: DataFrame,
    min_words: int = 50,
    anchor_words: int = 12,
    skew_threshold: int = 256,
) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that occurs more than once.

    Adds `n_words`, `n_removed`, `repeats` (the maximal removed word ranges, zero-based and
    half-open) and `kept_text` (the remaining words, joined by spaces). All occurrences are removed,
    including overlapping ones and those within one document, so no tie-breaking is needed.
    `anchor_words` and `skew_threshold` (the maximum number of seeds extended together) only affect
    performance.

    A null text has no words. Duplicate rows count as repeats of each other, and rows with a null or
    non-unique id are processed normally. Existing columns with the output names are overwritten.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must be from 1 to min_words")
    texts = documents.select(document_key().alias("key"), "text")
    seeds = flat_map_texts(
        texts,
        partial(_winnow_seeds, window=min_words, anchor_words=anchor_words),
        f"{WINDOWS_SCHEMA}, at int, anchor long, stretch long",
    )
    shared_seeds = with_group_aggregates(
        seeds,
        "anchor",
        "count(*) AS seeds",
        "min(stretch) = max(stretch) AS alike",
        spread_by="doc_id",
        having="seeds > 1",
    )
    seed_filters = {
        "alike": "alike",
        "open": f"NOT alike AND seeds <= {skew_threshold}",
        "crowded": f"NOT alike AND seeds > {skew_threshold}",
    }
    doc_seeds = checkpoint_and_cleanup(
        shared_seeds.groupBy(struct("doc_id", "digest").alias("key")).agg(
            *[
                expr(
                    f"collect_set(struct(first, last, at)) FILTER (WHERE {predicate}) AS {kind}"
                )
                for kind, predicate in seed_filters.items()
            ]
        )
    )

    def with_text(kind: str) -> DataFrame:
        selected = doc_seeds.select("key", col(kind).alias("seeds")).filter(
            "size(seeds) > 0"
        )
        return texts.join(selected.hint("merge"), "key")

    provisional = doc_seeds.select("key.*", inline(concat("alike", "crowded"))).drop(
        "at"
    )
    matched = provisional.union(
        _find_matching_windows(with_text("open"), min_words, anchor_words)
    )
    unmatched = _find_unmatched_windows(with_text("crowded"), min_words)
    votes = matched.withColumn("vote", lit(1)).union(
        unmatched.withColumn("vote", lit(-1))
    )
    doc_votes = votes.groupBy(struct("doc_id", "digest").alias("key")).agg(
        collect_set(struct("first", "last", "vote")).alias("votes")
    )
    dedup_udf = make_text_udf(partial(_remove_repeats, window=min_words), RESULT_SCHEMA)
    return with_lookup_fields(
        documents,
        document_key(),
        checkpoint_and_cleanup(doc_votes),
        lambda row: dedup_udf("text", row.votes),
    )


def _winnow_seeds(batch: pa.RecordBatch, window: int, anchor_words: int) -> list:
    """Return one seed per run of consecutive windows that select the same anchor occurrence."""
    words = Words.of(batch["text"])
    rolling_hashes = RollingHashes(words.hashes())
    anchors = rolling_hashes.sliding(anchor_words)
    # Pack the position into the low bits so the sliding minimum breaks ties by leftmost anchor.
    minima = anchors >> 32 << 32 | np.arange(len(anchors), dtype=np.uint64)
    n_candidates = window - anchor_words + 1
    covered = 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    text_idx, pos = expand_run_lengths((words.counts - window + 1).clip(min=0))
    selected = (minima[words.offsets[text_idx] + pos] & 0xFFFFFFFF).view(np.int64)
    bounds = np.flatnonzero(np.diff(selected, prepend=-1, append=-1))
    text_idx = text_idx[bounds[:-1]]
    anchor_pos = selected[bounds[:-1]]
    first = pos[bounds[:-1]]
    last = pos[bounds[1:] - 1]
    offset = words.offsets[text_idx]
    span_hashes = rolling_hashes.between(offset + first, offset + last + window).view(
        np.int64
    )
    keys = batch["key"].take(text_idx).flatten()
    return [
        *keys,
        first,
        last,
        anchor_pos - offset,
        anchors[anchor_pos].view(np.int64),
        span_hashes,
    ]


def _flatten_struct_lists(structs: pa.ListArray) -> list[np.ndarray]:
    """Flatten a list-of-struct column into parent row indices followed by one array per field."""
    rows, _ = expand_run_lengths(structs.value_lengths().fill_null(0).to_numpy())
    return [rows, *(field.to_numpy() for field in structs.flatten().flatten())]


def _find_matching_windows(
    doc_seeds: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Repartition seed spans by anchor and return the ranges of matching windows."""
    max_extension = window - anchor_words

    def extract_spans(batch: pa.RecordBatch) -> list:
        words = Words.of(batch["text"])
        hashes = words.hashes()
        text_idx, first, last, anchor_pos = _flatten_struct_lists(batch["seeds"])
        offset = words.offsets[text_idx]
        lengths = last - first + window
        anchors = RollingHashes(hashes).between(
            offset + anchor_pos, offset + anchor_pos + anchor_words
        )
        seed_idx, pos = expand_run_lengths(lengths)
        spans = to_list_array(
            lengths_to_offsets(lengths),
            hashes[(offset + first)[seed_idx] + pos].view(np.int64),
        )
        return [
            *batch["key"].take(text_idx).flatten(),
            anchor_pos,
            anchor_pos - first,
            anchors.view(np.int64),
            spans,
        ]

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seeds in _rebatch_by_anchor(batches):
            left, right = _extend_seeds(
                seeds["anchor"].to_numpy(),
                *_anchor_contexts(seeds, anchor_words, max_extension),
            )
            anchor_pos = seeds["at"].to_numpy()
            matches = seeds.select(["doc_id", "digest"]).append_column(
                "first", pa.array(anchor_pos - left)
            )
            yield matches.append_column(
                "last", pa.array(anchor_pos + right - max_extension)
            ).filter(left >= 0)

    schema = (
        "doc_id long, digest long, at int, lead int, anchor long, words array<long>"
    )
    partitioned = flat_map_texts(doc_seeds, extract_spans, schema).repartition("anchor")
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        find_matches, WINDOWS_SCHEMA
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that all seeds of an anchor are in the same batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        split_idx = int(np.searchsorted(anchors, anchors[-1]))
        pending = [batch[split_idx:]]
        if split_idx:
            yield batch[:split_idx]
    yield from pending


def _anchor_contexts(
    seeds: pa.RecordBatch, anchor_words: int, max_extension: int
) -> Iterator[np.ndarray]:
    """Yield each anchor's left and right context, nearest word first, with non-matching padding."""
    words = seeds["words"].flatten().to_numpy()
    offsets = lengths_to_offsets(seeds["words"].value_lengths().to_numpy())[:, None]
    anchor_pos = offsets[:-1] + seeds["lead"].to_numpy()[:, None]
    for pos in (
        anchor_pos - 1 - np.arange(max_extension),
        anchor_pos + anchor_words + np.arange(max_extension),
    ):
        in_span = (pos >= offsets[:-1]) & (pos < offsets[1:])
        yield np.where(in_span, words.take(pos, mode="clip"), offsets[:-1]).view(
            np.uint64
        )


def _extend_seeds(
    anchors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each seed's left and right extension in matches that meet the threshold; -1 if none.

    Seeds stay in the same group while their left contexts match. Groups stay sorted by right
    context, so a seed's longest right match is with an adjacent seed, avoiding an all-pairs search.
    """
    max_extension = left.shape[1]
    left_extent, right_extent = np.full((2, len(anchors)), -1, np.int32)
    seeds = np.lexsort((*right.T[::-1], anchors))
    groups = anchors[seeds].view(np.uint64)
    for left_len in range(max_extension + 1):
        neighbours = np.flatnonzero(groups[1:] == groups[:-1])
        seed_a = seeds[neighbours]
        seed_b = seeds[neighbours + 1]
        right_len = np.logical_and.accumulate(
            right[seed_a] == right[seed_b], axis=1
        ).sum(axis=1)
        long_enough = left_len + right_len >= max_extension
        for matching in (seed_a[long_enough], seed_b[long_enough]):
            left_extent[matching] = left_len
            right_extent[matching] = np.maximum(
                right_extent[matching], right_len[long_enough]
            )
        if left_len < max_extension:
            paired = np.zeros(len(seeds), bool)
            paired[neighbours] = paired[neighbours + 1] = True
            groups = splitmix64(groups[paired]) + left[seeds[paired], left_len]
            order = np.argsort(groups, kind="stable")
            seeds = seeds[paired][order]
            groups = groups[order]
    return left_extent, right_extent


def _find_unmatched_windows(doc_seeds: DataFrame, window: int) -> DataFrame:
    """Return windows of hot anchors that occur only once; unlike matches, they need no join back."""

    def fingerprint_windows(batch: pa.RecordBatch) -> list:
        words = Words.of(batch["text"])
        rolling_hashes = RollingHashes(words.hashes())
        text_idx, first, last, _ = _flatten_struct_lists(batch["seeds"])
        seed_idx, pos = expand_run_lengths(last - first + 1)
        starts = (words.offsets[text_idx] + first)[seed_idx] + pos
        hashes = [
            rolling_hashes.between(starts, starts + size).view(np.int64)
            for size in sizes
        ]
        return [
            *batch["key"].take(text_idx[seed_idx]).flatten(),
            first[seed_idx] + pos,
            *hashes,
        ]

    sizes = window, window // 2
    schema = "doc_id long, digest long, start int, whole long, half long"
    grouped = flat_map_texts(doc_seeds, fingerprint_windows, schema).groupBy(
        "whole", "half"
    )
    location_aggs = [
        F.min(column).alias(column) for column in ("doc_id", "digest", "start")
    ]
    unique = grouped.agg(count("*").alias("found"), *location_aggs).filter("found = 1")
    return unique.selectExpr("doc_id", "digest", "start AS first", "start AS last")


def _remove_repeats(texts: pa.Array, votes: pa.ListArray, window: int) -> list:
    """Merge each text's matching windows into maximal repeats and remove them."""
    words = Words.of(texts)
    text_idx, first, last, vote = _flatten_struct_lists(votes)
    vote_deltas = np.zeros(len(words) + 1, np.int32)
    np.add.at(vote_deltas, words.offsets[text_idx] + first, vote)
    np.subtract.at(vote_deltas, words.offsets[text_idx] + last + 1, vote)
    cum_starts = np.cumsum(np.cumsum(vote_deltas[:-1]) > 0)
    removed = (
        cum_starts
        > np.concatenate([np.zeros(window, np.int64), cum_starts])[: len(cum_starts)]
    )
    continues = np.concatenate([[False], removed[1:] & removed[:-1], [False]])[
        : len(words) + 1
    ]
    continues[words.offsets] = False
    starts = np.flatnonzero(removed & ~continues[:-1])
    stops = np.flatnonzero(removed & ~continues[1:]) + 1
    range_offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(range_offsets))
    ranges = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    n_removed = np.diff(lengths_to_offsets(removed)[words.offsets])
    return [
        words.counts,
        n_removed,
        to_list_array(range_offsets, ranges),
        words.joined(~removed).view("string"),
    ]
