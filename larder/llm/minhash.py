"""Near-duplicate document detection using one-permutation MinHash and LSH banding.

Each shingle is hashed once and assigned to one signature bin, which keeps its minimum hash. Each
empty bin is filled from a bin chosen by its own hash sequence (Shrivastava, "Optimal
densification", 2017). Documents that agree on a band of bins share a bucket. Candidate pairs form
a star: each document is compared only with the bucket's centre, so a bucket of n documents costs
n - 1 comparisons. Every edge is verified against the full shingle sets.

A star misses edges between members that are not both connected to the centre. When a bucket still
spans several clusters, members outside the centre's cluster are therefore resolved exactly. Most
are pruned because too few of their shingles occur in any other cluster. The rest are compared with
the cluster in tiles of bounded size, each returning a spanning forest rather than all pairs.
"""

from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    inline,
    struct,
)

from larder.llm.frames import (
    document_key,
    assign_tiles,
    salted_join,
    pack_passthrough_columns,
    with_salt,
    salt_bitmask,
    checkpoint_and_cleanup,
    make_text_udf,
    unpack_passthrough_columns,
    with_struct_fields,
    with_lookup_fields,
    with_group_aggregates,
)
from larder.llm.graph import connected_components, union_find
from larder.llm.words import (
    RollingHashes,
    Words,
    to_list_array,
    lengths_to_offsets,
    splitmix64,
    expand_run_lengths,
)

EMPTY_BIN = np.iinfo(np.uint64).max
PROBES_PER_BATCH = 8
# Approximate limits on the number of documents and shingles on each side of a tile.
TILE_DOCUMENTS = 1024
TILE_SHINGLES = 1 << 19
SHINGLES_PER_BATCH = 2048


def with_near_duplicate_clusters(documents: DataFrame, **options) -> DataFrame:
    """Add `n_shingles`, `component_id` and `kept` from `cluster_near_duplicates` to every row.

    Duplicate rows are preserved, existing output columns are overwritten, and empty input produces
    empty output. Null and empty texts have no shingles and are kept, as are rows with a null id.
    """
    clusters = cluster_near_duplicates(documents, **options)
    return with_lookup_fields(documents, document_key(), clusters, lambda row: row)


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the kept rows unchanged. Among rows with the same id and text, keep the minimum row."""
    duplicates = cluster_near_duplicates(documents, **options).filter("NOT kept")
    # Group by the join key so the aggregation and the join share one shuffle of the texts.
    grouped = pack_passthrough_columns(documents).groupBy(document_key().alias("key"))
    unique_documents = grouped.agg(F.min(struct("text", "rest")).alias("row"))
    return unpack_passthrough_columns(
        unique_documents.join(duplicates.hint("merge"), "key", "anti").select("row.*"),
        documents,
    )


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_bins: int = 6,
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the cluster's minimum id) and `kept` per document `key`.

    Two documents are connected if the Jaccard similarity of their word shingles, after ASCII
    lowercasing, is at least `threshold`. With the default bands, a pair with similarity exactly
    0.8 has about a 1 in 17,000 chance of sharing no bucket. A text shorter than `shingle_words`
    words forms a single shingle.

    Texts with no words, null texts and rows with a null id never match and are always kept. Rows
    with the same id, including duplicate rows, belong to the same cluster.
    """
    min_similarity = Fraction(str(threshold))
    texts = documents.select(document_key().alias("key"), "text")
    sketch_udf = make_text_udf(
        partial(
            _compute_sketches,
            shingle_words=shingle_words,
            bands=bands,
            band_bins=band_bins,
        ),
        "size long, sum long, other_sum long, buckets array<long>",
    )
    sketches = checkpoint_and_cleanup(
        with_struct_fields(texts, sketch_udf("text")).drop("text")
    )

    eligible_sketches = with_salt(
        sketches.filter("size > 0 AND key.doc_id IS NOT NULL"), "key"
    )
    distinct_sketches = checkpoint_and_cleanup(
        eligible_sketches.groupBy("sum", "other_sum", "size").agg(
            F.min("key").alias("node"),
            first("buckets").alias("buckets"),
            F.count("*").alias("copies"),
            salt_bitmask(),
        )
    )
    duplicate_sketches = distinct_sketches.filter("copies > 1").select(
        "sum", "other_sum", "node", "salts"
    )
    exact_match_edges = salted_join(
        eligible_sketches, duplicate_sketches, "sum", "other_sum"
    ).select("key.doc_id", "node.doc_id")

    members = _bucket_members(distinct_sketches)
    shingle_udf = make_text_udf(
        partial(_shingle_lists, size=shingle_words), "shingles array<long>"
    )
    candidate_texts = texts.toDF("node", "text").join(
        members.hint("merge"), "node", "semi"
    )
    shingle_sets = checkpoint_and_cleanup(
        with_struct_fields(
            candidate_texts.dropDuplicates(["node"]), shingle_udf("text")
        ).drop("text")
    )
    edges = checkpoint_and_cleanup(
        _verify_candidates(_star_candidate_pairs(members), shingle_sets, min_similarity)
    )
    unresolved = _find_unresolved_members(
        members, shingle_sets, connected_components(edges), min_similarity
    )
    clusters = connected_components(
        exact_match_edges.union(edges).union(
            _find_missed_edges(unresolved, shingle_sets, min_similarity)
        )
    )

    shingle_counts = sketches.select("key", "size").distinct()
    clustered = shingle_counts.join(
        clusters.hint("merge"), expr("key.doc_id = vertex"), "left"
    )
    return clustered.selectExpr(
        "key",
        "size AS n_shingles",
        "coalesce(component_id, key.doc_id) AS component_id",
        "coalesce(component_id = key.doc_id, true) AS kept",
    )


def _bucket_members(distinct_sketches: DataFrame) -> DataFrame:
    """Return nodes that share buckets, with those `buckets` and the sum of their sizes as `pull`."""
    memberships = distinct_sketches.select(
        "node", "size", explode("buckets").alias("bucket")
    )
    collisions = with_group_aggregates(
        memberships, "bucket", "count(*) AS crowd", spread_by="node", having="crowd > 1"
    )
    aggregates = F.sum("crowd").alias("pull"), collect_list("bucket").alias("buckets")
    return checkpoint_and_cleanup(collisions.groupBy("node", "size").agg(*aggregates))


def _star_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre: the node with most collisions, the likeliest match."""
    memberships = members.select("node", "pull", explode("buckets").alias("bucket"))
    centre_expr = "max(struct(pull, node)).node AS centre"
    pairs = with_group_aggregates(memberships, "bucket", centre_expr, spread_by="node")
    return pairs.filter("node != centre").select("centre", "node").distinct()


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the ids of (centre, node) pairs whose full shingle sets meet the Jaccard threshold."""
    candidates = checkpoint_and_cleanup(with_salt(candidates, "node"))
    centres = candidates.groupBy("centre").agg(salt_bitmask())
    centres = centres.join(
        shingle_sets.toDF("centre", "theirs").hint("merge"), "centre"
    )
    pairs = salted_join(candidates, centres, "centre").join(
        shingle_sets.hint("merge"), "node"
    )
    overlap = F.size(array_intersect("shingles", "theirs")).cast("long")
    is_similar = _meets_jaccard_threshold(
        min_similarity, overlap, F.size("shingles").cast("long") + F.size("theirs")
    )
    return pairs.filter(is_similar).select("centre.doc_id", "node.doc_id")


def _meets_jaccard_threshold(
    min_similarity: Fraction,
    overlap: Column | np.ndarray,
    total_size: Column | np.ndarray,
):
    """Check overlap / (total_size - overlap) >= `min_similarity` using integer arithmetic."""
    numerator, denominator = min_similarity.as_integer_ratio()
    return overlap * (numerator + denominator) >= total_size * numerator


def _find_unresolved_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    clusters: DataFrame,
    min_similarity: Fraction,
) -> DataFrame:
    """Return members that could still connect two clusters, keyed by each bucket's `main` cluster."""
    labelled = members.join(
        clusters.hint("merge"), expr("node.doc_id = vertex"), "left"
    )
    labelled = checkpoint_and_cleanup(
        labelled.withColumn("class", coalesce("component_id", "node.doc_id"))
    )
    multi_cluster_buckets = with_group_aggregates(
        labelled.select(
            "node", "size", "pull", "class", explode("buckets").alias("bucket")
        ),
        "bucket",
        "max(struct(pull, node, class)).class AS main",
        "min(size) AS smallest",
        "min(class) != max(class) AS divided",
        spread_by="node",
        having="divided",
    )
    bucket_stats = collect_list(struct("bucket", "main", "smallest")).alias("places")
    unresolved = checkpoint_and_cleanup(
        multi_cluster_buckets.groupBy("node", "size", "class").agg(bucket_stats)
    )
    candidates = unresolved.join(
        _count_cross_cluster_shingles(unresolved, shingle_sets).hint("merge"), "node"
    )
    candidates = candidates.select("node", "size", "class", "foreign", inline("places"))
    best_case_total_size = candidates.size + greatest("smallest", "foreign")
    candidates = candidates.filter(
        _meets_jaccard_threshold(
            min_similarity, candidates.foreign, best_case_total_size
        )
    )
    return checkpoint_and_cleanup(
        candidates.select("main", "node", "size", "class").distinct()
    )


def _find_missed_edges(
    unresolved: DataFrame, shingle_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return enough edges to merge all clusters that have similar unresolved members."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        left = tile.filter(tile["is_left"])
        right = tile.filter(tile["is_right"])
        total_sizes = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
        left_rows, right_rows = np.nonzero(
            _meets_jaccard_threshold(
                min_similarity, _intersection_sizes(left, right), total_sizes
            )
        )
        cluster_ids = np.unique(tile["class"].to_numpy())
        endpoints = np.searchsorted(
            cluster_ids,
            [
                left["class"].to_numpy()[left_rows],
                right["class"].to_numpy()[right_rows],
            ],
        )
        roots = cluster_ids[union_find(np.arange(len(cluster_ids)), *endpoints)]
        return pa.table({"class": cluster_ids, "root": roots})

    tile_fraction = f"greatest(1 / {TILE_DOCUMENTS}, size / {TILE_SHINGLES})"
    tiles = assign_tiles(
        unresolved,
        "main",
        "class != main",
        digest="xxhash64(node)",
        share=tile_fraction,
    )
    tile_groups = tiles.join(shingle_sets.hint("merge"), "node").groupBy("main", "tile")
    return tile_groups.applyInArrow(build_spanning_forest, "class long, root long")


def _intersection_sizes(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Count the shingles shared by each (left, right) pair by multiplying indicator matrices."""
    shingles = [pc.list_flatten(side["shingles"]).to_numpy() for side in (left, right)]
    row_indices = [
        expand_run_lengths(side["size"].to_numpy())[0] for side in (left, right)
    ]
    shared_shingles = pa.array(np.intersect1d(*shingles))
    column_indices = [
        pc.index_in(hashes, value_set=shared_shingles).fill_null(-1).to_numpy()
        for hashes in shingles
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), SHINGLES_PER_BATCH):
        batch_size = min(SHINGLES_PER_BATCH, len(shared_shingles) - start)
        matrices = [
            np.zeros((n_sets, batch_size), np.float32) for n_sets in overlaps.shape
        ]
        for matrix, rows, columns in zip(matrices, row_indices, column_indices):
            in_batch = (columns >= start) & (columns < start + batch_size)
            matrix[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _count_cross_cluster_shingles(
    nodes: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Count each node's shingles found in other clusters, an upper bound on cross-cluster overlap."""
    labelled_sets = shingle_sets.join(
        nodes.select("node", "class").hint("merge"), "node"
    )
    cross_cluster_shingles = with_group_aggregates(
        labelled_sets.select("node", "class", explode("shingles").alias("shingle")),
        "shingle",
        "min(class) != max(class) AS divided",
        spread_by="node",
        having="divided",
    )
    return cross_cluster_shingles.groupBy("node").agg(F.count("*").alias("foreign"))


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, plus per-text offsets."""
    words = Words.of(texts, lower=True)
    shingle_lengths = np.minimum(words.counts, size)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    text_indices, positions = expand_run_lengths(shingle_counts)
    starts = words.offsets[text_indices] + positions
    hashes = RollingHashes(words.hashes()).between(
        starts, starts + shingle_lengths[text_indices]
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = positions == 0
    is_first[1:] |= hashes[1:] != hashes[:-1]
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def _shingle_lists(texts: pa.Array, size: int) -> list:
    hashes, offsets = _shingle_sets(texts, size)
    return [to_list_array(offsets, hashes.view(np.int64))]


def _compute_sketches(
    texts: pa.Array, shingle_words: int, bands: int, band_bins: int
) -> list:
    """Compute each text's shingle set size, 128-bit set fingerprint (two sums) and LSH buckets."""
    hashes, offsets = _shingle_sets(texts, shingle_words)
    hash_sums = [
        np.diff(lengths_to_offsets(h.view(np.int64))[offsets])
        for h in (hashes, splitmix64(hashes))
    ]
    n_bins = bands * band_bins
    bin_hashes = splitmix64(
        compute_signatures(hashes, offsets, n_bins) + np.arange(n_bins, dtype=np.uint64)
    )
    buckets = bin_hashes.reshape(-1, band_bins).sum(axis=1).view(np.int64)
    return [
        np.diff(offsets),
        *hash_sums,
        to_list_array(np.arange(len(texts) + 1) * bands, buckets),
    ]


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a densified one-permutation MinHash signature for each set delimited by `offsets`."""
    set_sizes = np.diff(offsets)
    signatures = np.full((len(set_sizes), n_bins), EMPTY_BIN)
    flat_indices = np.repeat(
        np.arange(len(set_sizes)) * n_bins, set_sizes
    ) + _bin_index(hashes, n_bins)
    np.minimum.at(signatures.reshape(-1), flat_indices, hashes)
    is_filled = signatures != EMPTY_BIN
    rows, empty_bins = np.nonzero(~is_filled & (set_sizes > 0)[:, None])
    for probe_start in count(1, n_bins * PROBES_PER_BATCH):
        if not len(rows):
            return signatures
        probe_ids = np.arange(
            probe_start, probe_start + n_bins * PROBES_PER_BATCH, dtype=np.uint64
        )
        probed_bins = _bin_index(splitmix64(probe_ids), n_bins).reshape(n_bins, -1)[
            empty_bins
        ]
        hits = is_filled[rows[:, None], probed_bins]
        has_hit = hits.any(axis=1)
        source_bins = probed_bins[has_hit, hits[has_hit].argmax(axis=1)]
        signatures[rows[has_hit], empty_bins[has_hit]] = signatures[
            rows[has_hit], source_bins
        ]
        rows = rows[~has_hit]
        empty_bins = empty_bins[~has_hit]


def _bin_index(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> 32) * n_bins >> 32).view(np.int64)
