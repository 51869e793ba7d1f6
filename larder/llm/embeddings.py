"""Near-duplicate detection for embeddings, using an exact pigeonhole similarity join.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2 - 2t. If
that budget is split proportionally across blocks of dimensions, at least one block must be within
its share, so no pair is missed. A rotation first spreads the variance evenly across the blocks.
Each block is then range-joined on a grid: a vector is assigned to its home cell and replicated to
the higher-numbered cells within its search radius. A candidate pair is counted only in the first
block that matches it, and is verified on the full vectors.

Skewed cells are split into tiles. Each tile returns link counts and a spanning forest, not pairs.
"""

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    forall,
    isnotnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from larder.llm.frames import (
    replicate_by_salt,
    assign_tiles,
    salt_column,
    with_salt,
    salt_bitmask,
    checkpoint_and_cleanup,
    with_lookup_fields,
)
from larder.llm.graph import connected_components, union_find
from larder.llm.words import expand_run_lengths

# Rounding tolerances for assigning a pair to a block (float64) and for candidate search (float32).
OWNERSHIP_TOLERANCE = 1e-9
SEARCH_TOLERANCE = 1e-5
POINTS_PER_BATCH = 2048
LEAF_SIZE = 160


def with_embedding_clusters(
    vectors: DataFrame,
    threshold: float = 0.9,
    block_size: int = 8,
    cell_rows: int = 8192,
    tile_rows: int = 32768,
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity is at least `threshold`, in double precision.

    Adds `n_links` (the number of other rows linked directly), `component_id` (the smallest `vec_id`
    in the connected component) and `kept`. The last three arguments only affect performance.

    Rows with a null id, or whose vector is null, empty, zero or contains null or non-finite values,
    are kept and have no links. Vectors of different dimensions are never linked. Duplicate rows
    are linked to each other, and rows with the same id share a component. Existing columns with
    the output names are overwritten. Empty input produces empty output.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    valid_vectors = with_salt(
        vectors.filter(is_valid).select("vec_id", "embedding"), "vec_id", "embedding"
    )
    distinct_vectors = valid_vectors.groupBy("embedding").agg(
        F.min("vec_id").cast("long").alias("id"),
        count("*").alias("copies"),
        salt_bitmask(),
    )
    distinct_vectors = checkpoint_and_cleanup(
        distinct_vectors.withColumn("digest", xxhash64("embedding"))
    )

    grid_bits = math.ceil(math.log2(max(distinct_vectors.count() / cell_rows, 2)))
    points = distinct_vectors.select("id", "digest", "copies", "embedding")
    cell_points = points.mapInArrow(
        partial(
            _assign_grid_cells,
            threshold=threshold,
            block_size=block_size,
            grid_bits=grid_bits,
        ),
        f"{points.schema.toDDL()}, block long, cell long, resident boolean",
    )
    cell_points = cell_points.withColumn(
        "cell", concat_ws("/", size("embedding"), "block", "cell")
    )
    tiles = assign_tiles(
        cell_points,
        "cell",
        chosen="resident",
        digest="digest",
        share=f"1 / {tile_rows}",
    )
    tile_results = checkpoint_and_cleanup(
        tiles.groupBy("cell", "tile").applyInArrow(
            lambda tile: _join_tile(tile, threshold, block_size),
            "id long, digest long, links long, root long",
        )
    )

    link_counts = tile_results.groupBy("id", "digest").agg(
        F.sum("links").alias("links")
    )
    components = connected_components(
        tile_results.select("id", "root").distinct()
    ).toDF("id", "component_id")
    cluster_lookup = distinct_vectors.join(
        link_counts.hint("merge"), ["id", "digest"], "left"
    )
    cluster_lookup = replicate_by_salt(
        cluster_lookup.join(components.hint("merge"), "id", "left")
    ).selectExpr(
        "struct(embedding, salt) AS key",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component_id, id) AS component_id",
    )

    def build_fields(match: Column) -> Column:
        component_id = coalesce(match.component_id, col("vec_id"))
        return struct(
            coalesce(match.n_links, lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )

    embedding = when(is_valid, col("embedding")).alias("embedding")
    return with_lookup_fields(
        vectors,
        struct(embedding, salt_column("vec_id", "embedding")),
        cluster_lookup,
        build_fields,
    )


def _to_matrix_with_norms(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length vectors to a float64 matrix and return it with its row norms.

    Float64 input is scaled exactly, by powers of two, so the norms do not overflow or underflow.
    """
    values = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    if values.dtype == np.float64:
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
    matrix = values.astype(np.float64, copy=False)
    return matrix, np.sqrt(np.vecdot(matrix, matrix))


def _rotation_matrix(num_dims: int, start: int, stop: int) -> np.ndarray:
    """Return columns `start:stop` of a fixed rotation (two Hartley transforms with random signs)."""
    axes = np.eye(stop - start, num_dims, start)
    for signs in np.random.RandomState(0).choice([-1, 1], (2, num_dims)):
        spectrum = np.fft.fft(axes, norm="ortho")
        axes = (spectrum.real - spectrum.imag) * signs
    return axes.T


def _split_dimensions(
    num_dims: int, block_size: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block boundaries and each block's squared-distance budget."""
    boundaries = np.linspace(0, num_dims, math.ceil(num_dims / block_size) + 1).astype(
        int
    )
    return boundaries, (2 - 2 * threshold) * np.diff(boundaries) / num_dims


def _assign_grid_cells(
    batches: Iterator[pa.RecordBatch], threshold: float, block_size: int, grid_bits: int
) -> Iterator[pa.RecordBatch]:
    """For each block, replicate every vector to its home cell and the nearby cells it probes."""
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for num_dims in np.unique(lengths).tolist():
            boundaries, budgets = _split_dimensions(num_dims, block_size, threshold)
            for chunk in pa.table(batch.filter(lengths == num_dims)).to_batches(
                POINTS_PER_BATCH
            ):
                matrix, norms = _to_matrix_with_norms(chunk["embedding"])
                for block, (bounds, budget) in enumerate(
                    zip(pairwise(boundaries), budgets)
                ):
                    coordinates = (
                        matrix @ _rotation_matrix(num_dims, *bounds) / norms[:, None]
                    )
                    rows, cells, is_resident = _cells(
                        coordinates, budget, grid_bits, num_dims**-0.5
                    )
                    cell_columns = [np.full(len(rows), block), cells, is_resident]
                    names = [*chunk.column_names, "block", "cell", "resident"]
                    yield pa.record_batch(
                        [*chunk.take(rows).columns, *cell_columns], names=names
                    )


def _cells(
    coordinates: np.ndarray, budget: float, grid_bits: int, stddev: float
) -> tuple:
    """Find each point's home cell and the higher-numbered cells within its search radius.

    The remaining squared-distance budget is reduced one axis at a time.
    """
    num_points, num_axes = coordinates.shape
    rows = np.arange(num_points)
    remaining_budget = np.full(num_points, budget + SEARCH_TOLERANCE)
    cells = home_cells = np.zeros(num_points, np.int64)
    for axis in range(min(num_axes, grid_bits)):
        num_bins = 2 ** len(range(axis, grid_bits, num_axes))
        quantiles = NormalDist(0, stddev).quantiles(num_bins)
        bin_edges = np.array([-math.inf, *quantiles, math.inf])
        home_cells = home_cells * num_bins + np.searchsorted(
            quantiles, coordinates[:, axis]
        )
        values = coordinates[rows, axis]
        radius = np.sqrt(remaining_budget)
        first_bin = np.searchsorted(quantiles, values - radius)
        parent, offset = expand_run_lengths(
            np.searchsorted(quantiles, values + radius) - first_bin + 1
        )
        bins = first_bin[parent] + offset
        values = values[parent]
        gap = np.maximum(bin_edges[bins] - values, values - bin_edges[bins + 1]).clip(
            min=0
        )
        rows = rows[parent]
        cells = cells[parent] * num_bins + bins
        remaining_budget = (remaining_budget[parent] - gap**2).clip(min=0)
    is_home_or_higher = cells >= home_cells[rows]
    return (
        rows[is_home_or_higher],
        cells[is_home_or_higher],
        (cells == home_cells[rows])[is_home_or_higher],
    )


def _find_pairs_in_radius(
    coordinates: np.ndarray, left: np.ndarray, right: np.ndarray, squared_radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (left, right) index pairs within `squared_radius`, in batches of bounded size.

    `coordinates` has one row per axis. The left points are split on their highest-variance axis, as
    in a k-d tree, and each half keeps only the right points within the radius of its bounding box.
    """
    if not (len(left) and len(right)):
        return
    left_points = coordinates.take(left, axis=1)
    right_points = coordinates.take(right, axis=1)
    gaps = right_points - right_points.clip(
        left_points.min(axis=1)[:, None], left_points.max(axis=1)[:, None]
    )
    right = right[np.einsum("ij,ij->j", gaps, gaps) <= squared_radius]
    if len(left) > LEAF_SIZE:
        for half in np.array_split(
            left[left_points[left_points.var(axis=1).argmax()].argsort()], 2
        ):
            yield from _find_pairs_in_radius(coordinates, half, right, squared_radius)
        return
    # Augment both matrices so that their product is the squared radius minus the squared distance.
    left_points = np.vstack(
        [
            2 * left_points,
            squared_radius - (left_points**2).sum(axis=0),
            np.full_like(left_points[0], -1),
        ]
    ).T
    for start in range(0, len(right), POINTS_PER_BATCH):
        right_points = coordinates.take(right[start : start + POINTS_PER_BATCH], axis=1)
        right_points = np.vstack(
            [right_points, np.ones_like(right_points[0]), (right_points**2).sum(axis=0)]
        )
        matches = np.flatnonzero(left_points @ right_points >= 0)
        for offset in range(0, len(matches), POINTS_PER_BATCH):
            a, b = np.divmod(
                matches[offset : offset + POINTS_PER_BATCH], right_points.shape[1]
            )
            yield left[a], right[start + b]


def _join_tile(tile: pa.Table, threshold: float, block_size: int) -> pa.Table:
    """Return the link count and component `root` of each vector linked in this tile and block."""
    matrix, norms = _to_matrix_with_norms(tile["embedding"].combine_chunks())
    unit_vectors = np.divide(
        matrix, norms[:, None], out=np.empty(matrix.shape, np.float32)
    )
    block = tile["block"][0].as_py()
    num_dims = matrix.shape[1]
    boundaries, budgets = _split_dimensions(num_dims, block_size, threshold)
    copies = tile["copies"].to_numpy()
    is_resident = tile["resident"].to_numpy()
    rank = np.lexsort([tile["digest"].to_numpy(), tile["id"].to_numpy()]).argsort()

    @lru_cache(16)
    def project_block(block_index: int) -> np.ndarray:
        return (
            matrix
            @ _rotation_matrix(
                num_dims, boundaries[block_index], boundaries[block_index + 1]
            )
            / norms[:, None]
        )

    def verify_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keep pairs that meet the threshold and fit this block's budget but no earlier block's."""
        for block_index in range(block + 1):
            diffs = project_block(block_index)[a] - project_block(block_index)[b]
            keep = (
                np.vecdot(diffs, diffs) <= budgets[block_index] + OWNERSHIP_TOLERANCE
            ) == (block_index == block)
            a, b = a[keep], b[keep]
            if not len(a):
                break
        is_similar = (
            np.vecdot(matrix[a], matrix[b]) / (norms[a] * norms[b]) >= threshold
        )
        return a[is_similar], b[is_similar]

    coordinates = project_block(block).T.astype(np.float32, order="C")
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for a, b in _find_pairs_in_radius(
        coordinates, left, right, float(budgets[block]) + SEARCH_TOLERANCE
    ):
        cosines = np.einsum(
            "ij,ij->i", unit_vectors.take(a, axis=0), unit_vectors.take(b, axis=0)
        )
        is_canonical_pair = ~is_resident[b] | (rank[a] < rank[b])
        if (
            is_candidate := is_canonical_pair
            & (cosines >= threshold - num_dims * SEARCH_TOLERANCE)
        ).any():
            a, b = verify_pairs(a[is_candidate], b[is_candidate])
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            labels = union_find(labels, a, b)
    result = tile.select(["id", "digest"]).append_column("links", pa.array(link_counts))
    return result.append_column("root", tile["id"].take(labels)).filter(link_counts > 0)
