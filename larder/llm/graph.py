"""Connected components of linked rows, labelled by their smallest id.

Edges are partitioned into blocks of bounded size, and each task finds the components of its block.
These local components are contracted, and the remaining graph is solved recursively. Each round
merges vertices in a new pseudo-random order, so even a long path shrinks by a constant fraction.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from larder.llm.frames import checkpoint_and_cleanup, with_group_aggregates
from larder.llm.words import splitmix64
from larder.operators.lookup import Lookup

BLOCK_EDGES = 500_000


def connected_components(
    edges: DataFrame, block_edges: int = BLOCK_EDGES, depth: int = 0
) -> DataFrame:
    """Return each `vertex` linked to another, with its smallest reachable id as `component_id`."""
    edges = checkpoint_and_cleanup(edges.toDF("a", "b").filter("a != b"))
    num_partitions = math.ceil(edges.count() / block_edges)
    schema = "vertex long, component_id long"
    if num_partitions <= 1:
        return checkpoint_and_cleanup(
            edges.coalesce(1).mapInArrow(_label_local_components, schema)
        )
    partitioned_edges = edges.repartition(num_partitions, "a", "b")
    local_labels = partitioned_edges.mapInArrow(
        partial(_label_local_components, shuffle=depth), schema
    )
    roots = checkpoint_and_cleanup(
        local_labels.groupBy("vertex").agg(F.min("component_id").alias("root"))
    )
    labelled = with_group_aggregates(
        roots, "root", "min(vertex) AS component_id", spread_by="vertex"
    )
    mapping = checkpoint_and_cleanup(labelled.drop("root"))
    contracted = _relabel_vertices(
        checkpoint_and_cleanup(_relabel_vertices(edges, "a", mapping)), "b", mapping
    )
    remaining_edges = contracted.selectExpr("least(a, b)", "greatest(a, b)").distinct()
    return checkpoint_and_cleanup(
        _relabel_vertices(
            mapping,
            "component_id",
            connected_components(remaining_edges, block_edges, depth + 1),
        )
    )


def union_find(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges (a, b) into a copy of `labels`, which maps each index to its component's minimum."""
    labels = labels.copy()
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents := labels[labels], labels):
            labels = parents
    return labels


def _label_local_components(
    batches: Iterator[pa.RecordBatch], shuffle: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Label each vertex in a partition with the smallest id in its local component.

    If `shuffle` is set, it seeds a pseudo-random ranking and the smallest rank is used instead.
    """
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        vertices, vertex_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        labels = union_find(np.arange(len(vertices)), *vertex_indices.reshape(2, -1))
        ranks = vertices.copy()
        if shuffle is not None:
            ranks = splitmix64(splitmix64(ranks.view(np.uint64)) + shuffle).view(
                np.int64
            )
            np.minimum.at(ranks, labels, ranks.copy())
        yield pa.record_batch({"vertex": vertices, "component_id": ranks[labels]})


def _relabel_vertices(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each vertex in `column` with its component id from `mapping`, if it has one."""
    lookup = Lookup(
        mapping.selectExpr(f"vertex AS {column}", "component_id AS renamed"), column
    )
    relabelled = lookup.joined_to(rows, "left").withColumn(
        column, coalesce("renamed", column)
    )
    return relabelled.select(*rows.columns)
