"""Connected components by randomised contraction.

In each iteration every vertex merges into its minimum neighbour under a new pseudo-random
ordering. The graph shrinks by a constant fraction each time, so even a long path takes O(log n)
iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from larder.operators.lookup import Lookup
from larder.session import materialize


def with_connected_components(
    vertices: DataFrame, vertex_col: str, edges: DataFrame
) -> DataFrame:
    """Add a `component` label that two vertices share if and only if they are connected.

    `edges` is an undirected edge list with two vertex columns. The label is one of the vertices.
    """
    labelled = vertices.withColumn("component", col(vertex_col))
    remaining_edges = materialize(edges.toDF("a", "b").filter("a != b"))
    for iteration in count():
        if remaining_edges.isEmpty():
            break
        targets = Lookup(_find_merge_targets(remaining_edges, iteration), "_vertex")
        labelled = _relabel_vertices(labelled, "component", targets)
        contracted = _relabel_vertices(
            _relabel_vertices(remaining_edges, "a", targets), "b", targets
        ).filter("a != b")
        undirected = contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        remaining_edges = materialize(undirected.distinct())
    return labelled


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each vertex to the lowest-hashing of itself and its neighbours for this iteration."""
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (_vertex, neighbour)"
    )
    min_neighbour = (
        f"min(struct(xxhash64({iteration}, neighbour), neighbour)).neighbour"
    )
    return neighbours.groupBy("_vertex").agg(expr(f"{min_neighbour} AS _merged_into"))


def _relabel_vertices(df: DataFrame, column: str, merge_targets: Lookup) -> DataFrame:
    return (
        merge_targets.joined_to_derived(df.withColumn("_vertex", col(column)), "left")
        .withColumn(column, coalesce("_merged_into", column))
        .drop(*merge_targets.rows.columns)
    )
