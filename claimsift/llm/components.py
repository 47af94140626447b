"""Compute the connected components of a graph from an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from claimsift.llm.frames import stored
from claimsift.sources.scratch import force_shuffle_join

# Once the contracted graph has at most this many edges (about 16 MB), it is solved in one task.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in columns ``a`` and ``b`` with its ``component``, a representative node.

    The graph is contracted until it fits in one task. Each iteration maps every node to the
    neighbour, itself included, with the lowest hash. This shrinks any graph by a constant factor in
    expectation, so even a long chain needs only O(log n) iterations (Bögeholz, Brand and Todor,
    ICDE 2020). A node's neighbours are only aggregated, never collected into a list.
    """
    edges = stored(edges.select("a", "b"))
    mappings = []
    while edges.count() > edges_per_task:
        mapping = stored(_min_neighbour_labels(edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = relabel_nodes(
            relabel_nodes(edges, mapping, "a"), mapping, "b"
        ).filter("a != b")
        edges = stored(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    labels = stored(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "node long, component long"
        )
    )
    for mapping in reversed(mappings):
        labels = stored(relabel_nodes(mapping, labels, "component"))
    return labels


def relabel_nodes(df: DataFrame, labels: DataFrame, node_col: str) -> DataFrame:
    """Replace each node in ``node_col`` with its component. Unlabelled nodes are left unchanged."""
    lookup = labels.select(col("node").alias(node_col), col("component").alias("label"))
    joined = df.join(force_shuffle_join(lookup), node_col, "left")
    return joined.withColumn(node_col, coalesce("label", node_col)).drop("label")


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("a", "b")
    node_edges = edges.select(endpoints.alias("ends"), explode(endpoints).alias("node"))
    neighbours = node_edges.select("node", explode("ends").alias("near"))
    min_neighbour = min_by("near", xxhash64(lit(seed), "near"))
    return neighbours.groupBy("node").agg(min_neighbour.alias("component"))


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find: hook each root to its smallest neighbour and compress paths until converged."""
    edge_arrays = [np.column_stack(batch.columns) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    parent = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
