"""Connected components using large-star/small-star (Kiveris et al., 2014), accelerated by per-partition union-find."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges as two bigint columns.

    Roots have no row of their own. Before each large-star/small-star round, the edges are repartitioned
    evenly, about ``edges_per_task`` per task, and each partition is contracted to stars. No step collects
    a node's adjacency list, and every step is materialized in the shared scratch folder.
    """
    edges = materialize(_orient_edges(edges))
    while True:
        n_partitions = math.ceil(edges.count() / edges_per_task)
        if not n_partitions:
            return edges
        stars = edges.repartition(n_partitions).mapInArrow(
            _contract_partition, edges.schema
        )
        edges = materialize(stars.distinct())
        if _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(materialize(_large_star(edges))))


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller candidate ``root``, dropping self-loops and duplicates."""
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    return oriented.filter("node != root").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = lookup_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "node",
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    return _orient_edges(
        lookup_join(edges, min_neighbours, ["node"], "root")
        .select("root", "lowest")
        .union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a child and a root."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, has_root, is_root)"
    )
    return (
        roles.groupBy("node")
        .agg(F.expr("sum(has_root) + max(is_root) AS roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges to stars. The result is independent of edge order, so task retries are safe."""
    if buffered := list(batches):
        yield _union_find(pa.concat_batches(buffered))


def _union_find(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run vectorized union-find: attach each edge's larger root to the smaller one, then compress paths."""
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    left, right = endpoints.reshape(2, -1)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})
