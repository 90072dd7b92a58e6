"""Connected components of a graph with ``bigint`` node IDs.

Each task contracts its edges to one root per local component. Nodes shared between tasks link those
roots, giving a much smaller graph with the same components, and this repeats until no edges remain.
Long chains and high-degree nodes therefore take a few iterations rather than one per hop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from beatledger.operators.joins import broadcast_or_salted_join
from beatledger.scratch import materialize

# Approximate maximum number of edges a task buffers at a time, to bound its memory use.
EDGES_PER_CHUNK = 2_000_000

_Batches = Iterator[pa.RecordBatch]


def make_root_finder(edges_per_chunk: int) -> Callable[[_Batches], _Batches]:
    """Return a ``mapInArrow`` function that maps edges to (node, smallest node of its local component)."""

    def find_chunk_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, indexes = np.unique(endpoints, return_inverse=True)
        sources, targets = indexes.reshape(2, -1)
        root = np.arange(len(nodes))
        while len(sources):
            np.minimum.at(
                root, np.maximum(sources, targets), np.minimum(sources, targets)
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[sources] != root[targets]
            sources = root[sources[roots_differ]]
            targets = root[targets[roots_differ]]
        return pa.record_batch([nodes, nodes[root]], names=["node", "root"])

    def find_roots(batches: _Batches) -> _Batches:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            n_edges += batch.num_rows
            if n_edges >= edges_per_chunk:
                yield find_chunk_roots(chunk)
                chunk, n_edges = [], 0
        if n_edges:
            yield find_chunk_roots(chunk)

    return find_roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge with its ``component``, the smallest node ID connected to it.

    ``edges`` must have two non-null columns. Edge direction, duplicate edges and self-loops are ignored.
    """

    def find_local_roots(pairs: DataFrame) -> DataFrame:
        return materialize(
            pairs.mapInArrow(
                make_root_finder(EDGES_PER_CHUNK), "node bigint, root bigint"
            )
        )

    # Contract edges map-side first, so that dense graphs are never materialized or shuffled.
    edges = (
        find_local_roots(edges.toDF("a", "b").filter("a != b"))
        .filter("node != root")
        .toDF("a", "b")
    )
    levels = []
    while not edges.isEmpty():
        # Sorting co-locates a node's edges while letting those of a high-degree node span several partitions.
        roots = find_local_roots(
            edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").orderBy("a", "b")
        )
        parents = materialize(
            roots.groupBy("node").agg(
                F.min("root").alias("component"), F.max("root").alias("other_root")
            )
        )
        levels.append(parents.select("node", "component"))
        boundary_nodes = parents.filter("component != other_root").select(
            "node", "component"
        )
        if boundary_nodes.isEmpty():
            break
        root_edges = (
            roots.hint("merge").join(boundary_nodes, "node").filter("root != component")
        )
        edges = materialize(
            root_edges.select("root", "component").toDF("a", "b").distinct()
        )

    if not levels:
        return edges.toDF("node", "component")
    components = levels.pop()
    while levels:
        merged = broadcast_or_salted_join(
            levels.pop(), components.toDF("component", "merged"), ["component"], "left"
        )
        components = materialize(
            merged.select("node", coalesce("merged", "component").alias("component"))
        )
    return components
