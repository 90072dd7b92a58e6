"""Connected components by randomised contraction, using only DataFrame operations.

In each pass, every node points to the node with the smallest hash among itself and its neighbours, and is then
replaced by the node reached after a few pointer jumps. This preserves the components and removes a constant
fraction of the nodes, so even long chains take O(log n) passes, and dense components take one or two.

The final passes process very little data but would still incur job overhead, so once the graph is small enough,
many steps run in a single pass over arrays. The first pass, over the full graph, is always distributed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    dense_rank,
    equal_null,
    explode,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from beatledger.scratch import materialize_parquet

# A graph contracted to at most this many edges is processed in a single task.
MAX_SINGLE_TASK_EDGES = 200_000

_POINTER_JUMPS = 4
_SINGLE_TASK_STEPS = 12


def _remap_labels(labels: DataFrame, further: DataFrame) -> DataFrame:
    joined_df = labels.join(further.toDF("component", "next"), "component", "left")
    return joined_df.select("node", coalesce("next", "component").alias("component"))


def merge_labels(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Remap the (``node``, ``component``) pairs in ``old_labels`` through ``new_labels`` and add any new nodes."""
    return materialize_parquet(
        _remap_labels(old_labels, new_labels).union(
            new_labels.join(old_labels, "node", "left_anti")
        )
    )


def _contract_with_joins(edges: DataFrame, seed: int) -> DataFrame:
    """Run one distributed contraction pass, mapping each node to a representative in the same component."""
    neighbours = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, other)")
    min_hash_node = min_by("other", xxhash64("other", lit(seed)))
    pointers = materialize_parquet(
        neighbours.groupBy("node").agg(min_hash_node.alias("component"))
    )
    return reduce(_remap_labels, [pointers] * _POINTER_JUMPS)


def _hook_and_compress(pointers: Column, edges: Column) -> Column:
    """Hook the larger parent of each edge's endpoints to the smaller one, then apply path compression."""

    def get_parents(edge: Column) -> tuple[Column, Column]:
        return get(pointers, edge["a"]), get(pointers, edge["b"])

    def pack_pointer(node: Column, parent: Column) -> Column:
        return shiftleft(node.cast("bigint"), 32) + parent

    def select_min_parents(candidates: Column) -> Column:
        def is_first_for_node(packed: Column, index: Column) -> Column:
            return ~shiftright(packed, 32).eqNullSafe(
                shiftright(get(candidates, index - 1), 32)
            )

        return transform(
            F.filter(candidates, is_first_for_node),
            lambda packed: (packed % 2**32).cast("int"),
        )

    def compress_paths(parents: Column, _: Column) -> Column:
        return transform(parents, lambda parent: get(parents, parent))

    current = transform(pointers, lambda parent, node: pack_pointer(node, parent))
    proposed = transform(
        edges,
        lambda edge: pack_pointer(
            greatest(*get_parents(edge)), least(*get_parents(edge))
        ),
    )
    # Wrap the candidates in a single-element array so they are sorted once rather than on every reference.
    hooked = transform(
        array(sort_array(concat(current, proposed))), select_min_parents
    )[0]
    converged = forall(edges, lambda edge: equal_null(*get_parents(edge)))
    return when(converged, pointers).otherwise(
        aggregate(lit([0] * _POINTER_JUMPS), hooked, compress_paths)
    )


def _contract_in_single_task(edges: DataFrame) -> DataFrame:
    """Map nodes to representatives like :func:`_contract_with_joins`, but in a single task.

    Nodes are numbered from 0 so that pointers are array indices.
    """
    node_index = (
        dense_rank().over(Window.partitionBy(spark_partition_id()).orderBy("node")) - 1
    )
    endpoints = (
        edges.coalesce(1)
        .withColumn("node", explode(array("a", "b")))
        .withColumn("number", node_index)
    )
    indexed_edges = endpoints.groupBy("a", "b").agg(
        struct(F.min("number").alias("a"), F.max("number").alias("b")).alias("link")
    )
    nodes = sort_array(array_union(collect_list("a"), collect_list("b")))
    graph_df = indexed_edges.agg(
        nodes.alias("nodes"), collect_list("link").alias("links")
    )
    initial_pointers = transform("nodes", lambda _, index: index)
    pointers = aggregate(
        lit([0] * _SINGLE_TASK_STEPS),
        initial_pointers,
        lambda acc, _: _hook_and_compress(acc, col("links")),
    )
    labelled_df = graph_df.withColumn(
        "labels", transform(pointers, lambda parent: get("nodes", parent))
    )
    return labelled_df.select(inline(arrays_zip("nodes", "labels"))).toDF(
        "node", "component"
    )


def contract_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, a representative node id.

    ``edges`` must have two non-null ``bigint`` columns. All joins are between materialized tables, so adaptive
    query execution can split the skewed partitions caused by high-degree nodes.
    """
    edges = materialize_parquet(edges.toDF("a", "b").filter("a != b"))
    pass_labels = []
    while num_edges := edges.count():
        use_single_task = pass_labels and num_edges <= MAX_SINGLE_TASK_EDGES
        labels = materialize_parquet(
            _contract_in_single_task(edges)
            if use_single_task
            else _contract_with_joins(edges, len(pass_labels))
        )
        pass_labels.append(labels)
        a_labels = labels.toDF("a", "one").hint("merge")
        b_labels = labels.toDF("b", "other").hint("merge")
        contracted_edges = (
            edges.join(a_labels, "a").join(b_labels, "b").filter("one != other")
        )
        edges = materialize_parquet(
            contracted_edges.select(least("one", "other"), greatest("one", "other"))
            .toDF("a", "b")
            .distinct()
        )
    if not pass_labels:
        return edges.toDF("node", "component")
    # Compose the labels in reverse pass order so each table is joined once, with the largest ones last.
    return reduce(
        lambda acc, earlier_labels: materialize_parquet(
            _remap_labels(earlier_labels, acc)
        ),
        reversed(pass_labels),
    )
