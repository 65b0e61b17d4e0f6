"""Distributed connected components using local contraction and pointer jumping."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyard.functions.names import named_sql_exprs
from tallyard.operators.arrays import group_by_partition_id
from tallyard.operators.joins import lookup_join
from tallyard.runtime.staging import stage

EDGE_SCHEMA = "node long, root long"
EDGES_PER_SHARD = 1 << 20


def connected_components(
    edges: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Root nodes get no output row, and edges with a null endpoint are ignored. Edges are first
    contracted to star graphs in shards of about ``edges_per_shard``; this does not affect results.

    Every edge then points from its larger id to its smaller one, and a node's parent is its
    smallest target. Each iteration redirects the node's parent edge to its grandparent, and moves
    its other edges to their endpoints' parents. The edge count never grows, and path lengths halve.
    """
    next_edges = _contract_edges(
        edges.toDF("node", "root").where("node != root"), edges_per_shard
    )
    while True:
        current_edges = stage(next_edges)
        endpoints = current_edges.selectExpr(
            "inline(array(struct(node, root), struct(root AS node, NULL AS root)))"
        )
        nodes = endpoints.groupBy("node").agg(
            *named_sql_exprs(least="min(root)", degree="count(*)")
        )
        children = nodes.where("least IS NOT NULL")
        if not children.where("degree > 1").count():
            return current_edges
        children = stage(children)
        target_parents = children.toDF("root", "ahead", "root_degree")
        joined = lookup_join(current_edges, children, "node", key_rows="degree")
        joined = lookup_join(joined, target_parents, "root", key_rows="root_degree")
        next_edges = _canonicalize_edges(
            joined.selectExpr(
                "if(root = least, node, least) AS a", "coalesce(ahead, root) AS b"
            )
        )


def stars(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Map each non-root id to the smallest id in its component.

    ``ids`` must be sorted. ``left`` and ``right`` are edge endpoints, given as indices into it.
    """
    parent = np.arange(len(ids))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    non_root = ids != ids[parent]
    return pa.table({"node": ids[non_root], "root": ids[parent[non_root]]})


def _contract_edges(edges: DataFrame, edges_per_shard: int) -> DataFrame:
    """Contract edges locally, preserving components without increasing the edge count.

    A high-degree node sends only one edge per batch to its shard, which limits skew.
    """

    def contract(edge_table: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [column.to_numpy() for column in edge_table.columns], dtype=np.int64
        )
        ids, indices = np.unique(endpoints, return_inverse=True)
        return stars(ids, *np.split(indices, 2))

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from contract(pa.table(batch)).to_batches()

    # Stage first: edges often come from a Python UDF, and a second one in the same task would
    # double the number of Python workers.
    staged = stage(edges)
    n_shards = max(math.ceil(staged.count() / edges_per_shard), 1)
    contracted = staged.mapInArrow(contract_batches, EDGE_SCHEMA)
    sharded = contracted.withColumn(
        "shard", expr(f"int(pmod(xxhash64(node), {n_shards}))")
    )
    return group_by_partition_id(sharded, "shard", n_shards).applyInArrow(
        lambda shard: contract(shard.drop_columns("shard")), EDGE_SCHEMA
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
