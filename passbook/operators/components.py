"""Connected components of a graph given as an edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), which needs a roughly logarithmic number of iterations regardless of path length and never
increases the edge count. Before each iteration, every task also applies path compression within its own batches of
edges, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from passbook.operators.groups import OrderedGroups
from passbook.sources.scratch import IterationCheckpointer

# Maximum number of edges that a task holds in memory at a time.
MAX_EDGES_IN_MEMORY = 1_000_000


def label_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` with its ``component``, the lowest node connected to it. That root node is omitted.

    ``edges`` has two bigint columns, ``high`` and ``low``, with ``high >= low``.
    """

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += len(batch)
            if edge_count >= edges_in_memory:
                yield from _contract_local_components(
                    pa.Table.from_batches(buffer), edges_in_memory
                )
                buffer, edge_count = [], 0
        if buffer:
            yield from _contract_local_components(
                pa.Table.from_batches(buffer), edges_in_memory
            )

    checkpointer = IterationCheckpointer("edges")
    edges = checkpointer.advance(edges.filter("high != low").select("high", "low"))
    # Larger partitions allow more path compression. The edge count never grows, so counting once is enough.
    num_partitions = edges.count() // MAX_EDGES_IN_MEMORY + 1
    while True:
        edges = checkpointer.advance(
            edges.repartition(num_partitions).mapInArrow(
                compress_paths, "high bigint, low bigint"
            )
        )
        if _is_star_forest(edges):
            return edges.selectExpr("high AS node", "low AS component").distinct()
        edges = _small_star(checkpointer.advance(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's higher neighbours to the lowest of itself and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = OrderedGroups.profile(edges, ["low"], ["high"]).lookup(
        edges, min_neighbours
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its lower neighbours to the lowest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = OrderedGroups.profile(edges, ["high"], ["low"]).lookup(
        edges, min_neighbours, "inner"
    )
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents or is both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, high, low, low, low) AS (node, target)")
    return (
        endpoints.groupBy("node")
        .agg(expr("min(target) != max(target) AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _contract_local_components(
    edges: pa.Table, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with direct edges from its nodes to the lowest node of their local component."""
    for start in range(0, len(edges), chunk_size):
        endpoints = np.concatenate(
            [column.to_numpy() for column in edges.slice(start, chunk_size).columns]
        )
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        left, right = np.split(node_idx, 2)
        root = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            left, right = root[left], root[right]
        is_child = root != np.arange(len(nodes))
        yield pa.record_batch({"high": nodes[is_child], "low": nodes[root[is_child]]})
