"""Distributed connected components, computed without collecting the graph.

Every edge points from a node to a smaller one, its parent. The algorithm alternates two steps, both of
which preserve connectivity. First, each task replaces its edges with stars rooted at the smallest node of
each local component. Then pointer jumping redirects every edge to its grandparent, halving all path lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.llm.tasks import rebatch_by_key
from skerry.operators.lookup import salted_join
from skerry.workspace import pin

_EDGES_PER_BLOCK = 500_000


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to ``root``, the smallest node in its component.

    Root nodes have no output row. Each step is checkpointed, so executor loss recomputes at most one step.
    Edges are shuffled by parent only in a join, which is salted to handle skew from high-degree parents.
    """
    pairs_df = df.toDF("one", "other").filter("one != other")
    edges_df = pairs_df.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    )
    next_parent = F.coalesce("grandparent", "parent").alias("parent")
    is_converged = (F.col("own") & F.col("grandparent").isNull()).alias("settled")
    while True:
        partitioned_df = (
            edges_df.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        forest_df = pin(
            partitioned_df.mapInArrow(
                _compute_star_edges_per_block, "node bigint, parent bigint, own boolean"
            )
        )
        grandparents_df = forest_df.filter("own").select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        joined_df = salted_join(forest_df, grandparents_df, ["parent"], "left")
        edges_df = pin(joined_df.select("node", next_parent, is_converged))
        if not edges_df.filter("NOT settled").count():
            return edges_df.select("node", F.col("parent").alias("root"))


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest that links each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _compute_star_edges_per_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's star edges. Only the block with a node's outgoing edges sets ``own``, so it is unique."""
    for block in rebatch_by_key(batches, "node", _EDGES_PER_BLOCK):
        children, parents = (
            column.to_numpy().astype(np.int64) for column in block.columns
        )
        nodes, roots = compute_star_edges(children, parents)
        yield pa.record_batch(
            {"node": nodes, "parent": roots, "own": np.isin(nodes, children)}
        )
