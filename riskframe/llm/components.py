"""Distributed connected components that never collects the full edge list in a single task or on the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import join_lookup
from riskframe.sources.workspace import materialize

LINKS_PER_CONTRACTION = 1_000_000


def connected_components(
    edges: DataFrame, links_per_contraction: int = LINKS_PER_CONTRACTION
) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, given an edge list with two columns of long node ids.

    The root is the smallest node in the component. Each iteration contracts the edges in each partition to stars,
    repoints nodes from their parents to their grandparents (pointer jumping), and repartitions by node. Edges are never
    partitioned by parent, so large components do not cause skew. Duplicate edges and self-loops are ignored.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_contraction:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                # Carry over the last edge in case the next batch continues with the same node.
                buffer = [batch[-1:]]
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    while True:
        stars = materialize(
            edges.mapInArrow(contract_partition, "node long, root long")
        )
        unresolved = materialize(_find_unresolved_nodes(stars))
        if unresolved.isEmpty():
            return materialize(stars.distinct())
        jumped = join_lookup(stars, unresolved, "root", "node").select(
            "node", F.coalesce("higher", "root").alias("root")
        )
        edges = jumped.repartition("node").sortWithinPartitions("node")


def _find_unresolved_nodes(stars: DataFrame) -> DataFrame:
    """Return the nodes that have multiple roots or are both a child and a root, each with its smallest root."""
    endpoints = stars.selectExpr(
        "stack(2, node, root, root, cast(NULL AS long)) AS (root, above)"
    )
    nodes = endpoints.groupBy("root").agg(
        F.min("above").alias("higher"),
        F.max("above").alias("other"),
        F.bool_or(F.isnull("above")).alias("is_root"),
    )
    return nodes.filter("higher < other OR (is_root AND higher IS NOT NULL)").select(
        "root", "higher"
    )


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Map each non-root node directly to the smallest node reachable through ``edges``."""
    nodes, indices = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    src, dst = indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[root[is_child]]})
