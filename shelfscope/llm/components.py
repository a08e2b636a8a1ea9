"""Distributed connected components. Neither the graph nor any component needs to fit on a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.tasks import Columns, map_partitions
from shelfscope.session import max_rows_per_task
from shelfscope.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` in ``pairs`` (``left``, ``right``) to ``root``, its component's smallest node.

    Edges point from larger nodes to smaller ones. In each iteration, every task contracts its local edges into stars.
    If stars still overlap, pointer jumping redirects each edge to its target's smallest target, halving path lengths,
    and the edges are repartitioned by node. They are never grouped by target, so the root of a huge component is a
    hot key in only one join, where adaptive query execution (AQE) handles the skew. The result is materialized.
    """
    rows_per_task = max_rows_per_task(pairs.sparkSession)
    edges = materialize(
        pairs.select(F.greatest("left", "right"), F.least("left", "right")).toDF(
            "node", "target"
        )
    )
    num_partitions = max(1, math.ceil(edges.count() / rows_per_task))
    # Edges generated together are already co-located, so the first iteration needs no shuffle.
    edges = edges.coalesce(num_partitions)

    def contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        buffered_batches: list[pa.RecordBatch] = []
        for batch in batches:
            buffered_batches.append(batch)
            if sum(map(len, buffered_batches)) >= 4 * rows_per_task:
                yield _contract_to_stars(pa.Table.from_batches(buffered_batches))
                buffered_batches.clear()
        if buffered_batches:
            yield _contract_to_stars(pa.Table.from_batches(buffered_batches))

    while True:
        stars = materialize(
            map_partitions(edges, contract_partition, "node long, target long")
        )
        # Each target gets a self-loop, so a node has one distinct target only if it is a root or a leaf of one star.
        members = stars.select(
            F.explode(F.array("node", "target")).alias("node"), "target"
        )
        roots = materialize(
            members.groupBy("node").agg(
                F.min("target").alias("root"), F.max("target").alias("rival")
            )
        )
        if roots.filter(F.col("root") != F.col("rival")).isEmpty():
            return roots.drop("rival")
        edges_with_roots = stars.join(
            roots.select(F.col("node").alias("target"), "root"), "target"
        )
        edges = edges_with_roots.select(
            "node", F.col("root").alias("target")
        ).repartition(num_partitions, "node")


def _contract_to_stars(edges: pa.Table) -> Columns:
    """Contract each component of ``edges`` into a star whose edges point directly to its smallest node."""
    nodes, endpoints = np.unique(
        np.stack([edges["node"].to_numpy(), edges["target"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_leaf = parent != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "target": nodes[parent[is_leaf]]}
