"""Exact top-k inner product search using branch and bound over columnar integer vectors.

Queries are hash-partitioned into blocks and candidates into shards, and each task searches one (block, shard) pair.
It stores the candidates in a columnar layout, one row per dimension, and accumulates scores a few dimensions at a
time. The contribution of the remaining dimensions is bounded by the product of the two vectors' remaining norms.
Pairs whose upper bound cannot beat the query's k-th score are pruned, and the rest are compacted before the next step.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.arrays import find_runs
from shelfscope.llm.tasks import Columns, map_groups

_DIMENSIONS_PER_STEP = 16
_QUERIES_PER_PASS = 128
_FIRST_TILE, _LARGEST_TILE = 64, 2048
# Below this fraction of unpruned pairs, a sparse list of pairs is cheaper to score than the dense tile.
_SPARSE_THRESHOLD = 0.04
_LONG = np.iinfo(np.int64)


class _ColumnarVectors(NamedTuple):
    """Vectors in columnar layout: each step's dimensions, and the norm of the remaining ones, rounded up."""

    steps: np.ndarray
    remaining: np.ndarray

    def part(self, indices: slice | np.ndarray) -> _ColumnarVectors:
        return _ColumnarVectors(self.steps[:, :, indices], self.remaining[:, indices])


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Rows are deduplicated by
    id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    quantized_df = valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    return quantized_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    values_per_task: int = 2_000_000,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have the format returned by :func:`quantize`, and are scanned twice. Self-matches are excluded,
    and ties go to the smaller id. Shorter vectors are zero-padded. Scores are exact, but clamped to the 64-bit
    integer range. If either input is empty, so is the result.

    Each task holds about ``values_per_task`` vector components from each input. Nothing is broadcast or collected.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")

    def estimate_partitions(df: DataFrame) -> int:
        return math.ceil(
            (df.agg(F.sum(F.size("vector") + k)).first()[0] or 1) / values_per_task
        )

    num_blocks = estimate_partitions(queries)
    num_shards = max(
        estimate_partitions(candidates),
        math.ceil(queries.sparkSession.sparkContext.defaultParallelism / num_blocks),
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.select(
            "vec_id",
            "vector",
            F.lit(bucket_col == "block").alias("is_query"),
            F.pmod(F.hash("vec_id"), num_buckets).alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        )

    replicated_df = bucket_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).unionByName(
        bucket_and_replicate(candidates, "shard", num_shards, "block", num_blocks)
    )
    schema = "query_id long, vec_id long, score long"
    local_top_k_df = map_groups(
        replicated_df, ["block", "shard"], lambda group: _search_shard(group, k), schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _search_shard(group: pa.Table, k: int) -> Columns:
    """Return the top ``k`` candidates in one shard for each query in one block."""
    group = group.sort_by([("is_query", "ascending"), ("vec_id", "ascending")])
    ids = group["vec_id"].to_numpy()
    num_candidates = group.num_rows - pc.sum(group["is_query"]).as_py()
    vectors, score_limit = _to_columnar_layout(group["vector"].combine_chunks())
    results = [np.zeros((3, 0), np.int64)]
    for start in range(num_candidates, len(ids), _QUERIES_PER_PASS):
        batch = slice(start, start + _QUERIES_PER_PASS)
        queries = vectors.part(batch)
        query_ids = ids[batch]
        thresholds = np.full(len(query_ids), -score_limit, vectors.steps.dtype)
        top_k, offset = np.zeros((3, 0), np.int64), 0
        # Start with small tiles so that few pairs are fully scored before a k-th score is available for pruning.
        while offset < num_candidates:
            tile = slice(
                offset,
                min(
                    num_candidates,
                    offset + min(max(offset, _FIRST_TILE), _LARGEST_TILE),
                ),
            )
            rows, columns, scores = _branch_and_bound(
                queries, vectors.part(tile), thresholds
            )
            hits = np.stack([rows, ids[tile][columns], _to_long(scores)])
            top_k, ranks = _select_top_k(
                np.hstack([top_k, hits[:, hits[1] != query_ids[rows]]]), k
            )
            # Candidates are sorted by id, so later ones lose ties and must score strictly higher.
            thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k]
            offset = tile.stop
        results.append(np.stack([query_ids[top_k[0]], top_k[1], top_k[2]]))
    return dict(zip(("query_id", "vec_id", "score"), np.hstack(results)))


def _branch_and_bound(
    queries: _ColumnarVectors, tile: _ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate index and score of each pair that exceeds its query's threshold."""
    steps = iter(range(len(tile.steps)))
    partial_scores = np.zeros((len(thresholds), tile.steps.shape[2]), thresholds.dtype)
    for step in steps:
        partial_scores += queries.steps[step].T @ tile.steps[step]
        is_active = (
            partial_scores + np.outer(queries.remaining[step], tile.remaining[step])
            > thresholds[:, None]
        )
        if np.count_nonzero(is_active) < _SPARSE_THRESHOLD * is_active.size:
            break
    rows, columns = np.divmod(np.flatnonzero(is_active), is_active.shape[1])
    scores = partial_scores[rows, columns]
    for step in steps:
        scores += (
            queries.steps[step].take(rows, axis=1)
            * tile.steps[step].take(columns, axis=1)
        ).sum(axis=0)
        is_active = (
            scores + queries.remaining[step, rows] * tile.remaining[step, columns]
            > thresholds[rows]
        )
        rows = rows[is_active]
        columns = columns[is_active]
        scores = scores[is_active]
    return rows, columns, scores


def _to_columnar_layout(vectors: pa.ListArray) -> tuple[_ColumnarVectors, int]:
    """Return the vectors in columnar layout, and a strict limit on the magnitude of any score or bound.

    Dimensions are sorted by descending sum of squares. Uses the fastest dtype that is exact for integers up to the limit.
    """
    lengths = vectors.value_lengths().to_numpy()
    num_steps = max(1, math.ceil(lengths.max() / _DIMENSIONS_PER_STEP))
    padded = np.zeros((len(vectors), num_steps * _DIMENSIONS_PER_STEP), np.int64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    dimension_order = np.argsort(
        -np.square(padded, dtype=float).sum(axis=0), kind="stable"
    )
    columns = padded.T[dimension_order].reshape(
        num_steps, _DIMENSIONS_PER_STEP, len(vectors)
    )
    squared_norms = np.square(columns, dtype=float).sum(axis=1)
    norms = np.ceil(np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1]) * (1 + 1e-9))
    remaining = np.vstack([norms[1:], np.zeros(len(vectors))])
    limit = 2 * int(norms.max()) ** 2 + 1
    for exact_bits, dtype in ((24, np.float32), (53, np.float64), (63, np.int64)):
        if limit < 2**exact_bits:
            return (
                _ColumnarVectors(columns.astype(dtype), remaining.astype(dtype)),
                limit,
            )
    return (
        _ColumnarVectors(columns.astype(object), np.frompyfunc(int, 1, 1)(remaining)),
        limit,
    )


def _to_long(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, -_LONG.max, _LONG.max) if scores.dtype == object else scores
    ).astype(np.int64)


def _select_top_k(pairs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` (query, id, score) columns of ``pairs`` for each query, and their ranks."""
    pairs = pairs[:, np.lexsort((pairs[1], -pairs[2], pairs[0]))]
    starts, lengths = find_runs(pairs[0])
    ranks = np.arange(pairs.shape[1]) - np.repeat(starts, lengths) + 1
    return pairs[:, ranks <= k], ranks[ranks <= k]
