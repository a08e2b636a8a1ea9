"""Grouped k-means clustering with results that do not depend on partitioning.

Rows are first aggregated into distinct weighted points, which yield the same clustering, so the input is scanned
only once. Groups with few distinct points are fitted in a single task. Larger groups use a distributed fit: each
iteration aggregates map-side and shuffles only one row per task and center. Both paths use the same initial
centers and stopping criterion, so they converge to the same result.

A *model* has one row per center: ``cluster``, ``center`` (an array in feature order), ``size`` (the number of
assigned rows, with ties going to the lower cluster ID) and ``cost`` (their sum of squared distances).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.groups import (
    join_group_values_adaptive,
    dispatch_by_group_size,
    empty_table,
)
from shelfscope.operators.in_task import map_batches
from shelfscope.operators.kmeans_solver import (
    FIT_SCHEMA,
    KMeansSolver,
    collect_centers,
    with_nearest_cluster,
)
from shelfscope.operators.kmeans_steps import (
    make_max_iterations_rule,
    silhouette_sums,
    make_convergence_rule,
)
from shelfscope.operators.prepare import quoted_col, is_usable, filter_usable_rows
from shelfscope.workspace import materialize

CLUSTERS = 3
SEED = 1

# Minimum relative cost reduction required to keep iterating.
_TOLERANCE = 1e-10

_MODEL_COLUMNS = ("cluster", "center", "size", "cost")


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    k: int = CLUSTERS,
    seed: int = SEED,
    standardize: bool = False,
) -> DataFrame:
    """Fit a k-means model per group, using only rows whose ``features`` are all finite.

    Each group gets ``k`` centers, or one per distinct point if it has fewer, and no cluster is empty.
    Clusters are numbered by ascending center. With ``standardize``, distances scale each feature by its standard
    deviation across all groups; centers stay in the original units.
    """
    points = _distinct_points(df, features, by)
    scale = np.ones(len(features))
    if standardize and (stats := _mean_and_stddev(points, len(features))):
        scale = np.where(stats[1] > 0, stats[1], 1.0)
    return _fit_seeded(points, by, [k], scale, seed).select(*by, *_MODEL_COLUMNS)


def compare_cluster_counts(
    df: DataFrame, features: Sequence[str], k_values: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Fit a model for each ``k`` in ``k_values`` and compute each cluster's mean ``silhouette``.

    Values of ``k`` above the number of distinct points are omitted. All models are fitted together and then scored
    in one additional pass over the points.
    """
    points = _distinct_points(df, features, ())
    fitted = materialize(
        _fit_seeded(points, ["k"], k_values, np.ones(len(features)), seed)
    )
    rows = sorted(
        fitted.select("k", "cluster", "center", "size", "cost", "shift").take(
            sum(k_values)
        )
    )
    models = {
        k: [np.array(col) for col in zip(*group)][2:]
        for k, group in itertools.groupby(rows, lambda row: row.k)
    }

    def score_batch(batch: pa.RecordBatch) -> dict:
        coordinates = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
        weights = batch["weight"].to_numpy()
        return {
            "k": list(models),
            "sums": [
                silhouette_sums(coordinates, weights, *model)
                for model in models.values()
            ],
        }

    scores = (
        map_batches(points, score_batch, "k int, sums array<double>")
        .filter(F.size("sums") == F.col("k"))
        .select("k", F.posexplode("sums").alias("cluster", "score"))
        .groupBy("k", "cluster")
        .agg(F.sum("score").alias("score"))
    )
    silhouette = (F.col("score") / F.col("size")).alias("silhouette")
    return fitted.join(scores, ["k", "cluster"]).select(
        "k", *_MODEL_COLUMNS, silhouette
    )


def fit_kmeans_from_fixed_start(
    df: DataFrame, features: Sequence[str], k: int = CLUSTERS, max_iterations: int = 20
) -> DataFrame:
    """Fit a model from deterministic initial centers, running at most ``max_iterations`` iterations.

    Center ``j`` starts at the mean point plus ``j`` standard deviations of the first feature, and keeps its cluster
    ID. Empty clusters keep their center, so the model always has ``k`` rows unless no input row is usable.
    """
    points = _distinct_points(df, features, ()).withColumn("k", F.lit(k))
    stats = _mean_and_stddev(points, len(features))
    if stats is None:
        return empty_table(df.sparkSession, FIT_SCHEMA).select(*_MODEL_COLUMNS)
    mean, stddev = stats
    initial_centers = np.tile(mean, (k, 1))
    initial_centers[:, 0] += np.arange(k) * stddev[0]
    centers_table = pa.table(
        {"cluster": pa.array(range(k), pa.int32()), "center": initial_centers.tolist()}
    )

    scale = np.ones(len(features))
    solver = KMeansSolver(
        (), scale, lambda _k: make_max_iterations_rule(max_iterations, scale)
    )
    return dispatch_by_group_size(
        points,
        (),
        small=lambda small_df: solver.in_tasks(small_df, initial_centers),
        large=lambda large_df: solver.cluster_wide(
            large_df, df.sparkSession.createDataFrame(centers_table)
        ),
    ).select(*_MODEL_COLUMNS)


def assign_clusters(
    df: DataFrame, model: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's nearest ``cluster`` and its ``center``; null if it has no centers or a non-finite feature."""
    point = F.when(
        is_usable(features),
        F.array(*(quoted_col(name).cast("double") for name in features)),
    )
    joined = join_group_values_adaptive(
        df.withColumn("point", point), model.groupBy(*by).agg(collect_centers()), by
    )
    assigned = with_nearest_cluster(joined, np.ones(len(features)))
    return assigned.withColumn("center", F.get("centers", "cluster")).drop(
        "point", "centers", "distance"
    )


def _fit_seeded(
    points: DataFrame,
    keys: Sequence[str],
    k_values: Sequence[int],
    scale: np.ndarray,
    seed: int,
) -> DataFrame:
    if min(k_values) < 1:
        raise ValueError(
            f"The number of clusters must be at least 1, not {min(k_values)}."
        )
    solver = KMeansSolver(
        keys, scale, lambda k: make_convergence_rule(k, scale, _TOLERANCE), seed
    )
    return dispatch_by_group_size(
        points.withColumn("k", F.explode(F.lit(list(k_values)))),
        keys,
        small=solver.in_tasks,
        large=lambda large_df: solver.cluster_wide(
            large_df, solver.seed_cluster_wide(large_df, max(k_values))
        ),
    )


def _distinct_points(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    axes = [f"axis_{index}" for index in range(len(features))]
    coordinates = [
        quoted_col(name).cast("double").alias(axis)
        for name, axis in zip(features, axes)
    ]
    point_counts = df.groupBy(*by, *coordinates).agg(F.count("*").alias("weight"))
    # Filter after aggregating to avoid parsing each row's strings twice.
    return filter_usable_rows(materialize(point_counts), axes).select(
        *by, F.array(*axes).alias("point"), "weight"
    )


def _mean_and_stddev(
    points: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return each feature's weighted mean and standard deviation (exact if constant), or None for empty input."""
    weight = F.col("weight")
    axes = [F.col("point")[axis] for axis in range(num_features)]
    means = [
        F.when(F.min(x) == F.max(x), F.min(x)).otherwise(
            F.sum(weight * x) / F.sum(weight)
        )
        for x in axes
    ]
    mean = points.agg(*means).first()
    if mean[0] is None:
        return None
    variance = points.agg(
        *(F.sum(weight * (x - m) * (x - m)) / F.sum(weight) for x, m in zip(axes, mean))
    ).first()
    return np.array(mean), np.sqrt(variance)
