"""Single-task and distributed implementations of Lloyd's algorithm for groups of weighted points.

Input points have the columns ``point``, ``weight`` and ``k``. The output follows ``FIT_SCHEMA``, one row per center.
"""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.groups import join_group_values_adaptive, union_all
from shelfscope.operators.in_task import Group, apply_per_group
from shelfscope.operators.kmeans_steps import (
    ClusterStats,
    UpdateRule,
    run_lloyd,
    argsort_points,
    init_centers,
)
from shelfscope.workspace import materialize

FIT_SCHEMA = "cluster int, center array<double>, size bigint, cost double, shift array<double>, is_final boolean"


@dataclass(frozen=True)
class KMeansSolver:
    """Solver that groups by ``keys``, divides features by ``scale`` and updates centers with ``rule_for(k)``."""

    keys: Sequence[str]
    scale: np.ndarray
    rule_for: Callable[[int], UpdateRule]
    seed: int = 0

    def in_tasks(self, points: DataFrame, start: np.ndarray | None = None) -> DataFrame:
        """Fit each small group in a single task, initializing from ``start`` if given or with k-means++ otherwise."""
        solve = functools.partial(
            _solve, start=start, scale=self.scale, rule_for=self.rule_for
        )
        with_variates = points.withColumn(
            "waits", F.transform(F.sequence(F.lit(0), F.col("k") - 1), self._wait)
        )
        return apply_per_group(
            with_variates,
            self.keys,
            ["point", "weight", "k", "waits"],
            solve,
            FIT_SCHEMA,
        )

    def seed_cluster_wide(self, points: DataFrame, max_centers: int) -> DataFrame:
        """Run distributed k-means++, one pass per center. Picks the same initial centers as :meth:`in_tasks`."""
        centers = None
        for draw in range(max_centers):
            candidates = points.filter(F.col("k") > draw).withColumn(
                "distance", F.lit(1.0)
            )
            if centers is not None:
                candidates = with_nearest_cluster(
                    self._located(candidates, centers), self.scale
                )
            priority = F.col("weight") * F.col("distance") / self._wait(F.lit(draw))
            best_point = F.array(
                *(
                    F.max_by(F.col("point")[axis], "pace")
                    for axis in range(len(self.scale))
                )
            )
            grouped = candidates.withColumn("pace", priority).groupBy(
                *self.keys, F.lit(draw).alias("cluster")
            )
            chosen = (
                grouped.agg(best_point.alias("center"), F.max("pace").alias("pace"))
                .filter("pace > 0")
                .drop("pace")
            )
            centers = materialize(chosen if centers is None else centers.union(chosen))
        sorted_centers = centers.groupBy(*self.keys).agg(
            F.sort_array(F.collect_list("center")).alias("centers")
        )
        return sorted_centers.select(
            *self.keys, F.posexplode("centers").alias("cluster", "center")
        )

    def cluster_wide(self, points: DataFrame, centers: DataFrame) -> DataFrame:
        """Run a distributed fit from initial (``cluster``, ``center``) rows. Each pass skips finished groups."""
        finished = []
        for iteration in itertools.count():
            stats = self._measure(points, centers)
            update = functools.partial(
                _advance_group, moves=iteration, rule_for=self.rule_for
            )
            state = materialize(
                apply_per_group(stats, self.keys, stats.columns, update, FIT_SCHEMA)
            )
            finished.append(state.filter("is_final"))
            centers = state.filter("not is_final")
            if centers.isEmpty():
                break
        return union_all(finished)

    def _wait(self, draw: Column) -> Column:
        """Return a deterministic exponential variate from a hash of the seed, draw index and point."""
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), draw, "point"), 12)
        return -F.log((bits + 0.5) / float(2**52))

    def _located(self, points: DataFrame, centers: DataFrame) -> DataFrame:
        """Join each point to its group's ``centers`` array, dropping groups that have no centers."""
        joined = join_group_values_adaptive(
            points, centers.groupBy(*self.keys).agg(collect_centers()), self.keys
        )
        return joined.filter(F.col("centers").isNotNull())

    def _measure(self, points: DataFrame, centers: DataFrame) -> DataFrame:
        """Assign points in one pass, returning a row per ``center`` plus a statistics row per non-empty cluster."""
        axes = range(len(self.scale))
        weight = F.col("weight")
        point = F.col("point")
        center = F.get("centers", "cluster")
        stats = (
            with_nearest_cluster(self._located(points, centers), self.scale)
            .groupBy(*dict.fromkeys([*self.keys, "k"]), "cluster")
            .agg(
                F.sum(weight).alias("size"),
                F.sum(weight * F.col("distance")).alias("cost"),
                F.array(
                    *(
                        F.sum(weight * (point[i] - center[i])) / F.sum(weight)
                        for i in axes
                    )
                ).alias("shift"),
                # One aggregate per axis keeps this a hash aggregate; an array in the buffer would force a sort.
                F.array(*(F.max_by(point[i], "distance") for i in axes)).alias(
                    "farthest"
                ),
                F.max("distance").alias("reach"),
            )
        )
        return union_all([centers.select(*self.keys, "cluster", "center"), stats])


def collect_centers() -> Column:
    """Return an aggregate that collects a group's ``centers`` into an array ordered by cluster ID."""
    return F.sort_array(F.collect_list(F.struct("cluster", "center"))).center.alias(
        "centers"
    )


def with_nearest_cluster(df: DataFrame, scale: np.ndarray) -> DataFrame:
    """Add the ``cluster`` among ``centers`` that is nearest to ``point``, and the squared ``distance`` to it."""

    def squared_distance(center: Column) -> Column:
        diffs = [
            (F.col("point")[axis] - center[axis]) / float(divisor)
            for axis, divisor in enumerate(scale)
        ]
        return functools.reduce(operator.add, (diff * diff for diff in diffs))

    min_dist = F.array_min("distances")
    return (
        df.withColumn("distances", F.transform("centers", squared_distance))
        .withColumns(
            {
                "distance": min_dist,
                "cluster": (F.array_position("distances", min_dist) - 1).cast("int"),
            }
        )
        .drop("distances")
    )


def _solve(
    group: Group,
    start: np.ndarray | None,
    scale: np.ndarray,
    rule_for: Callable[[int], UpdateRule],
) -> dict:
    points = np.array(group["point"].tolist())
    k = group["k"][0]
    # Sort the points so that floating-point sums are deterministic.
    order = argsort_points(points)
    points = points[order]
    weights = group["weight"][order].astype(float)
    if start is None:
        start = init_centers(
            points, weights, scale, np.array(group["waits"].tolist())[order]
        )
    return _final_model_columns(run_lloyd(points, weights, start, scale, rule_for(k)))


def _advance_group(
    measured: Group, moves: int, rule_for: Callable[[int], UpdateRule]
) -> dict:
    """Return a group's centers for the next iteration, or its final model if the fit has finished."""
    is_center = np.array([center is not None for center in measured["center"]])

    def to_cluster_array(name: str) -> np.ndarray:
        mask = is_center if name == "center" else ~is_center
        observed = np.array(measured[name][mask].tolist())
        values = np.zeros((is_center.sum(), *observed.shape[1:]))
        values[measured["cluster"][mask]] = observed
        return values

    stats = ClusterStats(*map(to_cluster_array, ClusterStats._fields))
    centers = rule_for(int(to_cluster_array("k").max()))(stats, moves)
    if centers is None:
        return _final_model_columns(stats)
    nulls = dict.fromkeys(("size", "cost", "shift"), [None] * len(centers))
    return {
        "cluster": range(len(centers)),
        "center": centers.tolist(),
        **nulls,
        "is_final": [False] * len(centers),
    }


def _final_model_columns(stats: ClusterStats) -> dict:
    num_clusters = len(stats.center)
    return {
        "cluster": range(num_clusters),
        "center": stats.center.tolist(),
        "size": [round(size) for size in stats.size.tolist()],
        "cost": stats.cost.tolist(),
        "shift": stats.shift.tolist(),
        "is_final": [True] * num_clusters,
    }
