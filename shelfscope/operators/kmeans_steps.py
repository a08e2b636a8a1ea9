"""K-means initialization and center update rules shared by the single-task and distributed fits."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class ClusterStats(NamedTuple):
    """Per-cluster statistics from one assignment step."""

    center: np.ndarray
    size: np.ndarray
    cost: np.ndarray
    # Offset from the center to the cluster mean. Unlike the mean, it is exact (zero) if all points equal the center.
    shift: np.ndarray
    # The point farthest from the center, and its squared distance.
    farthest: np.ndarray
    reach: np.ndarray

    def mean(self) -> np.ndarray:
        """Return each cluster's mean, or its current center if it is empty."""
        mean = self.center + self.shift
        # Zero out floating-point cancellation error, which would otherwise show up in reports as -0.0.
        return np.where(np.abs(mean) > 1e-13 * np.abs(self.center), mean, 0.0)

    def gain(self, scale: np.ndarray) -> np.ndarray:
        """Return the cost reduction from moving each center to its cluster mean."""
        return self.size * ((self.shift / scale) ** 2).sum(axis=1)


# Maps cluster statistics and the number of completed iterations to the next centers, or None to stop.
UpdateRule = Callable[[ClusterStats, int], np.ndarray | None]


def make_convergence_rule(k: int, scale: np.ndarray, tolerance: float) -> UpdateRule:
    """Build an update rule that stops once the relative cost reduction is at most ``tolerance``.

    Centers stay sorted and empty clusters are dropped. While there are fewer than ``k`` centers, the farthest point
    is added as a new one.
    """

    def update(stats: ClusterStats, _iteration: int) -> np.ndarray | None:
        active_centers = stats.center[stats.size > 0]
        if len(active_centers) < k and stats.reach.max() > 0:
            return sort_points(
                np.vstack([active_centers, stats.farthest[stats.reach.argmax()]])
            )
        if len(active_centers) < len(stats.center):
            return active_centers
        new_centers = sort_points(stats.mean())
        exceeds_tolerance = stats.gain(scale).sum() > tolerance * stats.cost.sum()
        return (
            new_centers
            if exceeds_tolerance and not np.array_equal(new_centers, stats.center)
            else None
        )

    return update


def make_max_iterations_rule(max_iterations: int, scale: np.ndarray) -> UpdateRule:
    """Build an update rule that stops after ``max_iterations`` or when no center moves.

    Centers keep their order, and empty clusters keep their current center.
    """

    def update(stats: ClusterStats, iteration: int) -> np.ndarray | None:
        # Ignore updates caused by rounding error, which would break the tie between two identical centers.
        should_move = stats.gain(scale) > 1e-24 * stats.cost
        if iteration == max_iterations or not should_move.any():
            return None
        return np.where(should_move[:, None], stats.mean(), stats.center)

    return update


def argsort_points(points: np.ndarray) -> np.ndarray:
    return np.lexsort(points.T[::-1])


def sort_points(points: np.ndarray) -> np.ndarray:
    return points[argsort_points(points)]


def init_centers(
    points: np.ndarray, weights: np.ndarray, scale: np.ndarray, variates: np.ndarray
) -> np.ndarray:
    """Choose initial centers with k-means++ (Arthur and Vassilvitskii, 2007).

    Draws one distinct point per column of ``variates``, stopping early if none remain. Each draw takes the point
    with the highest ratio of sampling weight to exponential variate, which samples in proportion to that weight.
    Because a draw is an argmax, it can be computed in any order or across partitions.
    """
    chosen: list[int] = []
    sampling_weights = weights
    for draw_variates in variates.T:
        if not sampling_weights.max() > 0:
            break
        chosen.append((sampling_weights / draw_variates).argmax())
        sampling_weights = weights * _squared_distances(
            points, points[chosen], scale
        ).min(axis=0)
    return sort_points(points[chosen])


def run_lloyd(
    points: np.ndarray,
    weights: np.ndarray,
    centers: np.ndarray,
    scale: np.ndarray,
    rule: UpdateRule,
) -> ClusterStats:
    """Run Lloyd's algorithm on weighted points that fit in memory."""
    iteration = 0
    while centers is not None:
        stats = _assign_points(points, weights, centers, scale)
        centers = rule(stats, iteration)
        iteration += 1
    return stats


def silhouette_sums(
    points: np.ndarray,
    weights: np.ndarray,
    center: np.ndarray,
    size: np.ndarray,
    cost: np.ndarray,
    shift: np.ndarray,
) -> np.ndarray:
    """Return the weighted sum of silhouette scores per cluster for a batch of a model's training points.

    With squared distances, a row's total distance to a cluster can be derived from the cluster's mean and scatter,
    which avoids pairwise comparisons. A row in a singleton cluster scores 0.
    """
    unit_scale = np.ones(points.shape[1])
    is_member = (
        _squared_distances(points, center, unit_scale).argmin(axis=0)
        == np.arange(len(center))[:, None]
    )
    scatter = np.maximum(cost - size * (shift**2).sum(axis=1), 0)
    total_distances = (
        size[:, None] * _squared_distances(points, center + shift, unit_scale)
        + scatter[:, None]
    )
    num_other_members = size @ is_member - 1
    within = (total_distances * is_member).sum(axis=0) / np.maximum(
        num_other_members, 1
    )
    between = np.where(is_member, np.inf, total_distances / size[:, None]).min(axis=0)
    is_scored = (num_other_members > 0) & (between < np.inf)
    scores = np.divide(
        between - within,
        np.maximum(within, between),
        out=np.zeros(len(points)),
        where=is_scored,
    )
    return (is_member * (weights * scores)).sum(axis=1)


def _squared_distances(
    points: np.ndarray, centers: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return sum(
        ((x - center[:, None]) / divisor) ** 2
        for x, center, divisor in zip(points.T, centers.T, scale)
    )


def _assign_points(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray, scale: np.ndarray
) -> ClusterStats:
    distances = _squared_distances(points, centers, scale)
    nearest = distances.argmin(axis=0)
    is_member = nearest == np.arange(len(centers))[:, None]
    member_distances = np.where(is_member, distances, 0.0)
    member_weights = is_member * weights
    size = member_weights.sum(axis=1)
    offsets = np.einsum("kn,nd->kd", member_weights, points - centers[nearest])
    return ClusterStats(
        center=centers,
        size=size,
        cost=(member_distances * weights).sum(axis=1),
        shift=offsets / np.where(size > 0, size, 1)[:, None],
        farthest=points[member_distances.argmax(axis=1)],
        reach=member_distances.max(axis=1),
    )
