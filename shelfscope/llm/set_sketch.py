"""SetSketch (Ertl, 2021): a set sketch that can be merged like HyperLogLog and compared like MinHash.

Each element draws an exponentially distributed value for each register. A register stores the minimum, quantized to
a power of ``BASE`` so that it fits in 16 bits.
"""

from __future__ import annotations

import math

import numpy as np

from shelfscope.llm.arrays import GOLDEN_RATIO_64, offsets_to_row_indices, mix64

REGISTER = np.dtype("<u2")
# With these values, 16 bits cover sets of up to 10**18 elements, and unrelated sets collide in 1 of 4,000 registers.
BASE = 1.001
RATE = 20.0

_SIMILARITY_STEPS = np.linspace(0, 1, 51)


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute a sketch of ``n_registers`` for each row of a ragged array of 64-bit hashes. Empty sets yield zeros.

    Instead of sampling once per register, each element generates ascending points with exponential spacings and
    assigns each to a random register, which is equivalent. An element can stop early once it exceeds the set's
    largest register minimum, so the elements of a large set generate only one point each.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    rows = offsets_to_row_indices(offsets)
    last_points = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        draws = np.arange(
            n_draws, n_draws + 1 + n_draws // 2, dtype=np.uint64
        ) + np.uint64(1)
        bits = mix64(elements + draws[:, None] * GOLDEN_RATIO_64)
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
        register_indices = (
            (bits & np.uint64(2**24 - 1)).view(np.int64) * n_registers
        ) >> 24
        points = last_points - np.log(uniform).cumsum(axis=0)
        np.minimum.at(
            minima.reshape(-1),
            (rows * n_registers + register_indices).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[rows])
        elements = elements[active]
        rows = rows[active]
        last_points = points[-1][active]
        n_draws = n_draws + len(draws)
    levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / math.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointLikelihood:
    """Joint likelihood of pairs of sketches as a function of Jaccard similarity, given their set sizes.

    In addition to the fraction of equal registers, this uses which sketch is greater in the registers that differ.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._left_ahead = np.count_nonzero(left > right, axis=1)
        self._right_ahead = np.count_nonzero(left < right, axis=1)
        self._equal = left.shape[1] - self._left_ahead - self._right_ahead
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._greatest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        left_share = self._left_share
        right_share = 1 - self._left_share
        prob_left_greater = _prob_register_greater(
            left_share - right_share * similarity
        )
        prob_right_greater = _prob_register_greater(
            right_share - left_share * similarity
        )
        outcomes = (
            (self._left_ahead, prob_left_greater),
            (self._right_ahead, prob_right_greater),
            (self._equal, 1 - prob_left_greater - prob_right_greater),
        )
        return sum(count * np.log(np.maximum(prob, 1e-12)) for count, prob in outcomes)

    def estimate(self) -> np.ndarray:
        """Return each pair's maximum-likelihood similarity, in steps of 1/50 of the maximum its set sizes allow."""
        log_likelihoods = self.log_likelihood(
            np.outer(_SIMILARITY_STEPS, self._greatest)
        )
        return _SIMILARITY_STEPS[log_likelihoods.argmax(axis=0)] * self._greatest

    def may_reach(self, threshold: float, deviations: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rules out ``threshold`` at ``deviations`` standard deviations."""
        estimate = self.estimate()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            np.minimum(threshold, self._greatest)
        )
        return (estimate >= threshold) | (log_ratio <= deviations**2 / 2)


def _prob_register_greater(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is strictly greater, given its exclusive share of the union."""
    return -np.log1p(-exclusive_share * (BASE - 1) / BASE) / math.log(BASE)
