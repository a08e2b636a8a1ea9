"""Near-duplicate criteria, and the shingling, sketching and pair verification that run inside a task."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscope.llm.arrays import (
    build_byte_lookup,
    hash_ngrams,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_binaries,
    to_ragged,
    hash_words,
)
from shelfscope.llm.set_sketch import REGISTER, JointLikelihood, sketch_sets
from shelfscope.llm.tasks import Columns

SKETCH_TYPE = "struct<n_shingles long, sketch binary>"
ALL_BANDS = -1

_IS_WORD_BYTE = ~build_byte_lookup(b" \t\n\v\f\r")
_PAIRS_PER_BATCH = 16_384


@dataclass(frozen=True)
class Similarity:
    """Texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``percent``.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` consecutive
    words, or all words if there are fewer. Two texts are compared if they match in all ``band_registers`` of one of
    the ``bands``, and their estimated similarity is at most ``deviations`` standard deviations below the threshold.
    With the defaults, the false negative rate is 1 in 180,000 at exactly 80% similarity, and 1 in 100 million at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_registers: int = 6
    deviations: float = 5.0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.percent, self.bands, self.band_registers) < 1:
            raise ValueError(f"All sizes must be positive: {self}")
        if self.percent > 100 or self.bands > 64:
            raise ValueError(
                f"percent must be at most 100, and bands at most 64: {self}"
            )

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return the exact, unhashed shingle set, which is used to verify every edge."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(shingle_words, len(words))))))


def sketch_texts(texts: pa.Array, similarity: Similarity) -> pa.Array:
    """Compute the distinct shingle count and the sketch of each text."""
    word_hashes, word_offsets = hash_words(pc.ascii_lower(texts), _IS_WORD_BYTE)
    word_counts = np.diff(word_offsets)
    pad_width = similarity.shingle_words - 1
    # Zero-pad each text so that a short text still forms one complete shingle.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], pad_width), 0)
    offsets = lengths_to_offsets(np.maximum(word_counts - pad_width, word_counts > 0))
    rows = offsets_to_row_indices(offsets)
    starts = (
        np.arange(len(rows))
        + (word_offsets + pad_width * np.arange(len(offsets)) - offsets)[rows]
    )
    shingles = hash_ngrams(padded, starts, range(similarity.shingle_words))
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    sizes = np.bincount(rows[is_first], minlength=len(texts))
    sketches = sketch_sets(
        shingles[is_first], lengths_to_offsets(sizes), similarity.registers
    )
    sketch_bytes = to_binaries(
        sketches.ravel(), np.arange(len(texts) + 1) * similarity.registers
    ).cast(pa.binary())
    return pa.StructArray.from_arrays([sizes, sketch_bytes], ["n_shingles", "sketch"])


class Tile:
    """A bounded set of texts in which those marked ``is_left`` are compared with those marked ``is_right``.

    Pairs with the same ``root`` are already connected and are skipped. ``bands`` is a bitmask of the bands that placed
    a text in this tile. A pair may appear in several tiles, and is handled by the tile of its first matching band.
    """

    def __init__(self, members: pa.Table, similarity: Similarity) -> None:
        self._members = members
        self._similarity = similarity
        self._bands = members["bands"].to_numpy()
        self._roots = members["root"].to_numpy().copy()
        self._sizes = members["n_shingles"].to_numpy()
        self._sketches = (
            to_ragged(members["sketch"].combine_chunks())[0]
            .view(REGISTER)
            .reshape(len(members), -1)
        )

    def confirmed_links(self) -> Columns:
        """Return a spanning forest of the tile's edges, each verified against the full shingle sets of ``text``."""
        nodes = self._members["node"].to_numpy()
        roots = self._roots
        texts = self._members["text"].cast(pa.binary())
        shingles: dict[int, set] = {}
        edges = []
        for pairs in self._plausible_pairs():
            for left, right in np.transpose(pairs).tolist():
                if roots[left] == roots[right]:
                    continue
                for member in {left, right} - shingles.keys():
                    shingles[member] = shingle_set(
                        texts[member].as_py(), self._similarity.shingle_words
                    )
                n_common = len(shingles[left] & shingles[right])
                if 100 * n_common >= self._similarity.percent * (
                    len(shingles[left]) + len(shingles[right]) - n_common
                ):
                    edges.append((nodes[left], nodes[right]))
                    roots[roots == roots[right]] = roots[left]
        return dict(zip(("left", "right"), np.array(edges, np.int64).reshape(-1, 2).T))

    def _plausible_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs that pass every filter, applying the cheapest first and the likelihood test last."""
        similarity = self._similarity
        sizes = self._sizes
        sketches = self._sketches
        is_left, is_right = (
            self._members[side].to_numpy() for side in ("is_left", "is_right")
        )
        all_left = np.flatnonzero(is_left)
        all_right = np.flatnonzero(is_right)
        # Bound the standard deviation of the equal register count for a looser, much cheaper likelihood prefilter.
        max_stddev = math.sqrt(similarity.registers / 3)
        min_equal = (
            similarity.registers * similarity.percent / 100
            - similarity.deviations * max_stddev
        )
        batch_size = max(1, _PAIRS_PER_BATCH // max(1, len(all_right)))
        for start in range(0, len(all_left), batch_size):
            left = all_left[start : start + batch_size, None]
            right = all_right
            smaller = np.minimum(sizes[left], sizes[right])
            larger = np.maximum(sizes[left], sizes[right])
            is_eligible = (self._roots[left] != self._roots[right]) & (
                (left < right) | ~is_right[left]
            )
            is_eligible &= (self._bands[left] & self._bands[right] != 0) & (
                100 * smaller >= similarity.percent * larger
            )
            rows, columns = np.nonzero(is_eligible)
            left, right = left[rows, 0], right[columns]
            is_equal = sketches[left] == sketches[right]
            candidates = np.flatnonzero(
                is_equal.sum(axis=1, dtype=np.uint16) >= min_equal
            )
            band_matches = (
                is_equal[candidates]
                .reshape(len(candidates), similarity.bands, similarity.band_registers)
                .all(axis=2)
            )
            candidates = candidates[
                self._bands[left[candidates]] >> band_matches.argmax(axis=1) & 1 == 1
            ]
            if len(candidates):
                left, right = left[candidates], right[candidates]
                likelihood = JointLikelihood(
                    sketches[left], sketches[right], sizes[left], sizes[right]
                )
                is_plausible = likelihood.may_reach(
                    similarity.percent / 100, similarity.deviations
                )
                yield left[is_plausible], right[is_plausible]
