"""NumPy utilities for batches of text. A ragged array is stored as a flat array plus the start offset of each row."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd hash multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def build_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(
        np.concatenate(
            [[len(sorted_values) > 0], sorted_values[1:] != sorted_values[:-1]]
        )
    )
    return starts, np.diff(starts, append=len(sorted_values))


def to_ragged(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binaries(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row, without copying the elements."""
    byte_offsets = offsets.astype(np.int64) * flat_values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat_values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so that every input bit affects every output bit."""
    # The shifts and multipliers come from the SplitMix64 finaliser.
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each byte span, using a single prefix sum for all spans."""
    powers = np.cumprod(np.full(len(data) + 1, GOLDEN_RATIO_64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[:-1], out=prefix_sums[1:])
    inverse_powers = powers[len(data) - starts] * np.uint64(
        pow(int(GOLDEN_RATIO_64), -len(data), 2**64)
    )
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers
        + (ends - starts).astype(np.uint64)
    )


def hash_words(
    texts: pa.Array, is_word_byte: np.ndarray, max_bytes: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each maximal run of word bytes and return a ragged array with one row per text.

    ``is_word_byte`` must be false for a space. If ``max_bytes`` is set, only that many leading bytes are hashed.
    """
    data, offsets = to_ragged(pc.binary_join_element_wise(texts, "", " "))
    boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    if max_bytes:
        ends = np.minimum(ends, starts + max_bytes)
    return _hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, relative_offsets: Sequence[int]
) -> np.ndarray:
    """Compute one n-gram hash per index in ``starts`` by combining the word hashes at ``relative_offsets`` from it."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in relative_offsets:
        hashes = (hashes + np.uint64(offset)) * GOLDEN_RATIO_64 + word_hashes[
            starts + offset
        ]
    return mix64(hashes)
