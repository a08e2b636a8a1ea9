"""Tokenize text with a ``tokenizers`` file, encoding each distinct word once instead of every occurrence.

The tokenizers in use never merge across pre-tokenizer boundaries. A text can therefore be split wherever the
pre-tokenizer is guaranteed to split it, and the token ids of the fragments concatenated.
"""

from __future__ import annotations

import array
import functools
import itertools
import json
import os
import re
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from shelfscope.llm.arrays import (
    build_byte_lookup,
    lengths_to_offsets,
    mix64,
    to_binaries,
    to_ragged,
)

TOKEN_ID = np.dtype("<u4")
ENCODE_BYTES = 4 * 1024**2

_CACHE_BYTES = 64 * 1024**2
_CACHE_SLOT_BITS = 22
_BYTES_PER_CALL = 4096

# (normalizer, pre-tokenizer) configs for which splitting at `_fragment_starts` is known to preserve token ids.
_SPLITTABLE_CONFIGS = (
    (
        None,
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": True,
        },
    ),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {
                        "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                    },
                    "behavior": "Removed",
                    "invert": True,
                },
                {
                    "type": "ByteLevel",
                    "add_prefix_space": False,
                    "trim_offsets": True,
                    "use_regex": False,
                },
            ],
        },
    ),
)

_WORD, _PLAIN_WORD = r" \pL+", " [a-zß-öø-ÿ]+"
_PUNCTUATION = '.,;:!?)"#$%&*'
_VISIBLE_ASCII = string.ascii_letters + string.digits + string.punctuation
# In UTF-8, non-ASCII whitespace starts with lead byte C2, E1, E2 or E3.
_VISIBLE_UTF8_LEAD_BYTES = bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
# Byte pairs that trigger a split. The first rule splits before the pair; the others split between its two bytes.
_SPLIT_RULES = (
    (b" ", _VISIBLE_ASCII.encode() + _VISIBLE_UTF8_LEAD_BYTES),
    (_VISIBLE_ASCII.encode(), b"\n"),
    (string.ascii_letters.encode(), _PUNCTUATION.encode()),
)
# Lookup tables mapping each byte to a bitmask of the rules it matches as the first or second byte of a pair.
_AS_FIRST, _AS_SECOND = (
    sum(build_byte_lookup(rule[side]) << bit for bit, rule in enumerate(_SPLIT_RULES))
    .astype(np.uint8)
    .tobytes()
    for side in (0, 1)
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


class SharedTokenizer:
    """A tokenizer that is loaded on the driver and broadcast, so executors need no copy of the file."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.greatest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's untruncated token ids as a ragged array, appending ``end_id`` but no other special token."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its fragment cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _FragmentCache:
    """Direct-mapped cache of token ids by fragment. Collisions overwrite the slot, and the cache resets when full."""

    def __init__(self) -> None:
        self._slots = np.zeros(1 << _CACHE_SLOT_BITS, np.int32)
        # Unused slots point at the empty fragment.
        self._fragments = self._ids = pa.array([b""], pa.large_binary())

    def fill(
        self, fragments: pa.Array, tokenize: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each fragment, calling ``tokenize`` on cache misses and storing the results."""
        if self._fragments.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._slots[:], self._fragments, self._ids = (
                0,
                self._fragments[:1],
                self._ids[:1],
            )
        slots = _hash_prefix_suffix(fragments) >> np.uint64(64 - _CACHE_SLOT_BITS)
        indices = self._slots[slots]
        is_miss = pc.not_equal(self._fragments.take(indices), fragments).to_numpy(
            zero_copy_only=False
        )
        misses = fragments.filter(is_miss)
        indices[is_miss] = self._slots[slots[is_miss]] = len(
            self._fragments
        ) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, tokenize(misses)])
        self._fragments = pa.concat_arrays([self._fragments, misses])
        return self._ids.take(indices)


class _Encoder:
    """Encodes texts in fragments if the tokenizer config is safe to split, and as whole texts otherwise."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core, so tokenizer threads would only oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._cache = _FragmentCache()
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_cuttable = _is_cuttable(json.loads(definition))
        self._folds_words = self._is_cuttable and self._tokenizer.normalizer is not None
        self._for_plain_words = self._tokenizer
        if self._folds_words:
            # Fast path: normalization and regex splitting take a third of the time and leave plain words unchanged.
            self._for_plain_words = Tokenizer(self._tokenizer.model)
            self._for_plain_words.pre_tokenizer = pre_tokenizers.Sequence(
                [
                    pre_tokenizers.WhitespaceSplit(),
                    pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
                ]
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_ragged(texts)
        is_start = (
            _fragment_starts(data)
            if self._is_cuttable
            else np.zeros(len(data) + 1, bool)
        )
        is_start[offsets] = True
        boundaries = np.flatnonzero(is_start)
        fragments = to_binaries(data, boundaries).dictionary_encode()
        distinct = (
            _normalize_words(fragments.dictionary)
            if self._folds_words
            else fragments.dictionary
        )
        ids, byte_offsets = to_ragged(
            self._cache.fill(distinct, self._tokenize).take(fragments.indices)
        )
        return (
            ids.view(TOKEN_ID),
            byte_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID.itemsize,
        )

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of each fragment, packed as bytes."""
        is_word, is_plain = (
            _matches(fragments, pattern) & self._is_cuttable
            for pattern in (_WORD, _PLAIN_WORD)
        )
        routes = (
            (
                np.flatnonzero(is_plain),
                functools.partial(self._tokenize_words, self._for_plain_words),
            ),
            (
                np.flatnonzero(is_word & ~is_plain),
                functools.partial(self._tokenize_words, self._tokenizer),
            ),
            (np.flatnonzero(~is_word), self._tokenize_each),
        )
        ids = [
            tokenize(batch)
            for rows, tokenize in routes
            for batch in _iter_fragment_batches(fragments.take(rows))
        ]
        order = np.concatenate([rows for rows, _ in routes]).argsort()
        return pa.chunked_array(ids, pa.large_binary()).combine_chunks().take(order)

    def _tokenize_each(self, texts: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return to_binaries(
            _to_array(list(itertools.chain.from_iterable(ids))),
            lengths_to_offsets(list(map(len, ids))),
        )

    def _tokenize_words(self, tokenizer: Tokenizer, words: list[str]) -> pa.Array:
        """Tokenize space-prefixed words as a single string, which is twice as fast as encoding them separately."""
        encoding = tokenizer.encode("".join(words), add_special_tokens=False)
        lengths = np.bincount(_to_array(encoding.word_ids))
        if len(lengths) != len(words):
            return self._tokenize_each(words)
        return to_binaries(_to_array(encoding.ids), lengths_to_offsets(lengths))


def _hash_prefix_suffix(fragments: pa.Array) -> np.ndarray:
    """Hash each fragment's length and its first and last eight bytes, which distinguishes nearly all words."""
    data, offsets = to_ragged(fragments)
    byte_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    starts, lengths = offsets[:-1], np.diff(offsets)
    excess_bits = (64 - 8 * lengths).clip(0, 63).astype(np.uint64)
    prefix, suffix = (
        byte_windows[pos] << excess_bits
        for pos in (starts, starts + (lengths - 8).clip(0))
    )
    return mix64(mix64(prefix) + suffix + lengths.astype(np.uint64))


def _normalize_words(fragments: pa.Array) -> pa.Array:
    """Canonicalize words that the normalizer treats as equal: use a leading space and lowercase ASCII letters."""
    lowered = pc.ascii_lower(fragments.view(pa.large_string())).view(fragments.type)
    return pc.if_else(
        _matches(fragments, r"[ \n]\pL+"),
        pc.binary_replace_slice(lowered, 0, 1, " "),
        fragments,
    )


def _matches(fragments: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(
        fragments.view(pa.large_string()), f"^{pattern}$"
    ).to_numpy(zero_copy_only=False)


def _to_array(values: list[int]) -> np.ndarray:
    return np.asarray(array.array("I", values), TOKEN_ID)


def _iter_fragment_batches(fragments: pa.Array) -> Iterator[list[str]]:
    """Yield small batches to limit memory, since ``Encoding`` objects are many times larger than their ids."""
    starts = np.flatnonzero(
        np.diff(to_ragged(fragments)[1][1:] // _BYTES_PER_CALL, prepend=-1)
    )
    texts = fragments.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
    return (
        texts[start:end]
        for start, end in itertools.pairwise([*starts.tolist(), len(texts)])
    )


def _is_cuttable(definition: dict) -> bool:
    added_tokens_are_safe = all(
        re.fullmatch(r"<[\w|/]+>", token["content"])
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in definition["added_tokens"]
    )
    is_supported = (
        definition["normalizer"],
        definition["pre_tokenizer"],
    ) in _SPLITTABLE_CONFIGS
    return (
        is_supported
        and added_tokens_are_safe
        and not definition["model"].get("dropout")
    )


def _fragment_starts(data: np.ndarray) -> np.ndarray:
    """Mark fragment starts: a space before a visible character, a newline after one, or punctuation after a letter."""
    raw = data.tobytes()
    first_masks, second_masks = (
        np.frombuffer(raw.translate(table), np.uint8)
        for table in (_AS_FIRST, _AS_SECOND)
    )
    matched_rules = first_masks[:-1] & second_masks[1:]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[: len(matched_rules)] = matched_rules == 1
    is_start[1 : len(data)] |= matched_rules > 1
    return is_start
