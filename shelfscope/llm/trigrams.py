"""An inverted trigram index, and Boolean queries that prefilter texts for regular expression search.

Trigrams are taken from UTF-8 bytes with ASCII letters lowercased, so one index serves patterns of either case.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Sequence
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscope.llm.arrays import find_runs, to_ragged

# A subpattern that matches more strings than this is approximated by a query instead of an exact set.
_MAX_EXACT_STRINGS = 16
_MAX_CHAR_CLASS_SIZE = 8


class Query(NamedTuple):
    """An AND of ``terms`` if ``needs_all`` is set, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[Query | bytes]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                term.trigrams() if isinstance(term, Query) else {term}
                for term in self.terms
            )
        )


ANY_TEXT = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return a query that all texts matching ``pattern`` under ``re.ASCII`` satisfy, or ``ANY_TEXT`` if no trigram is required."""
    return _to_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


class TrigramIndex:
    """Maps each of ``trigrams`` to a posting list: the sorted row indices of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]) -> None:
        target_codes = np.array(
            [int.from_bytes(trigram, "big") for trigram in trigrams], np.int64
        )
        data, offsets = to_ragged(pc.ascii_lower(texts))
        # Rule out most positions by their two-byte prefix, using a lookup table that fits in the CPU cache.
        is_target_prefix = np.zeros(1 << 16, bool)
        is_target_prefix[target_codes >> 8] = True
        prefixes = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        positions = np.flatnonzero(is_target_prefix[prefixes])
        codes = prefixes[positions].astype(np.int64) << 8 | data[positions + 2]
        is_target = pc.is_in(codes, pa.array(target_codes)).to_numpy(
            zero_copy_only=False
        )
        positions = positions[is_target]
        codes = codes[is_target]
        rows = np.searchsorted(offsets, positions, side="right") - 1
        entries = np.unique((codes << 32 | rows)[positions + 3 <= offsets[rows + 1]])
        self._all = np.arange(len(texts))
        self._postings = {
            int(entries[start] >> 32).to_bytes(3, "big"): entries[
                start : start + length
            ]
            & 0xFFFFFFFF
            for start, length in zip(*find_runs(entries >> 32))
        }

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the row indices that satisfy ``query`` by intersecting or unioning posting lists, shortest first."""
        if not isinstance(query, Query):
            return self._postings.get(query, self._all[:0])
        postings = sorted(map(self.candidates, query.terms), key=len) or [self._all]
        return functools.reduce(
            np.intersect1d if query.needs_all else np.union1d, postings
        )


# The result of analyzing a subpattern: the exact set of strings it matches, or a query that its matches satisfy.
_RegexInfo = set[bytes] | Query


def _analyze_sequence(parts: Sequence[tuple]) -> _RegexInfo:
    """Concatenate the exact sets of adjacent parts up to the size limit, since longer strings yield more trigrams."""
    segments, exact_strings = [], {b""}
    for info in (_analyze_part(*part) for part in parts):
        if isinstance(info, Query):
            segments, exact_strings = [*segments, exact_strings, info], {b""}
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            segments, exact_strings = [*segments, exact_strings], info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return (
        _all_of(map(_to_query, [*segments, exact_strings]))
        if segments
        else exact_strings
    )


def _analyze_part(opcode: int, argument) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL:
            return {chr(argument).encode(errors="surrogatepass").lower()}
        case syntax.RANGE if argument[1] - argument[0] < _MAX_CHAR_CLASS_SIZE:
            return _merge_alternatives(
                [
                    _analyze_part(syntax.LITERAL, code)
                    for code in range(argument[0], argument[1] + 1)
                ]
            )
        case syntax.IN:
            return _merge_alternatives([_analyze_part(*member) for member in argument])
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives([{b""}, _analyze_sequence(body)])
            required = _analyze_sequence(list(body) * min(min_repeats, 3))
            return required if min_repeats == max_repeats <= 3 else _to_query(required)
    return ANY_TEXT


def _merge_alternatives(alternatives: list[_RegexInfo]) -> _RegexInfo:
    if (
        all(isinstance(info, set) for info in alternatives)
        and len(set().union(*alternatives)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*alternatives)
    return _any_of(map(_to_query, alternatives))


def _to_query(known: _RegexInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if ANY_TEXT in alternatives:
        return ANY_TEXT
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else Query(False, alternatives)
    )
