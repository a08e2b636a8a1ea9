"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.arrays import lengths_to_offsets, offsets_to_row_indices, find_runs
from shelfscope.llm.tasks import (
    Columns,
    map_partitions,
    map_text_chunks,
    iter_text_chunks,
)
from shelfscope.session import MAX_BROADCAST_BYTES, max_broadcast_bytes

UNDETERMINED = "und"

_SPACE = np.uint32(ord(" "))
_MULTIPLIER = np.uint32(0x9E3779B1)
# The row index, bucket and truncation flag are packed into 32 bits, and a chunk has at most about 1,000 rows.
_MAX_BUCKET_BITS = 20
# Short texts are sorted in batches of about this many characters to avoid one sort call per text.
_SORT_CHARACTERS = 512
# The prior odds that a text is in none of the model's languages.
_UNKNOWN_ODDS = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihoods`` has a row per language and a column per hash bucket of n-grams up to ``max_order``."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int
    bucket_bits: int


class _SparseCounts(NamedTuple):
    """Sparse text-by-bucket count matrix in coordinate (COO) format, sorted by n-gram order and then by row."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def fit_languages(
    docs: DataFrame, max_order: int = 4, bucket_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    Counts are aggregated map-side, so each task shuffles at most one matrix, however skewed the languages are.
    If there are no labelled rows, the model has no languages. Raises ``ValueError`` if there are too many
    languages to broadcast the matrix.
    """
    if not 1 <= bucket_bits <= _MAX_BUCKET_BITS:
        raise ValueError(
            f"bucket_bits must be from 1 to {_MAX_BUCKET_BITS}, not {bucket_bits}."
        )
    labelled_docs = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    max_languages = max_broadcast_bytes(docs.sparkSession) // (4 << bucket_bits)
    doc_counts = dict(
        sorted(labelled_docs.groupBy("lang").count().take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages: lower bucket_bits or raise {MAX_BROADCAST_BYTES}."
        )
    languages = tuple(doc_counts)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        # The extra column collects truncated n-grams and is dropped from the output.
        width = (1 << bucket_bits) + 1
        totals = np.zeros((len(languages), width), np.int64)
        for batch in batches:
            lang_indices = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.uint32)
            )
            for rows, texts in iter_text_chunks(batch["text"]):
                flat_indices, offsets = _ngram_buckets(texts, max_order, bucket_bits)
                flat_indices += np.repeat(lang_indices[rows] * width, np.diff(offsets))
                for order_indices in flat_indices:
                    np.add.at(totals.ravel(), order_indices, 1)
        for lang_index, bucket_counts in enumerate(totals[:, :-1]):
            buckets = np.flatnonzero(bucket_counts)
            yield {
                "cell": (lang_index << bucket_bits) + buckets,
                "count": bucket_counts[buckets],
            }

    partial_counts = map_partitions(
        labelled_docs, count_partition, "cell long, count long"
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.full((len(languages), 1 << bucket_bits), float(smoothing))
    counts.flat[cell_counts["cell"].to_numpy()] += cell_counts["count"].to_numpy()
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    return LanguageModel(languages, log_priors, log_likelihoods, max_order, bucket_bits)


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct with the full text's most likely language (``lang``) and its posterior probability (``score``).

    The posterior includes an unknown-language class with a uniform n-gram distribution. Gibberish and unseen
    scripts therefore score near 0, instead of being assigned the closest language with full confidence.

    Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first.
    """
    broadcast_weights = spark.sparkContext.broadcast(model.log_likelihoods)
    labels = np.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    max_order = model.max_order
    bucket_bits = model.bucket_bits

    def predict(texts: pa.Array) -> pa.Array:
        best_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        ngrams = _ngram_counts(texts, max_order, bucket_bits)
        run_starts, _ = find_runs(ngrams.rows)
        scored_rows, run_to_text = np.unique(
            ngrams.rows[run_starts], return_inverse=True
        )

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(run_to_text, weights=np.add.reduceat(values, run_starts))

        if len(scored_rows) and len(log_priors):
            log_likelihoods = [
                sum_by_text(row.take(ngrams.buckets) * ngrams.counts)
                for row in broadcast_weights.value
            ]
            # All n-gram orders cover the same characters, so average their log-likelihoods instead of summing them.
            logits = np.column_stack(log_likelihoods) / max_order + log_priors
            unknown_logits = (
                np.log(_UNKNOWN_ODDS)
                - sum_by_text(ngrams.counts) * np.log(2**bucket_bits) / max_order
            )
            log_normalizer = np.logaddexp(
                np.logaddexp.reduce(logits, axis=1), unknown_logits
            )
            best_indices[scored_rows] = logits.argmax(axis=1)
            scores[scored_rows] = np.exp(logits.max(axis=1) - log_normalizer)
        return pa.StructArray.from_arrays(
            [labels[best_indices], scores], ["lang", "score"]
        )

    return map_text_chunks(text, predict, "struct<lang string, score double>")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Filter ``docs`` to the rows whose predicted language scores at least ``min_score``.

    Texts that are null, empty or have no letters are always dropped. A model with no languages cannot score
    the remaining rows, so they are all kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        predict_language(docs.sparkSession, model)["score"]
        >= max(min_score, np.finfo(float).tiny)
    )


def _ngram_counts(texts: pa.Array, max_order: int, bucket_bits: int) -> _SparseCounts:
    """Count the n-grams in each text, so that each distinct n-gram needs only one lookup per language."""
    keys, offsets = _ngram_buckets(texts, max_order, bucket_bits)
    truncated_flag = 1 << bucket_bits
    row_shift = bucket_bits + 1
    keys |= offsets_to_row_indices(offsets, np.uint32) << row_shift
    # The keys are already grouped by order and text, and many small sorts are cheaper than one large sort.
    batch_starts, _ = find_runs(offsets // _SORT_CHARACTERS)
    for start, end in itertools.pairwise([*offsets[batch_starts], offsets[-1]]):
        keys[:, start:end].sort()
    run_starts, counts = find_runs(keys.ravel())
    run_keys = keys.take(run_starts)
    is_complete = (run_keys & truncated_flag) == 0
    run_keys = run_keys[is_complete]
    counts = counts[is_complete]
    return _SparseCounts(
        run_keys >> row_shift,
        (run_keys & (truncated_flag - 1)).astype(np.int64),
        counts,
    )


def _ngram_buckets(
    texts: pa.Array, max_order: int, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash bucket at each position of the normalized texts (one row per order) and their offsets.

    An n-gram truncated by the end of its text gets the sentinel ``2**bucket_bits``, one past the last bucket.
    """
    code_points, offsets = _normalize_to_code_points(texts)
    buckets = np.empty((max_order, len(code_points)), np.uint32)
    hashes = np.zeros(len(code_points), np.uint32)
    for lookahead in range(min(max_order, len(code_points))):
        n_ngrams = len(code_points) - lookahead
        hashes = (
            (hashes[:n_ngrams] ^ (hashes[:n_ngrams] >> 15)) + code_points[lookahead:]
        ) * _MULTIPLIER
        np.right_shift(hashes, 32 - bucket_bits, out=buckets[lookahead, :n_ngrams])
    for lookahead in range(1, max_order):
        buckets[lookahead:, offsets[offsets >= lookahead] - lookahead] = (
            1 << bucket_bits
        )
    return buckets, offsets


def _normalize_to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a ragged array of lowercase code points, with a single space around each run of letters."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    code_points = _blank_non_letters(
        np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), np.uint32)
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    is_letter = code_points != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    return code_points[keep_mask], lengths_to_offsets(lengths)


def _blank_non_letters(code_points: np.ndarray) -> np.ndarray:
    """Replace non-letters with spaces. The slow Unicode check runs once per distinct code point."""
    distinct = np.flatnonzero(np.bincount(code_points) > 0).astype(np.uint32)
    letters = distinct[np.char.isalpha(distinct.view("<U1"))]
    lookup_table = np.full(distinct[-1] + 1, _SPACE)
    lookup_table[letters] = letters
    return lookup_table.take(code_points)
