"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013), which uses per-feature learning rates and produces
sparse weights. Only nonzero weights are stored, keyed by feature hash, so the hash space can be large enough that
benign phrases almost never collide with toxic ones.

During training, each feature's value is its log-count ratio between the classes (Wang and Manning, 2012). Otherwise
the gradient from a single insult would be spread across the thousands of neutral features in a long text.
"""

from __future__ import annotations

import itertools
import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.arrays import (
    build_byte_lookup,
    hash_ngrams,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_runs,
    hash_words,
)
from shelfscope.llm.documents import sample_labelled_documents
from shelfscope.llm.tasks import Columns, map_groups, map_text_chunks, iter_text_chunks
from shelfscope.workspace import temporary_table

# Pack the feature hash and row index into 64 bits, so a single sort groups the features of all texts.
_ROW_BITS = np.uint64(20)
_ROW_MASK = np.uint64(2**20 - 1)
_BIAS = -1
_FILTER_MASK = 2**20 - 1
# Additive smoothing for both class counts, which shrinks the ratios of rare features towards 1.
_RATIO_SMOOTHING = 4
_IS_WORD_BYTE = build_byte_lookup(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)


class NgramConfig(NamedTuple):
    """Feature extraction settings.

    ``patterns`` lists the word offsets of each n-gram type: by default unigrams, bigrams and skip-bigrams. The first
    ``stem_bytes`` bytes of each word are also a feature (0 disables this), so the model generalizes to unseen word forms.
    """

    patterns: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))
    stem_bytes: int = 6


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters.

    A feature is selected only if its toxic-to-clean log-count ratio is at least ``min_log_ratio``,
    so benign text around an insult does not outweigh it.
    ``alpha`` and ``beta`` set the learning rates; ``l1`` is the sparsity penalty per epoch and ``l2`` the ridge
    penalty. At most ``rows_per_label`` documents are sampled per class, each task trains on about ``shard_bytes`` of
    them, and the model keeps at most the ``max_weights`` largest weights, which bounds the broadcast size.
    """

    grams: NgramConfig = NgramConfig()
    min_log_ratio: float = 1.0
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.0
    epochs: int = 10
    rows_per_label: int = 10_000
    shard_bytes: int = 12 * 1024**2
    max_weights: int = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model, stored as sorted feature hashes and their nonzero weights."""

    grams: NgramConfig
    features: np.ndarray
    weights: np.ndarray
    bias: float


class _Examples(NamedTuple):
    """A binary feature matrix in CSR format with one row per text. ``columns`` holds indices into ``features``."""

    features: np.ndarray
    columns: np.ndarray
    offsets: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Train on the full text of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Shards of the sample are trained in parallel and their weights averaged. Sharding and example order are derived
    from the ids, so the model does not depend on partitioning or retries. Other labels and null ids are ignored.
    Ids are deduplicated, with conflicting labels resolved as toxic. Without labels, every score is 0.5.
    """
    sample_df = sample_labelled_documents(docs, labels, (0, 1), settings.rows_per_label)
    with temporary_table(sample_df) as materialized_df:
        total_bytes = (
            materialized_df.agg(F.sum(F.octet_length("text") + 256)).first()[0] or 1
        )
        num_shards = math.ceil(total_bytes / settings.shard_bytes)
        sharded_df = materialized_df.withColumn(
            "shard", F.pmod(F.hash("doc_id"), num_shards)
        )
        weights_df = map_groups(
            sharded_df,
            ["shard"],
            lambda shard: _train_shard(shard, settings),
            "feature long, weight double",
        )
        # Sum as decimals so the result does not depend on aggregation order.
        mean = F.sum(F.col("weight").cast("decimal(20,10)")).cast("double") / num_shards
        averaged_df = weights_df.groupBy("feature").agg(mean.alias("weight"))
        sorted_df = averaged_df.orderBy(
            F.col("feature") != _BIAS, F.abs("weight").desc(), "feature"
        )
        top_weights = (
            sorted_df.limit(settings.max_weights + 1).toArrow().sort_by("feature")
        )
    features = top_weights["feature"].to_numpy()
    weights = top_weights["weight"].to_numpy()
    is_bias = features == _BIAS
    return ToxicityModel(
        settings.grams,
        features[~is_bias],
        weights[~is_bias],
        float(weights[is_bias].sum()),
    )


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text: Column | str = "text"
) -> Column:
    """Return the probability that the full text is toxic. Null or empty text is scored on the bias alone."""
    feature_filter = np.zeros(_FILTER_MASK + 1, bool)
    feature_filter[model.features & _FILTER_MASK] = True
    broadcast_model = spark.sparkContext.broadcast(
        (feature_filter, model.features, model.weights)
    )
    ngram_config, bias = model.grams, model.bias
    return map_text_chunks(
        text,
        lambda texts: _sigmoid(
            bias + _compute_margins(texts, ngram_config, *broadcast_model.value)
        ),
        "double",
    )


def _compute_margins(
    texts: pa.Array,
    ngram_config: NgramConfig,
    feature_filter: np.ndarray,
    model_features: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    occurrences = _extract_feature_occurrences(texts, ngram_config)
    candidates = occurrences[
        feature_filter[(occurrences >> _ROW_BITS).astype(np.int64) & _FILTER_MASK]
    ]
    features, rows = _deduplicate_occurrences(candidates)
    indices = np.searchsorted(model_features, features).clip(
        max=len(model_features) - 1
    )
    return np.bincount(
        rows, weights[indices] * (model_features[indices] == features), len(texts)
    )


def _extract_feature_occurrences(
    texts: pa.Array, ngram_config: NgramConfig
) -> np.ndarray:
    """Return all feature occurrences, packed with the hash in the high bits and the row index in the low bits."""
    texts = pc.utf8_lower(texts)
    word_hashes, offsets = hash_words(texts, _IS_WORD_BYTE)
    rows = offsets_to_row_indices(offsets, np.uint64)
    occurrences = (
        [
            hash_words(texts, _IS_WORD_BYTE, ngram_config.stem_bytes)[0] & ~_ROW_MASK
            | rows
        ]
        if ngram_config.stem_bytes
        else []
    )
    for pattern in ngram_config.patterns:
        max_offset = min(max(pattern), len(rows))
        starts = np.flatnonzero(rows[: len(rows) - max_offset] == rows[max_offset:])
        occurrences.append(
            hash_ngrams(word_hashes, starts, pattern) & ~_ROW_MASK | rows[starts]
        )
    return np.concatenate(occurrences)


def _deduplicate_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and rows of the distinct occurrences, ordered by feature. Sorts ``occurrences`` in place."""
    occurrences.sort()
    distinct = occurrences[find_runs(occurrences)[0]]
    return (distinct >> _ROW_BITS).view(np.int64), (distinct & _ROW_MASK).astype(
        np.int32
    )


def _build_examples(texts: pa.Array, ngram_config: NgramConfig) -> _Examples:
    """Build the feature matrix, dropping features that occur only once across all texts as uninformative."""
    occurrences = np.concatenate(
        [
            _extract_feature_occurrences(chunk, ngram_config) + rows.start
            for rows, chunk in iter_text_chunks(texts)
        ]
    )
    occurrences.sort()
    is_repeat = (occurrences[1:] ^ occurrences[:-1]) <= _ROW_MASK
    occurrences = occurrences[
        (np.append(is_repeat, False) | np.insert(is_repeat, 0, False))[
            : len(occurrences)
        ]
    ]
    features, rows = _deduplicate_occurrences(occurrences)
    starts, counts = find_runs(features)
    columns = offsets_to_row_indices(lengths_to_offsets(counts))[
        np.argsort(rows, kind="stable")
    ]
    return _Examples(
        features[starts],
        columns,
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
    )


def _select_features(
    examples: _Examples, labels: np.ndarray, min_log_ratio: float
) -> tuple[_Examples, np.ndarray]:
    """Keep features that occur in multiple toxic texts and reach ``min_log_ratio``. Return the examples and log ratios."""
    rows = offsets_to_row_indices(examples.offsets, np.int32)
    num_features = len(examples.features)
    is_toxic = (labels == 1)[rows]
    toxic_counts, clean_counts = (
        np.bincount(examples.columns[mask], minlength=num_features)
        for mask in (is_toxic, ~is_toxic)
    )
    toxic_fraction = (toxic_counts.sum() + 1) / (len(rows) + 2)
    log_ratios = np.log(
        (toxic_counts / toxic_fraction + _RATIO_SMOOTHING)
        / (clean_counts / (1 - toxic_fraction) + _RATIO_SMOOTHING)
    )
    feature_mask = (log_ratios >= min_log_ratio) & (toxic_counts > 1)
    entry_mask = feature_mask[examples.columns]
    columns = (np.cumsum(feature_mask) - 1)[examples.columns[entry_mask]]
    offsets = lengths_to_offsets(np.bincount(rows[entry_mask], minlength=len(labels)))
    return (
        _Examples(examples.features[feature_mask], columns, offsets),
        log_ratios[feature_mask],
    )


def _train_shard(shard: pa.Table, settings: FtrlSettings) -> Columns:
    shard = shard.sort_by("doc_id")
    labels, examples = shard["label"].to_numpy(), _build_examples(
        shard["text"].combine_chunks(), settings.grams
    )
    examples, log_ratios = _select_features(examples, labels, settings.min_log_ratio)
    row_slices = [
        slice(start, end) for start, end in itertools.pairwise(examples.offsets)
    ]
    weight_state = _FtrlState(len(examples.features), settings)
    bias_state = _FtrlState(1, settings)
    rng = np.random.default_rng(0)
    all_columns = slice(None)
    for epoch in range(settings.epochs):
        # Gradients accumulate across epochs, so the L1 threshold must scale with the epoch count.
        l1 = settings.l1 * (epoch + 1)
        for row in rng.permutation(len(labels)):
            columns = examples.columns[row_slices[row]]
            weights = weight_state.weights(columns, l1)
            intercept = bias_state.weights(all_columns, 0.0)
            error = (
                _sigmoid(intercept + (weights * log_ratios[columns]).sum())
                - labels[row]
            )
            weight_state.update(columns, weights, error * log_ratios[columns])
            bias_state.update(all_columns, intercept, error)
    # Premultiply by the log ratios so that scoring only has to sum the weights of the features present.
    weights = (
        weight_state.weights(all_columns, settings.l1 * settings.epochs) * log_ratios
    )
    return {
        "feature": np.append(examples.features[weights != 0], _BIAS),
        "weight": np.append(
            weights[weights != 0], bias_state.weights(all_columns, 0.0)
        ),
    }


class _FtrlState:
    """Per-coordinate FTRL state: the adjusted gradient sum and the square root of the sum of squared gradients."""

    def __init__(self, num_coordinates: int, settings: FtrlSettings) -> None:
        self._settings = settings
        self._sums = np.zeros(num_coordinates)
        self._roots = np.zeros(num_coordinates)

    def weights(self, columns: np.ndarray | slice, l1: float) -> np.ndarray:
        sums = self._sums[columns]
        settings = self._settings
        return (sums.clip(-l1, l1) - sums) / (
            (settings.beta + self._roots[columns]) / settings.alpha + settings.l2
        )

    def update(
        self, columns: np.ndarray | slice, weights: np.ndarray, gradients: np.ndarray
    ) -> None:
        old_roots = self._roots[columns]
        new_roots = np.sqrt(old_roots * old_roots + gradients * gradients)
        self._sums[columns] += (
            gradients - (new_roots - old_roots) / self._settings.alpha * weights
        )
        self._roots[columns] = new_roots


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
