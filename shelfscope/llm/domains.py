"""Soft domain classification of documents, using naive Bayes implemented in pure Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.binding import evaluate_once
from shelfscope.llm.documents import (
    DOC_KEY_COLUMNS,
    build_doc_key,
    sample_labelled_documents,
    text_or_empty,
)
from shelfscope.workspace import materialize

# Caps the model's row count. Each row holds one value per domain, so the model is safe to broadcast.
WORD_BUCKETS = 1 << 16

_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model. ``weights`` maps each word hash ``bucket`` to ``log_likelihoods``, in ``domains`` order."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: Collection[str],
    rows_per_domain: int = 2000,
) -> DomainModel:
    """Fit a classifier for ``domains`` on ``docs``, using the ``doc_id`` and ``label`` columns of ``labels``.

    Samples at most ``rows_per_domain`` documents per domain by hash. Null labels and labels outside ``domains``
    are ignored, and domains with no labelled documents are excluded from the model.
    """
    labels = labels.filter(F.col("label").isin(list(domains)))
    words = sample_labelled_documents(docs, labels, domains, rows_per_domain).select(
        "label", _explode_words()
    )
    counts = materialize(
        words.groupBy("label", _word_bucket().alias("bucket")).count().dropna()
    )
    word_totals = dict(sorted(counts.groupBy("label").agg(F.sum("count")).collect()))
    label_counts = dict(labels.groupBy("label").count().collect())

    def log_likelihood(domain: str) -> Column:
        count = F.sum(F.when(F.col("label") == domain, F.col("count")).otherwise(0))
        return F.log(
            (count + _SMOOTHING) / (word_totals[domain] + _SMOOTHING * WORD_BUCKETS)
        )

    log_likelihoods = F.array(*map(log_likelihood, word_totals)).cast("array<double>")
    weights = counts.groupBy("bucket").agg(log_likelihoods.alias("log_likelihoods"))
    log_priors = tuple(
        math.log(label_counts[domain] / sum(label_counts.values()))
        for domain in word_totals
    )
    return DomainModel(tuple(word_totals), log_priors, weights)


def predict_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return the row count (``rows``), ``n_tokens`` and domain ``posteriors`` for each distinct id and text.

    Tokens are split on ASCII whitespace. Their scores are aggregated map-side, so only one small row per
    document is shuffled. Null or empty text has no tokens, and its posteriors equal the priors.
    """
    words = docs.select(
        evaluate_once(F.struct(*build_doc_key())).alias("row"), "text"
    ).select("row.*", _explode_words())
    word_scores = words.withColumn("bucket", _word_bucket()).join(
        F.broadcast(model.weights), "bucket", "left"
    )
    domain_indices = range(len(model.domains))
    doc_totals = word_scores.groupBy(*DOC_KEY_COLUMNS).agg(
        F.count_if(F.col("place") == 0).alias("rows"),
        F.count("bucket").alias("words"),
        *(F.sum(F.col("log_likelihoods")[i]).alias(f"sum_{i}") for i in domain_indices),
    )
    n_tokens = F.expr("words div rows")
    # Words are far from independent, which makes plain naive Bayes overconfident. Dividing by the square root of
    # the token count keeps the posteriors soft for short and mixed-domain documents.
    scale = F.col("rows") * F.sqrt(F.greatest(n_tokens, F.lit(1)))
    scores = (
        F.coalesce(f"sum_{i}", F.lit(0.0)) / scale + model.log_priors[i]
        for i in domain_indices
    )
    logits = F.array(*scores).cast("array<double>")
    doc_logits = doc_totals.select(
        *DOC_KEY_COLUMNS, "rows", n_tokens.alias("n_tokens"), logits.alias("evidence")
    )
    odds = doc_logits.withColumn(
        "odds", F.transform("evidence", lambda x: F.exp(x - F.array_max("evidence")))
    )
    total = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    return odds.withColumn("posteriors", F.transform("odds", lambda x: x / total)).drop(
        "evidence", "odds"
    )


def _explode_words() -> Column:
    return F.posexplode(F.split(text_or_empty(), r"\s+")).alias("place", "word")


def _word_bucket() -> Column:
    """Return the hash bucket of ``word``, or null for the empty tokens that splitting leaves at either end."""
    return F.when(F.col("word") != "", F.hash("word").bitwiseAND(WORD_BUCKETS - 1))
