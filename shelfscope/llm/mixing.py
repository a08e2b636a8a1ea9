"""Resample a corpus to target domain weights using soft domain assignments, entirely in Spark SQL.

A document with n tokens, posteriors p and sampling rate r contributes an expected r * n * p[k] tokens to domain k.
The rates minimise the squared distance between those totals and the targets, subject to 0 <= r <= max_rate, using
projected gradient descent. Each step runs one aggregation over the documents; rates are never collected to the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.documents import DOC_KEY_COLUMNS, repeat_documents, uniform_draw
from shelfscope.llm.domains import predict_domain_posteriors, fit_domains
from shelfscope.workspace import materialize

_STEPS_PER_CHECKPOINT = 12


@dataclass(frozen=True)
class Mixture:
    """Mixture settings: domain weights, token budget as a multiple of the corpus size, and maximum epochs."""

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 1

    def __post_init__(self) -> None:
        values = [*self.weights.values(), self.budget, self.max_rate]
        if not any(self.weights.values()) or not all(
            0 <= value < math.inf for value in values
        ):
            raise ValueError(
                f"Some weight must be positive, and no number negative or infinite: {self}"
            )


def plan_mixture(docs: DataFrame, labels: DataFrame, mixture: Mixture) -> DataFrame:
    """Build a sampling plan with one row per distinct id and text.

    The plan has ``rows``, ``n_tokens``, ``posteriors`` by domain, ``rate`` and ``copies``. ``labels`` maps ``doc_id``
    to a domain ``label`` for a subset of the documents. ``copies`` is the rate, stochastically rounded using a hash
    of the document so that its expected value equals the rate. Duplicate rows are all counted and share one plan
    row. Null and empty texts have no tokens and get the rate of an average document. Other columns are ignored.

    The weight of a domain without labelled documents is redistributed to the others. If no domain has any, all
    documents get the same rate. A target that is infeasible under ``max_rate`` is matched as closely as possible.
    """
    model = fit_domains(docs, labels, mixture.weights)
    weights = [mixture.weights[domain] for domain in model.domains]
    rates_df = fit_rates(
        materialize(predict_domain_posteriors(docs, model)),
        weights,
        mixture.budget,
        mixture.max_rate,
    )
    copies = F.floor(F.col("rate") + uniform_draw(mixture.seed, *DOC_KEY_COLUMNS)).cast(
        "int"
    )
    domain_names = F.array(*map(F.lit, model.domains)).cast("array<string>")
    return rates_df.withColumns(
        {"posteriors": F.map_from_arrays(domain_names, "posteriors"), "copies": copies}
    )


def mix_documents(docs: DataFrame, labels: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mixture`, preserving all columns."""
    return repeat_documents(docs, plan_mixture(docs, labels, mixture))


def fit_rates(
    posteriors_df: DataFrame,
    weights: Sequence[float],
    budget: float,
    max_rate: float,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Fit a sampling rate for each document and add it as the ``rate`` column.

    ``posteriors_df`` must be materialized and have ``rows``, ``n_tokens`` and one posterior per weight. Gradient
    descent starts from uniform rates, so it favours near-uniform solutions among those that meet the targets. It
    stops when a step changes no domain's total by more than ``tolerance``, as a fraction of the corpus's tokens.
    """
    rates_df = posteriors_df.withColumn("rate", F.lit(float(min(budget, max_rate))))
    if not any(weights):
        return rates_df
    posteriors = [F.col("posteriors")[i] for i in range(len(weights))]
    overlap = _token_weighted_means(
        posteriors_df, [a * b for a, b in itertools.product(posteriors, repeat=2)]
    )
    overlap = overlap.reshape(len(weights), len(weights))
    # Precondition the residuals with the inverse domain overlap matrix. A unit step is then exact as long as no
    # rate hits a bound, and never overshoots, even for very small or heavily overlapping domains.
    preconditioner = np.linalg.pinv(overlap, 1e-9, hermitian=True)
    targets = budget * np.array(weights) / sum(weights)

    rate, totals = F.col("rate"), min(budget, max_rate) * overlap.sum(axis=1)
    for step in itertools.count(1):
        update = sum(
            p * float(coef)
            for p, coef in zip(posteriors, preconditioner @ (targets - totals))
        )
        rate = F.least(F.greatest(rate + update, F.lit(0.0)), F.lit(float(max_rate)))
        updated_df = rates_df.withColumn("rate", rate)
        prev_totals, totals = totals, _token_weighted_means(
            updated_df, [F.col("rate") * p for p in posteriors]
        )
        if (
            np.abs(totals - prev_totals).max() <= tolerance
            or np.abs(totals - targets).max() <= tolerance
        ):
            return updated_df
        if step % _STEPS_PER_CHECKPOINT == 0:
            rates_df = materialize(updated_df)
            rate = F.col("rate")


def _token_weighted_means(df: DataFrame, values: Sequence[Column]) -> np.ndarray:
    """Return the token-weighted mean of each of ``values``, or zeros if there are no tokens."""
    tokens = F.col("rows") * F.col("n_tokens")
    total_tokens, *weighted_sums = df.agg(
        F.sum(tokens), *(F.sum(tokens * value) for value in values)
    ).first()
    return (
        np.array(weighted_sums) / total_tokens
        if total_tokens
        else np.zeros(len(values))
    )
