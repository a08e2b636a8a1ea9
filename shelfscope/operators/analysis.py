"""Standard table analysis: a profile and four models, computed for the whole table or per group."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.formatting import format_top_pattern
from shelfscope.operators.baskets import to_baskets, find_top_pattern
from shelfscope.operators.concurrency import run_concurrently
from shelfscope.operators.groups import merge_group_results
from shelfscope.operators.isotonic import fit_isotonic, training_rmse
from shelfscope.operators.kmeans import CLUSTERS, SEED, fit_kmeans
from shelfscope.operators.prepare import quoted_col, column_as_double, require_columns
from shelfscope.operators.profile import FALLBACK_RANGE, positive_range
from shelfscope.operators.ridge import PENALTY, moments, with_line_coefficients


@dataclass(frozen=True)
class AnalysisSpec:
    """Input columns and model parameters for an analysis. The defaults suit app-store listings.

    The regressions predict ``measure`` from ``feature``, k-means clusters on both, and ``text`` is mined for its
    most frequent word. The labels are the display names of the two numeric columns in reports.
    """

    measure: str = "rating"
    feature: str = "reviews_count"
    text: str = "developer"
    penalty: float = PENALTY
    clusters: int = CLUSTERS
    seed: int = SEED
    min_support: float = 0.01
    measure_label: str = "Rating"
    feature_label: str = "Reviews"
    fallback_range: tuple[float, float] = FALLBACK_RANGE

    @property
    def columns(self) -> tuple[str, str, str]:
        return self.measure, self.feature, self.text


def select_analysis_columns(
    df: DataFrame, spec: AnalysisSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Select ``by``, the measure as ``y``, the feature as ``x``, and ``text``. Raises if a column is missing."""
    require_columns(df, [*by, *spec.columns])
    return df.select(
        *by,
        column_as_double(df, spec.measure).alias("y"),
        column_as_double(df, spec.feature).alias("x"),
        quoted_col(spec.text).cast("string").alias("text"),
    )


def analyze(
    rows: DataFrame,
    spec: AnalysisSpec,
    by: Sequence[str] = (),
    with_centers: bool = True,
    facts: Sequence[DataFrame] = (),
) -> DataFrame:
    """Profile each group and fit its models, returning one result row per group.

    ``rows`` is the output of :func:`select_analysis_columns` and is scanned once per model.

    The profile columns are ``total_rows``, ``min_measure`` and ``max_measure``. The models are fitted on the ``n``
    rows where ``x`` and ``y`` are both finite. If there are none, ``slope``, ``intercept``, ``isotonic_rmse`` and
    ``centers`` are null. ``top_pattern`` always contains a message.

    ``facts`` are additional DataFrames with one row per group, whose columns are merged into the result. A group
    that appears only in ``facts`` gets the same results as an empty table.
    """
    steps = [
        _profile_and_fit_linear,
        _compute_isotonic_rmse,
        _find_top_word,
        *([center_lists] if with_centers else []),
    ]
    step_results = run_concurrently(
        rows.sparkSession, *(functools.partial(step, rows, spec, by) for step in steps)
    )
    message = format_top_pattern(F.col("baskets"), F.col("pattern"), F.col("freq"))
    fallback_min, fallback_max = spec.fallback_range
    return (
        merge_group_results([*step_results, *facts], by)
        .fillna(
            {
                "total_rows": 0,
                "n": 0,
                "min_measure": fallback_min,
                "max_measure": fallback_max,
            }
        )
        .withColumn("top_pattern", message)
        .drop("baskets", "pattern", "freq")
    )


def center_lists(
    rows: DataFrame, spec: AnalysisSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Fit k-means and return each group's ``centers``, omitting groups that have none.

    ``centers`` is a sorted array of structs with the fields ``cluster``, ``measure`` and ``feature``.
    """
    center = F.struct(
        "cluster",
        F.col("center")[1].alias("measure"),
        F.col("center")[0].alias("feature"),
    )
    model = fit_kmeans(rows, ["x", "y"], by, spec.clusters, spec.seed)
    return (
        model.groupBy(*by)
        .agg(F.sort_array(F.collect_list(center)).alias("centers"))
        .filter(F.size("centers") > 0)
    )


def _profile_and_fit_linear(
    rows: DataFrame, spec: AnalysisSpec, by: Sequence[str]
) -> DataFrame:
    measure_range = positive_range(F.col("y"), "measure", spec.fallback_range)
    stats = rows.groupBy(*by).agg(
        F.count("*").alias("total_rows"), *measure_range, moments("x", "y")
    )
    return with_line_coefficients(stats, spec.penalty).drop("moments")


def _compute_isotonic_rmse(
    rows: DataFrame, _spec: AnalysisSpec, by: Sequence[str]
) -> DataFrame:
    return training_rmse(fit_isotonic(rows, "x", "y", by), by).select(
        *by, F.col("rmse").alias("isotonic_rmse")
    )


def _find_top_word(rows: DataFrame, spec: AnalysisSpec, by: Sequence[str]) -> DataFrame:
    return find_top_pattern(to_baskets(rows, "text", by), spec.min_support, by)
