"""Ridge regression on a numeric feature, a categorical feature and the frequent words of a text column.

The input is scanned once to compute moments per distinct (category, text) pair. Each row has only one category,
so a category's coefficient is its mean residual from the other terms, scaled by a shrinkage factor. Substituting
this into the normal equations gives a small dense system whose size is independent of the number of categories.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfscope.functions.numbers import double_array
from shelfscope.functions.words import distinct_words
from shelfscope.operators.baskets import find_frequent_words
from shelfscope.operators.groups import empty_table
from shelfscope.operators.prepare import quoted_col, filter_usable_rows
from shelfscope.operators.ridge import PENALTY, moments
from shelfscope.workspace import materialize

_TERM_SCHEMA = "kind string, name string, coefficient double"


def fit_ridge_terms(
    df: DataFrame,
    feature_col: str,
    label_col: str,
    category_col: str,
    text_col: str,
    min_support: float,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit the model and return ``kind`` (intercept, feature, category or word), ``name`` and ``coefficient`` per term.

    Each non-null category gets a binary indicator, as does each word with at least ``min_support`` among the
    non-null texts. As in MLlib, the penalty applies to standardized terms; constant terms get a coefficient of 0.
    """
    if penalty <= 0:
        raise ValueError(
            "The penalty must be above 0, or the categories and the intercept have no single solution."
        )
    moments_df = materialize(
        filter_usable_rows(df, [feature_col, label_col])
        .groupBy(
            quoted_col(category_col).cast("string").alias("level"),
            quoted_col(text_col).alias("text"),
        )
        .agg(moments(feature_col, label_col))
        .select(
            "level",
            distinct_words(F.col("text")).alias("items"),
            F.col("moments.n").alias("weight"),
            "moments",
        )
    )
    global_stats = moments_df.agg(*_overall_aggregates()).first()
    if global_stats.n is None:
        return empty_table(df.sparkSession, _TERM_SCHEMA)
    # Collects at most (mean words per text / min_support) rows, regardless of input size.
    word_freqs = dict(
        find_frequent_words(moments_df.dropna(subset="items"), min_support)
        .select("word", "freq")
        .collect()
    )

    means, centered_cols = _dense_vector(global_stats, word_freqs)
    covariance = _outer_product_sum(
        moments_df,
        F.array(*centered_cols),
        F.col("weight") / global_stats.n,
        len(means),
    )
    covariance[np.ix_([1, -1], [1, -1])] += [
        [global_stats.var_x, global_stats.cov],
        [global_stats.cov, global_stats.var_y],
    ]
    scaled_penalty = (
        penalty / math.sqrt(covariance[-1, -1]) if global_stats.label_varies else 0.0
    )

    category_stats_df = _category_stats(
        moments_df, centered_cols, global_stats, scaled_penalty
    )
    explained_cov = _outer_product_sum(
        category_stats_df, F.col("mean"), F.col("share") * F.col("kept"), len(means)
    )
    has_variance = np.array(
        [
            global_stats.feature_varies,
            *(freq < global_stats.n for freq in word_freqs.values()),
        ]
    )
    weights = _solve_weights(
        covariance - explained_cov,
        scaled_penalty * covariance.diagonal(),
        has_variance & global_stats.label_varies,
    )

    dense_terms = [
        _term("intercept", F.lit(None), F.lit(float(weights[0] - weights @ means))),
        _term("feature", F.lit(feature_col), F.lit(float(weights[1]))),
        *(
            _term("word", F.lit(word), F.lit(float(weight)))
            for word, weight in zip(word_freqs, weights[2:])
        ),
    ]
    dense_terms_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.array(*dense_terms))
    )
    return (
        dense_terms_df.union(_category_terms(category_stats_df, weights))
        .toDF("term")
        .select("term.*")
    )


def _dense_vector(
    global_stats: Row, word_freqs: Mapping[str, int]
) -> tuple[np.ndarray, list[Column]]:
    """Return the means and centered columns of the vector (1, feature, words..., label). The 1 is not centered."""
    means = np.array(
        [
            0.0,
            global_stats.mean_x,
            *(freq / global_stats.n for freq in word_freqs.values()),
            global_stats.mean_y,
        ]
    )
    word_indicators = [
        F.when(F.array_contains("items", word), 1.0).otherwise(0.0)
        for word in word_freqs
    ]
    values = [
        F.lit(1.0),
        F.col("moments.mean_x"),
        *word_indicators,
        F.col("moments.mean_y"),
    ]
    return means, [value - float(mean) for value, mean in zip(values, means)]


def _category_stats(
    moments_df: DataFrame,
    centered_cols: Sequence[Column],
    global_stats: Row,
    scaled_penalty: float,
) -> DataFrame:
    """Compute each category's row fraction (``share``), ``mean`` vector and residual shrinkage factor (``kept``)."""
    row_fraction = F.col("weight") / global_stats.n
    has_term = (
        F.col("level").isNotNull()
        & (F.sum("weight") < global_stats.n)
        & F.lit(global_stats.label_varies)
    )
    return moments_df.groupBy("level").agg(
        F.sum(row_fraction).alias("share"),
        F.array(
            *(
                F.sum(row_fraction * value) / F.sum(row_fraction)
                for value in centered_cols
            )
        ).alias("mean"),
        F.when(has_term, 1 / (1 + scaled_penalty * (1 - F.sum(row_fraction))))
        .otherwise(0.0)
        .alias("kept"),
    )


def _solve_weights(
    gram_matrix: np.ndarray, penalties: np.ndarray, active_mask: np.ndarray
) -> np.ndarray:
    """Solve for the dense vector's weights. Inactive features and words get 0, and the final label entry is -1."""
    active_indices = 1 + np.flatnonzero(active_mask)
    solve_indices = np.append(0, active_indices)
    normal_matrix = gram_matrix[np.ix_(solve_indices, solve_indices)] + np.diag(
        np.append(0, penalties[active_indices])
    )
    weights = np.append(np.zeros(len(gram_matrix) - 1), -1.0)
    weights[solve_indices] = np.linalg.solve(
        normal_matrix, gram_matrix[solve_indices, -1]
    )
    return weights


def _category_terms(category_stats_df: DataFrame, weights: np.ndarray) -> DataFrame:
    products = F.zip_with(
        "mean", double_array(weights), lambda value, weight: value * weight
    )
    mean_residual = F.aggregate(
        products, F.lit(0.0), lambda acc, product: acc - product
    )
    return category_stats_df.dropna(subset="level").select(
        _term("category", F.col("level"), F.col("kept") * mean_residual)
    )


def _term(kind: str, name: Column, coefficient: Column) -> Column:
    return F.struct(F.lit(kind), name, coefficient).cast(f"struct<{_TERM_SCHEMA}>")


def _overall_aggregates() -> list[Column]:
    """Return global aggregates of the moments. ``var_x``, ``var_y`` and ``cov`` are within-group components only."""
    stats = F.col("moments")
    averaged_fields = ("mean_x", "mean_y", "var_x", "var_y", "cov")
    return [
        F.sum(stats.n).alias("n"),
        *(
            (F.sum(stats.n * stats[name]) / F.sum(stats.n)).alias(name)
            for name in averaged_fields
        ),
        (F.min(stats.min_x) < F.max(stats.max_x)).alias("feature_varies"),
        (F.min(stats.min_y) < F.max(stats.max_y)).alias("label_varies"),
    ]


def _outer_product_sum(
    df: DataFrame, vector: Column, weight: Column, vector_size: int
) -> np.ndarray:
    """Compute the weighted sum over all rows of the outer product of ``vector`` with itself."""
    exploded_df = df.select(weight.alias("weight"), vector.alias("vector")).select(
        "*", F.posexplode("vector")
    )
    sums = [
        F.sum(F.col("weight") * F.col("col") * F.col("vector")[index])
        for index in range(vector_size)
    ]
    matrix_rows = sorted(exploded_df.groupBy("pos").agg(F.array(*sums)).collect())
    return np.array([values for _, values in matrix_rows])
