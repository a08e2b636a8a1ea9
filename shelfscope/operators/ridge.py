"""Closed-form ridge regression on a single feature.

The coefficients and RMSE are computed from a few moments using built-in aggregates, so a single pass fits any
number of groups of any size, in batch or streaming queries. The penalty applies to standardized data, so the
results match MLlib's ``LinearRegression`` with the same ``regParam``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.numbers import finite_or_null
from shelfscope.operators.groups import join_group_values, rank_top_n
from shelfscope.operators.prepare import quoted_col, is_usable

PENALTY = 0.01
MOMENTS_TYPE = (
    "struct<n bigint, mean_x double, mean_y double, var_x double, var_y double, cov double, "
    "min_x double, max_x double, min_y double, max_y double>"
)


def moments(feature_col: str, label_col: str) -> Column:
    """Return an aggregate struct of population moments over the rows where both columns are finite."""
    is_valid = is_usable([feature_col, label_col])
    x = F.when(is_valid, quoted_col(feature_col))
    y = F.when(is_valid, quoted_col(label_col))
    return F.struct(
        F.count(x).alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.var_pop(x).alias("var_x"),
        F.var_pop(y).alias("var_y"),
        F.covar_pop(x, y).alias("cov"),
        # Use min and max to detect constant columns, since floating-point error can make their variance nonzero.
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
        F.min(y).alias("min_y"),
        F.max(y).alias("max_y"),
    ).alias("moments")


def pooled_moments(mean_x: Column, mean_y: Column) -> Column:
    """Return an aggregate expression that merges partial ``moments``, given the pooled means."""
    partial = F.col("moments")
    dx = partial.mean_x - mean_x
    dy = partial.mean_y - mean_y

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(partial.n * value), F.sum(partial.n))

    return F.struct(
        F.coalesce(F.sum(partial.n), F.lit(0)).alias("n"),
        weighted_mean(partial.mean_x).alias("mean_x"),
        weighted_mean(partial.mean_y).alias("mean_y"),
        weighted_mean(partial.var_x + dx * dx).alias("var_x"),
        weighted_mean(partial.var_y + dy * dy).alias("var_y"),
        weighted_mean(partial.cov + dx * dy).alias("cov"),
        F.min(partial.min_x).alias("min_x"),
        F.max(partial.max_x).alias("max_x"),
        F.min(partial.min_y).alias("min_y"),
        F.max(partial.max_y).alias("max_y"),
    ).alias("moments")


def pool_moments(
    partials_df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge partial ``moments`` per group and compute any extra ``aggregates``. Expects few rows per group."""
    partial = F.col("moments")
    window = Window.partitionBy(*by)
    means = {
        f"group_{name}": F.try_divide(
            F.sum(partial.n * partial[name]).over(window), F.sum(partial.n).over(window)
        )
        for name in ("mean_x", "mean_y")
    }
    return (
        partials_df.withColumns(means)
        .groupBy(*by)
        .agg(pooled_moments(*map(F.col, means)), *aggregates)
    )


def with_line_coefficients(
    df: DataFrame, penalty: float | Column = PENALTY
) -> DataFrame:
    """Add ``n``, ``slope`` and ``intercept``, computed from the ``moments`` column.

    The slope is 0 if the feature or label is constant. Slope and intercept are null if ``n`` is 0.
    """
    stats = F.col("moments")
    is_constant = (stats.min_x == stats.max_x) | (stats.min_y == stats.max_y)
    shrinkage = 1 + F.try_divide(F.lit(penalty), F.sqrt(stats.var_y))
    slope = F.when(is_constant, 0.0).otherwise(
        F.try_divide(stats.cov, stats.var_x * shrinkage)
    )
    slope_df = df.withColumns({"n": stats.n, "slope": slope})
    return slope_df.withColumn(
        "intercept", stats.mean_y - F.col("slope") * stats.mean_x
    )


def line_rmse(eval_moments: Column) -> Column:
    """Compute the RMSE of the model in ``slope`` and ``intercept`` from the moments of the evaluation data."""
    slope = F.col("slope")
    bias = eval_moments.mean_y - slope * eval_moments.mean_x - F.col("intercept")
    variance = (
        eval_moments.var_y
        - 2 * slope * eval_moments.cov
        + slope * slope * eval_moments.var_x
    )
    return F.sqrt(F.greatest(variance, F.lit(0.0)) + bias * bias)


def fit_line(
    df: DataFrame,
    feature_col: str,
    label_col: str,
    by: Sequence[str] = (),
    penalty: float = PENALTY,
) -> DataFrame:
    """Return ``n``, ``slope``, ``intercept``, training ``rmse`` and ``mean_label`` for each group with valid rows."""
    models_df = with_line_coefficients(
        df.groupBy(*by).agg(moments(feature_col, label_col)), penalty
    ).filter(F.col("n") > 0)
    stats = F.col("moments")
    return models_df.select(
        *by,
        "n",
        "slope",
        "intercept",
        line_rmse(stats).alias("rmse"),
        stats.mean_y.alias("mean_label"),
    )


def predict_line(
    df: DataFrame, model_df: DataFrame, feature_col: str, output_col: str = "prediction"
) -> DataFrame:
    """Add unclipped predictions from a single-row model, or null if it is missing or the feature is not finite."""
    coefficients_df = model_df.select(F.struct("slope", "intercept").alias("line"))
    prediction = F.col("line.intercept") + F.col("line.slope") * finite_or_null(
        quoted_col(feature_col)
    )
    return (
        join_group_values(df, coefficients_df)
        .withColumn(output_col, prediction)
        .drop("line")
    )


def cross_validate(
    df: DataFrame,
    feature_col: str,
    label_col: str,
    group_col: str,
    penalties: Sequence[float],
    num_folds: int = 5,
) -> DataFrame:
    """Run grouped k-fold cross-validation over ``penalties``.

    Returns ``folds``, ``mean_rmse``, ``worst_rmse`` and ``is_best`` per ``penalty``; ties go to the smaller penalty.
    A row's fold is the integer ``group_col`` modulo ``num_folds``, so a group never spans the train and test sets.
    The input is scanned once, as all fits and scores are computed from per-fold moments.
    """
    fold_moments_df = df.groupBy(
        F.pmod(quoted_col(group_col), F.lit(num_folds)).alias("fold")
    ).agg(moments(feature_col, label_col))
    # Only one row per fold remains, so coalesce to a single partition to avoid further shuffles.
    assignments_df = (
        fold_moments_df.filter(F.col("moments.n") > 0)
        .coalesce(1)
        .withColumn("held_out", F.explode(F.sequence(F.lit(0), F.lit(num_folds - 1))))
        .withColumn("is_test", F.col("fold") == F.col("held_out"))
    )
    splits_df = (
        pool_moments(assignments_df, ["held_out", "is_test"])
        .groupBy("held_out")
        .agg(
            F.max(F.when(~F.col("is_test"), F.col("moments"))).alias("moments"),
            F.max(F.when(F.col("is_test"), F.col("moments"))).alias("test"),
        )
        .dropna()
        .withColumn(
            "penalty",
            F.explode(F.array(*(F.lit(float(penalty)) for penalty in penalties))),
        )
    )
    scores_df = (
        with_line_coefficients(splits_df, F.col("penalty"))
        .withColumn("rmse", line_rmse(F.col("test")))
        .groupBy("penalty")
        .agg(
            F.count("*").cast("int").alias("folds"),
            F.avg("rmse").alias("mean_rmse"),
            F.max("rmse").alias("worst_rmse"),
        )
    )
    ranked_df = rank_top_n(
        scores_df, [F.col("mean_rmse"), F.col("penalty")], len(penalties)
    )
    return ranked_df.select(*scores_df.columns, (F.col("rank") == 1).alias("is_best"))
