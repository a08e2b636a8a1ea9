"""Regression evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.prepare import quoted_col


def rmse(label_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = quoted_col(label_col) - quoted_col(prediction_col)
    return F.sqrt(F.avg(error * error))


def mae(label_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.avg(F.abs(quoted_col(label_col) - quoted_col(prediction_col)))


def compare_models(
    scored_df: DataFrame,
    label_col: str,
    prediction_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute ``n``, ``rmse`` and ``mae`` per group and ``model``, where ``model`` is the prediction column's name.

    A model with no predictions for a group has no row for that group.
    """
    metrics = [
        F.struct(
            F.lit(prediction_col).alias("model"),
            F.count(quoted_col(prediction_col)).alias("n"),
            rmse(label_col, prediction_col).alias("rmse"),
            mae(label_col, prediction_col).alias("mae"),
        )
        for prediction_col in prediction_cols
    ]
    group_metrics = scored_df.groupBy(*by).agg(F.array(*metrics).alias("scores"))
    return (
        group_metrics.select(*by, F.inline("scores"))
        .filter(F.col("n") > 0)
        .select("model", *by, "n", "rmse", "mae")
    )
