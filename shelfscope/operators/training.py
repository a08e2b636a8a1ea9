"""Build MLlib training sets with a feature vector and a label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import double_array, is_finite
from shelfscope.operators.groups import empty_table
from shelfscope.operators.prepare import quoted_col, drop_incomplete_rows
from shelfscope.operators.ridge import PENALTY


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector assembled from ``feature_cols``, in order and unscaled."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def to_training_set(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a missing feature or label and return the ``keep`` columns, ``features`` and ``label``."""
    complete_df = drop_incomplete_rows(df, [*feature_cols, label_col])
    return assemble_features(complete_df, feature_cols).select(
        *keep, "features", quoted_col(label_col).alias("label")
    )


def feature_at(index: int) -> Column:
    """Return the element of the ``features`` vector at ``index``."""
    return vector_to_array(F.col("features"))[index]


def fit_linear_model(training_df: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Fit ridge regression on any number of features, excluding rows with non-finite values.

    Returns one row of ``n``, ``coefficients``, ``intercept`` and ``rmse``, or an empty DataFrame if no rows are valid.
    """
    spark = training_df.sparkSession
    valid_df = training_df.filter(
        is_finite(F.col("label"))
        & F.forall(vector_to_array(F.col("features")), is_finite)
    )
    if valid_df.isEmpty():
        return empty_table(
            spark, "n bigint, coefficients array<double>, intercept double, rmse double"
        )
    model = LinearRegression(regParam=penalty).fit(valid_df)
    return spark.range(1, numPartitions=1).select(
        F.lit(model.summary.numInstances).cast("bigint").alias("n"),
        double_array(model.coefficients.toArray()).alias("coefficients"),
        F.lit(model.intercept).alias("intercept"),
        F.lit(model.summary.rootMeanSquaredError).alias("rmse"),
    )
