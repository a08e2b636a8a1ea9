"""Ridge and isotonic regression of listing rating on review count.

All models are fitted on listings with a finite rating and review count. Zeros and duplicate rows are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.binding import evaluate_once
from shelfscope.functions.formatting import format_line_summary
from shelfscope.functions.numbers import finite_or_null
from shelfscope.operators.curves import extract_knots, predict_curve
from shelfscope.operators.evaluation import compare_models
from shelfscope.operators.groups import join_group_values
from shelfscope.operators.isotonic import fit_isotonic, training_rmse
from shelfscope.operators.prepare import filter_usable_rows
from shelfscope.operators.ridge import cross_validate, fit_line, predict_line
from shelfscope.operators.ridge_terms import fit_ridge_terms
from shelfscope.operators.training import fit_linear_model, to_training_set
from shelfscope.plans.inputs import (
    POINT_COLUMNS,
    PRICE_SUPPORT,
    RATING,
    REVIEWS,
    read_listings,
    read_updates,
)
from shelfscope.sources.sinks import replace_table
from shelfscope.workspace import Workspace, materialize

__all__ = [
    "ridge_regression",
    "linear_regression",
    "ridge_predict",
    "ridge_by_developer",
    "ridge_cross_validation",
    "ridge_multi_feature",
    "isotonic_fit",
    "isotonic_rmse",
    "isotonic_predict",
    "isotonic_by_category",
    "model_comparison",
    "rating_outliers",
]

CANDIDATE_PENALTIES = (0.0, 0.01, 0.1, 1.0, 10.0)
FOLDS = 5
OUTLIER_RMSE_MULTIPLIER = 3


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of rating on review count and return its coefficients and formatted summary."""
    model = fit_line(read_listings(spark, data_dir), REVIEWS, RATING)
    return model.select(
        "n",
        "slope",
        "intercept",
        format_line_summary(F.col("slope"), F.col("intercept")).alias("summary"),
    )


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an MLlib linear model on the assembled training set and return its coefficients and training RMSE."""
    model = fit_linear_model(
        to_training_set(read_listings(spark, data_dir), [REVIEWS], RATING)
    )
    return model.select(
        "n", F.col("coefficients")[0].alias("slope"), "intercept", "rmse"
    )


def ridge_predict(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Fit a ridge model on the catalogue, save it, and score every update with the reloaded model."""
    model = fit_line(read_listings(spark, data_dir), REVIEWS, RATING)
    saved_model = replace_table(
        model, Workspace.at(spark, base_dir).model("rating_line")
    )
    updates = read_updates(spark, data_dir, ["app_id", REVIEWS])
    return predict_line(updates, saved_model, REVIEWS).select(
        "update_id", "app_id", "prediction"
    )


def ridge_by_developer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model per developer and return its coefficients and training RMSE."""
    return fit_line(
        read_listings(spark, data_dir), REVIEWS, RATING, ["developer_id"]
    ).drop("mean_label")


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate five ridge penalties and flag the best. All rows of an app are assigned to the same fold."""
    return cross_validate(
        read_listings(spark, data_dir),
        REVIEWS,
        RATING,
        "app_id",
        CANDIDATE_PENALTIES,
        FOLDS,
    )


def ridge_multi_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a ridge model of rating on review count, category and frequent pricing tokens."""
    terms = fit_ridge_terms(
        read_listings(spark, data_dir),
        REVIEWS,
        RATING,
        "category",
        "pricing_hint",
        PRICE_SUPPORT,
    )
    term = F.when(F.col("kind") == "feature", "reviews").otherwise(
        F.concat_ws(":", "kind", "name")
    )
    return terms.select(term.alias("term"), "coefficient")


def isotonic_fit(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Fit and save a non-decreasing rating curve, and return its prediction for each distinct review count."""
    curve = fit_isotonic(read_listings(spark, data_dir), REVIEWS, RATING)
    saved_curve = replace_table(
        curve, Workspace.at(spark, base_dir).model("rating_curve")
    )
    return saved_curve.select(F.col("boundary").alias(REVIEWS), "n", "prediction")


def isotonic_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training RMSE of the isotonic rating model."""
    return training_rmse(fit_isotonic(read_listings(spark, data_dir), REVIEWS, RATING))


def isotonic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every update, including unrated ones, with an isotonic model fitted on the catalogue."""
    knots = extract_knots(fit_isotonic(read_listings(spark, data_dir), REVIEWS, RATING))
    scored = predict_curve(read_updates(spark, data_dir, [REVIEWS]), knots, REVIEWS)
    return scored.select(
        "update_id", finite_or_null(F.col(REVIEWS)).alias(REVIEWS), "prediction"
    )


def isotonic_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic rating model per category."""
    curves = fit_isotonic(read_listings(spark, data_dir), REVIEWS, RATING, ["category"])
    return curves.select(
        "category", F.col("boundary").alias(REVIEWS), "n", "prediction"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test errors of the mean baseline, ridge and isotonic models on an 80/20 split by app."""
    split = F.when(F.pmod("app_id", F.lit(FOLDS)) == 0, "test").otherwise("train")
    listings = filter_usable_rows(read_listings(spark, data_dir), POINT_COLUMNS).select(
        *POINT_COLUMNS, split.alias("split")
    )
    train = listings.filter(F.col("split") == "train")
    ridge_model = materialize(fit_line(train, REVIEWS, RATING))
    scored = join_group_values(
        listings, ridge_model.select(F.col("mean_label").alias("mean"))
    )
    scored = predict_line(scored, ridge_model, REVIEWS, "ridge")
    scored = predict_curve(
        scored, extract_knots(fit_isotonic(train, REVIEWS, RATING)), REVIEWS, "isotonic"
    )
    return compare_models(scored, RATING, ["mean", "ridge", "isotonic"], ["split"])


def rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose absolute residual exceeds three times the isotonic model's training RMSE."""
    listings = filter_usable_rows(read_listings(spark, data_dir), POINT_COLUMNS).select(
        "app_id", RATING, REVIEWS
    )
    curve = materialize(fit_isotonic(listings, REVIEWS, RATING))
    scored = predict_curve(listings, extract_knots(curve), REVIEWS).withColumn(
        "prediction", evaluate_once(F.col("prediction"))
    )
    residual = F.col(RATING) - F.col("prediction")
    outliers = scored.filter(
        F.abs(residual)
        > OUTLIER_RMSE_MULTIPLIER * training_rmse(curve).select("rmse").scalar()
    )
    return outliers.withColumn(
        "direction", F.when(residual > 0, "above").otherwise("below")
    )
