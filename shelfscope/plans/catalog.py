"""Jobs that land the catalog and prepare its data for modeling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.words import join_words, split_words
from shelfscope.operators.prepare import has_basket, filter_positive_rows
from shelfscope.operators.training import feature_at, to_training_set
from shelfscope.plans.inputs import RATING, REVIEWS, read_listings
from shelfscope.sources.files import land_files
from shelfscope.sources.tables import read_table, repartition_if_small
from shelfscope.workspace import Workspace

__all__ = [
    "land_catalog_csv",
    "coerce_measures",
    "rated_listings",
    "training_set",
    "word_baskets",
]

LANDED_CATALOG = "catalog.csv"


def land_catalog_csv(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Write the catalog as CSV to the input directory, overwriting any previous copy, and read it back."""
    catalog_df = repartition_if_small(read_table(spark, data_dir, "app_listings"))
    return land_files(catalog_df, Workspace.at(spark, base_dir).input(LANDED_CATALOG))


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's raw and numeric rating and review count. Unparseable values become null."""
    return read_listings(spark, data_dir).select(
        "app_id", "rating", "reviews_count", RATING, REVIEWS
    )


def rated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with a positive rating. A rating of zero means the listing has no reviews yet."""
    return filter_positive_rows(read_listings(spark, data_dir), RATING).select(
        "app_id", "developer", RATING, REVIEWS
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an MLlib training set from listings with a rating and review count, returning the feature as a scalar."""
    training_df = to_training_set(
        read_listings(spark, data_dir), [REVIEWS], RATING, keep=["app_id"]
    )
    return training_df.select("app_id", feature_at(0).alias("feature"), "label")


def word_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each developer name and pricing hint into the basket of distinct words used for pattern mining."""
    text_df = read_table(spark, data_dir, "app_listings").select(
        "app_id",
        F.when(has_basket("developer"), F.col("developer")).alias("developer"),
        "pricing_hint",
    )
    return (
        text_df.unpivot("app_id", None, "source_column", "text")
        .filter(has_basket("text", keep_empty=True))
        .withColumn("pieces", split_words(F.col("text")))
        .withColumn("items", F.array_distinct("pieces"))
        .select(
            "app_id",
            "source_column",
            F.size("pieces").alias("piece_count"),
            F.size("items").alias("item_count"),
            join_words(F.col("items")).alias("basket"),
        )
    )
