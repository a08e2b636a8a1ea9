"""Approximate analyses for very large catalogs, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.numbers import finite_or_null, finite_positive_or_null
from shelfscope.operators import sketches
from shelfscope.operators.baskets import to_baskets
from shelfscope.operators.curves import compact_curve
from shelfscope.operators.groups import union_all
from shelfscope.operators.isotonic import fit_isotonic
from shelfscope.operators.prepare import has_basket
from shelfscope.plans.inputs import (
    DESCRIPTION_SUPPORT,
    NAME_SUPPORT,
    RATING,
    REVIEWS,
    read_listings,
)
from shelfscope.plans.mining import itemset_text
from shelfscope.sources.sinks import replace_table
from shelfscope.sources.tables import read_table
from shelfscope.workspace import Workspace

__all__ = [
    "approx_measure_quantiles",
    "approx_distinct_profile",
    "approx_frequent_words",
    "sampled_developer_itemsets",
    "compact_isotonic_model",
]

PERCENTS = (1, 25, 50, 75, 90, 99)
RANK_ERROR = 0.001
WORD_COUNT_ERROR = 0.001
SUPPORT_ERROR = 0.002


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of valid ratings and review counts per category, within a 0.1% rank error."""
    measures = {
        "rating": finite_positive_or_null(F.col(RATING)),
        "reviews_count": finite_or_null(F.col(REVIEWS)),
    }
    return sketches.estimate_quantiles(
        read_listings(spark, data_dir), ["category"], measures, PERCENTS, RANK_ERROR
    )


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Estimate distinct app and developer name counts, per category and overall, from stored mergeable sketches."""
    sketch_columns = {
        "apps": F.col("app_id"),
        "developers": F.when(has_basket("developer"), F.col("developer")),
    }
    category_sketches = sketches.build_distinct_sketches(
        read_table(spark, data_dir, "app_listings"), ["category"], sketch_columns
    )
    stored_sketches = replace_table(
        category_sketches, Workspace.at(spark, base_dir).output("category_sketches")
    )
    return sketches.estimate_distinct_counts(
        stored_sketches, ["category"], list(sketch_columns)
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with about 1% support or more in developer names or in descriptions, within a 0.1% count error."""
    listings = read_table(spark, data_dir, "app_listings")
    return union_all(
        sketches.find_heavy_hitters(
            to_baskets(listings, text_column), min_support, WORD_COUNT_ERROR
        ).select(F.lit(text_column).alias("source_column"), "*")
        for text_column, min_support in (
            ("developer", NAME_SUPPORT),
            ("description", DESCRIPTION_SUPPORT),
        )
    )


def sampled_developer_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent developer name itemsets from a random sample, within a support error of 0.002."""
    baskets = to_baskets(read_table(spark, data_dir, "app_listings"), "developer")
    itemsets = sketches.sampled_itemsets(baskets, NAME_SUPPORT, SUPPORT_ERROR)
    return itemsets.select(itemset_text(), "baskets", "support_estimate")


def compact_isotonic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the isotonic rating curve with at most 100 knots, within 1% of the exact curve's range."""
    return compact_curve(fit_isotonic(read_listings(spark, data_dir), REVIEWS, RATING))
