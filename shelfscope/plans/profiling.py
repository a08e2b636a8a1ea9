"""Jobs that profile the catalog and report the data excluded from the analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.numbers import finite_positive_or_null
from shelfscope.operators.groups import merge_group_results
from shelfscope.operators.medians import trimmed_median
from shelfscope.operators.prepare import has_basket, is_complete, is_usable
from shelfscope.operators.profile import (
    describe,
    find_coercion_failures,
    positive_range,
    profile_columns,
)
from shelfscope.plans.inputs import (
    MEASURES,
    POINT_COLUMNS,
    RATING,
    REVIEWS,
    read_listings,
)
from shelfscope.sources.tables import read_table, repartition_if_small

__all__ = [
    "describe_dataset",
    "column_profile",
    "coercion_failures",
    "cleaning_funnel",
    "developer_profile",
]


def describe_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the catalog's data types, valid rating range, and row and column counts, formatted for the report."""
    return describe(
        read_listings(spark, data_dir), RATING, derived=list(MEASURES.values())
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, distinct counts and string statistics per column to find measure and basket candidates."""
    return profile_columns(
        repartition_if_small(read_table(spark, data_dir, "app_listings"))
    )


def coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw ratings and review counts that do not parse as finite numbers, with reason and occurrence count."""
    failures = find_coercion_failures(
        read_table(spark, data_dir, "app_listings"), list(MEASURES), "app_id"
    )
    return failures.withColumnRenamed("example", "example_app_id")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per category that pass each analysis filter. Filters are evaluated independently."""
    filters = {
        "complete_rows": is_complete(POINT_COLUMNS),
        "usable_rows": is_usable(POINT_COLUMNS),
        "rated_rows": finite_positive_or_null(F.col(RATING)).isNotNull(),
        "developer_baskets": has_basket("developer"),
        "pricing_baskets": has_basket("pricing_hint", keep_empty=True),
    }
    pass_counts = [
        F.count_if(condition).alias(name) for name, condition in filters.items()
    ]
    return (
        read_listings(spark, data_dir)
        .groupBy("category")
        .agg(F.count("*").alias("total_rows"), *pass_counts)
    )


def developer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, distinct app count, valid rating range and exact median review count per developer."""
    listings = read_listings(spark, data_dir)
    group_keys = ["developer_id"]
    counts = listings.groupBy(*group_keys).agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("app_id").alias("apps"),
        *positive_range(F.col(RATING), "rating"),
    )
    medians = trimmed_median(
        listings.groupBy(*group_keys, REVIEWS).count(),
        REVIEWS,
        group_keys,
        weight=F.col("count"),
    )
    return merge_group_results(
        [counts, medians.select(*group_keys, F.col("median").alias("median_reviews"))],
        group_keys,
    )
