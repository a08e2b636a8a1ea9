"""Input table readers and settings shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.prepare import coerce_numeric, deduplicate_messages
from shelfscope.sources.tables import read_table

RATING, REVIEWS = "rating_num", "reviews_num"
MEASURES = {"rating": RATING, "reviews_count": REVIEWS}
# Cluster IDs are assigned by sorting the centers on these columns, in this order.
POINT_COLUMNS = (REVIEWS, RATING)

# Minimum support for frequent itemsets in developer names, pricing hints and descriptions.
NAME_SUPPORT = 0.01
PRICE_SUPPORT = 0.2
DESCRIPTION_SUPPORT = 0.01


def with_measures(df: DataFrame) -> DataFrame:
    """Add the numeric ``rating_num`` and ``reviews_num`` columns."""
    return coerce_numeric(df, MEASURES)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog and add numeric measures. Duplicate rows are kept."""
    return with_measures(read_table(spark, data_dir, "app_listings"))


def read_updates(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read deduplicated updates, selecting ``update_id`` and ``columns``, which may include numeric measures."""
    return deduplicate_messages(
        with_measures(read_table(spark, data_dir, "listing_updates")),
        "update_id",
        columns,
    )


def read_timings(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read deduplicated fit timings with ``cores``, ``elapsed_s`` and ``columns``."""
    return deduplicate_messages(
        read_table(spark, data_dir, "fit_timings"),
        "timing_id",
        ["cores", "elapsed_s", *columns],
    )


def is_removed() -> Column:
    """Return whether an update marks the listing as removed, treating null as false."""
    return F.coalesce("is_removed", F.lit(False))
