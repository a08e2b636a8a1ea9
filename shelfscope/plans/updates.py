"""Jobs that merge crawler updates into the catalogue and track its changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.numbers import finite_positive_or_null
from shelfscope.operators.groups import join_group_values
from shelfscope.operators.profile import pooled_range
from shelfscope.operators.ridge import moments, pool_moments, with_line_coefficients
from shelfscope.operators.versions import monthly_validity_ranges
from shelfscope.plans.inputs import (
    POINT_COLUMNS,
    RATING,
    REVIEWS,
    is_removed,
    with_measures,
)
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.tables import STREAM_SCHEMAS, read_table
from shelfscope.workspace import Workspace, materialize

__all__ = ["merge_listing_updates", "monthly_snapshot_trend"]

# The latest crawl wins, with ties broken by the highest update_id. Catalogue rows have a null id, so they lose ties.
VERSION_ORDER = ("crawled_at", "update_id")

_LISTING_COLUMNS = (
    "developer_id",
    "developer",
    "category",
    "rating",
    "reviews_count",
    "pricing_hint",
)
_CATALOG_SCHEMA = (
    "app_id bigint, update_id bigint, developer_id bigint, developer string, category string, rating string, "
    "reviews_count string, pricing_hint string, crawled_at timestamp_ntz, is_removed boolean"
)


def _catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    default_columns = {
        "update_id": F.lit(None).cast("bigint"),
        "is_removed": F.lit(False),
    }
    return _as_versions(
        read_table(spark, data_dir, "app_listings").withColumns(default_columns)
    )


def _as_versions(rows: DataFrame) -> DataFrame:
    timestamped = rows.filter(F.col("crawled_at").isNotNull())
    return timestamped.select(
        "app_id",
        "update_id",
        *_LISTING_COLUMNS,
        "crawled_at",
        is_removed().alias("is_removed"),
    )


def undated_updates(df: DataFrame) -> DataFrame:
    """Return updates that cannot be ordered because ``crawled_at`` is null, with a quarantine ``reason``."""
    return df.filter(F.col("crawled_at").isNull()).withColumn(
        "reason", F.lit("The time of the fetch is missing.")
    )


def quarantined_updates(
    spark: SparkSession, workspace: Workspace, name: str = "undated_updates"
) -> KeyedTable:
    """Return the quarantine table for :func:`undated_updates`, deduplicated by ``update_id`` across runs."""
    schema = f"{STREAM_SCHEMAS['listing_updates']}, reason string"
    return KeyedTable(spark, workspace.quarantine(name), schema, ["update_id"])


def read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all timestamped listing versions from the catalogue and the updates."""
    updates = _as_versions(read_table(spark, data_dir, "listing_updates"))
    return _catalog_versions(spark, data_dir).unionByName(updates)


def merge_listing_updates(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Merge the updates into the stored catalogue and return the active apps.

    The stored table has one row per app, and each run upserts only new or more recent catalogue rows and updates.
    Removed apps are kept as tombstones so that stale rows cannot restore them. The merge is therefore idempotent
    and independent of how either input is batched or ordered.
    """
    workspace = Workspace.at(spark, base_dir)
    table = KeyedTable(
        spark, workspace.output("catalog"), _CATALOG_SCHEMA, ["app_id"], VERSION_ORDER
    )
    quarantined_updates(spark, workspace).upsert(
        undated_updates(read_table(spark, data_dir, "listing_updates"))
    )
    table.upsert_newer(read_versions(spark, data_dir))
    return table.read().filter(~F.col("is_removed")).drop("is_removed")


def monthly_snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalogue's app count, rating range and ridge coefficients as of each month end.

    Snapshots are not materialized. Versions with the same monthly validity range are pre-aggregated, and each
    month's metrics are combined from the ranges that cover it.
    """
    is_active = ~F.col("is_removed")
    versions = with_measures(read_versions(spark, data_dir)).select(
        "app_id",
        *VERSION_ORDER,
        "is_removed",
        *(F.when(is_active, F.col(name)).alias(name) for name in POINT_COLUMNS),
    )
    rating = finite_positive_or_null(F.col(RATING))
    range_stats = materialize(
        monthly_validity_ranges(versions, "app_id", *VERSION_ORDER)
        .groupBy("from_month", "until_month")
        .agg(
            F.count_if(is_active).alias("apps"),
            F.min(rating).alias("min_rating"),
            F.max(rating).alias("max_rating"),
            moments(REVIEWS, RATING),
        )
    )
    month = F.col("month")
    until_month = F.col("until_month")
    ranges_by_month = (
        join_group_values(
            range_stats, range_stats.agg(F.collect_set("from_month").alias("months"))
        )
        .withColumn("month", F.explode_outer("months"))
        .filter(
            (F.col("from_month") <= month)
            & (until_month.isNull() | (month < until_month))
        )
    )
    monthly_stats = pool_moments(
        ranges_by_month, ["month"], F.sum("apps").alias("apps"), *pooled_range("rating")
    )
    return with_line_coefficients(monthly_stats).select(
        "month", "apps", "min_rating", "max_rating", "n", "slope", "intercept"
    )
