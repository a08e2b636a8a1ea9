"""K-means segmentation of listings by rating and review count.

Features are unscaled unless a job states otherwise, so the wide range of review counts dominates the distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import patterns
from shelfscope.operators.baskets import to_counted_baskets
from shelfscope.operators.kmeans import (
    assign_clusters,
    compare_cluster_counts,
    fit_kmeans,
    fit_kmeans_from_fixed_start,
)
from shelfscope.operators.prepare import filter_usable_rows
from shelfscope.plans.inputs import (
    POINT_COLUMNS,
    PRICE_SUPPORT,
    RATING,
    REVIEWS,
    is_removed,
    read_listings,
    with_measures,
)
from shelfscope.plans.mining import itemset_text
from shelfscope.plans.updates import VERSION_ORDER, read_versions
from shelfscope.sources.sinks import replace_table
from shelfscope.workspace import Workspace, materialize

__all__ = [
    "kmeans_centers",
    "kmeans_standardized",
    "kmeans_by_category",
    "kmeans_choose_k",
    "kmeans_repeatable",
    "cluster_assignments",
    "cluster_pricing_patterns",
    "cluster_migration",
]

CANDIDATE_CLUSTER_COUNTS = range(2, 9)


def center_columns() -> list[Column]:
    """Extract ``center_rating`` and ``center_reviews`` from a ``center`` array in ``POINT_COLUMNS`` order."""
    center = F.col("center")
    return [
        center[POINT_COLUMNS.index(RATING)].alias("center_rating"),
        center[POINT_COLUMNS.index(REVIEWS)].alias("center_reviews"),
    ]


def _segment_columns() -> list[Column]:
    return [
        F.col("cluster"),
        *center_columns(),
        F.col("size").alias("listings"),
        F.col("cost"),
    ]


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=3) on the listings and return each cluster's center, size and cost."""
    return fit_kmeans(read_listings(spark, data_dir), POINT_COLUMNS).select(
        *_segment_columns()
    )


def kmeans_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=3) on standardized rating and review count. Centers are returned in the original units."""
    return fit_kmeans(
        read_listings(spark, data_dir), POINT_COLUMNS, standardize=True
    ).select(*_segment_columns())


def kmeans_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate k-means model (k=3) for each category."""
    return fit_kmeans(
        read_listings(spark, data_dir), POINT_COLUMNS, ["category"]
    ).select("category", *_segment_columns())


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost and silhouette score for k=2 through k=8 to validate the choice of k=3."""
    models = compare_cluster_counts(
        read_listings(spark, data_dir), POINT_COLUMNS, CANDIDATE_CLUSTER_COUNTS
    )
    return models.select("k", *_segment_columns(), "silhouette")


def kmeans_repeatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=3) with deterministic initialization so the results are reproducible."""
    return fit_kmeans_from_fixed_start(
        read_listings(spark, data_dir), POINT_COLUMNS
    ).select(*_segment_columns())


def cluster_assignments(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Save the three cluster centers and write each usable listing with its nearest center."""
    workspace = Workspace.at(spark, base_dir)
    listings = filter_usable_rows(read_listings(spark, data_dir), POINT_COLUMNS)
    model = replace_table(
        fit_kmeans(listings, POINT_COLUMNS), workspace.model("listing_centers")
    )
    assignments = assign_clusters(listings, model, POINT_COLUMNS).select(
        "app_id", RATING, REVIEWS, "cluster", *center_columns()
    )
    return replace_table(assignments, workspace.output("cluster_assignments"))


def cluster_pricing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent pricing itemsets per deterministic cluster, with lift relative to all clusters combined."""
    listings = filter_usable_rows(read_listings(spark, data_dir), POINT_COLUMNS)
    assignments = assign_clusters(
        listings, fit_kmeans_from_fixed_start(listings, POINT_COLUMNS), POINT_COLUMNS
    )
    baskets = to_counted_baskets(
        assignments, "pricing_hint", ["cluster"], keep_empty=True
    )
    itemsets = patterns.itemsets_with_lift(baskets, PRICE_SUPPORT, ["cluster"])
    return itemsets.select(
        "cluster", itemset_text(), "freq", patterns.support().alias("support"), "lift"
    )


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count apps by segment transition between the catalog and their latest crawl.

    A segment is a cluster ID, ``new`` (source only), ``removed`` (target only) or ``unusable`` (source or target).
    """
    model = materialize(
        fit_kmeans_from_fixed_start(read_listings(spark, data_dir), POINT_COLUMNS)
    )
    versions = assign_clusters(
        with_measures(read_versions(spark, data_dir)), model, POINT_COLUMNS
    )
    segment = F.coalesce(F.col("cluster").cast("string"), F.lit("unusable"))
    catalog_crawled_at = F.when(F.col("update_id").isNull(), F.col("crawled_at"))
    transitions = versions.groupBy("app_id").agg(
        F.coalesce(F.max_by(segment, catalog_crawled_at), F.lit("new")).alias(
            "from_segment"
        ),
        F.max_by(
            F.when(is_removed(), "removed").otherwise(segment), F.struct(*VERSION_ORDER)
        ).alias("to_segment"),
    )
    return transitions.groupBy("from_segment", "to_segment").agg(
        F.count("*").alias("apps")
    )
