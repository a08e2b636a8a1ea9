"""Online k-means with exponential time decay.

The state has one row per center: ``cluster``, ``center``, ``weight`` (the point count, decayed by half per
half-life), ``as_of`` (the date of the latest point), ``absorbed`` (the number of points added since initialization)
and ``anchor`` (the center at the start of the current period).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.kmeans import assign_clusters
from shelfscope.operators.prepare import quoted_col, filter_usable_rows


def begin_period(state: DataFrame) -> DataFrame:
    """Snapshot the current centers as the anchors used to assign points in the new period."""
    return state.withColumn("anchor", F.col("center"))


def update_centers(
    state: DataFrame,
    batch_df: DataFrame,
    features: Sequence[str],
    date_col: str,
    half_life_days: float,
) -> DataFrame:
    """Assign rows to their nearest anchors and return the state with each center at its time-decayed mean.

    Anchors are not updated, so a period's rows can arrive in any number of batches. Age is measured in days of event
    time, so the decay rate is also independent of batching, and late-arriving points are decayed by their event date.
    """
    anchors = state.select("cluster", F.col("anchor").alias("center"))
    assigned = assign_clusters(
        filter_usable_rows(batch_df, features), anchors, features
    )
    daily_stats = (
        assigned.groupBy("cluster", quoted_col(date_col).alias("as_of"))
        .agg(
            F.array(*(F.avg(quoted_col(name)) for name in features)).alias("center"),
            F.count("*").cast("double").alias("weight"),
            F.count("*").alias("absorbed"),
        )
        .filter(F.col("cluster").isNotNull())
    )
    age_days = F.datediff(F.max("as_of").over(Window.partitionBy("cluster")), "as_of")
    combined = state.select(*daily_stats.columns, "anchor").unionByName(
        daily_stats, allowMissingColumns=True
    )
    weight = F.col("weight")
    weighted_means = [
        F.sum(weight * F.col("center")[axis]) / F.sum(weight)
        for axis in range(len(features))
    ]
    return (
        combined.withColumn(
            "weight", weight * F.pow(F.lit(0.5), age_days / half_life_days)
        )
        .groupBy("cluster")
        .agg(
            F.array(*weighted_means).alias("center"),
            F.sum(weight).alias("weight"),
            F.max("as_of").alias("as_of"),
            F.sum("absorbed").alias("absorbed"),
            F.max("anchor").alias("anchor"),
        )
    )
