"""Deduplication and validity ranges for tables with multiple versions of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``order_cols`` descending with nulls last.

    Spark optimizes the row number filter into a window group limit before and after the shuffle, so each task
    emits only one row for a hot key. ``max_by`` would too, but it copies the current maximum row on every
    comparison, which is very expensive when a row contains a large file.
    """
    window = Window.partitionBy(*key_cols).orderBy(*map(F.desc_nulls_last, order_cols))
    return (
        df.withColumn("recency", F.row_number().over(window))
        .filter(F.col("recency") == 1)
        .drop("recency")
    )


def monthly_validity_ranges(
    versions_df: DataFrame, key_col: str, time_col: str, tiebreaker_col: str
) -> DataFrame:
    """Return the latest version per key and month, with the range of months in which it was current at month end.

    Adds ``from_month`` and the exclusive ``until_month``, which is null for a key's latest version. The window
    processes at most one row per key and month, regardless of how often the record changed.
    """
    with_month_df = versions_df.withColumn(
        "from_month", F.trunc(F.col(time_col).cast("date"), "month")
    )
    month_end_df = latest_per_key(
        with_month_df, [key_col, "from_month"], [time_col, tiebreaker_col]
    )
    window = Window.partitionBy(key_col).orderBy("from_month")
    return month_end_df.withColumn("until_month", F.lead("from_month").over(window))
