"""Measure how a workload scales with core count, using logged run times.

A timing table has one row per timed fit, with ``cores`` and ``elapsed_s``. Non-finite times are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.formatting import format_ratio, format_percent, format_fixed
from shelfscope.functions.numbers import is_finite
from shelfscope.operators.groups import join_group_values
from shelfscope.operators.medians import trimmed_median
from shelfscope.workspace import materialize

# Below this single-core run time, the serial fraction would be dominated by rounding error.
_MIN_TOTAL_SECONDS = 1e-6


def step_metrics(
    timings: DataFrame, by: Sequence[str], step_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``samples``, ``median_s``, ``speedup`` and ``efficiency`` per group, step and core count.

    The baseline is the median of the group's first step, ordered by ``step_cols`` and then cores, even if it is null.
    It is aggregated and joined back because a window would move all of a group's steps into one partition.
    """
    order_cols = [*step_cols, "cores"]
    medians_df = materialize(_median_times(timings, [*by, *order_cols]))
    baselines_df = medians_df.groupBy(*by).agg(
        F.min_by("median_s", F.struct(*order_cols)).alias("baseline_s")
    )
    speedup = F.try_divide("baseline_s", "median_s")
    return join_group_values(medians_df, baselines_df, by).select(
        *medians_df.columns,
        speedup.alias("speedup"),
        F.try_divide(speedup, F.col("cores")).alias("efficiency"),
    )


def performance_table(timings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``samples`` and formatted time, speedup and efficiency per group and core count, across all runs."""
    return step_metrics(
        _filter_finite_timings(timings).filter(F.col("cores") > 0), by
    ).select(
        *by,
        "cores",
        "samples",
        format_fixed(F.col("median_s"), 3).alias("time_text"),
        format_ratio(F.col("speedup")).alias("speedup_text"),
        format_percent(F.col("efficiency")).alias("efficiency_text"),
    )


def fit_serial_fraction(timings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit Amdahl's law, ``median = serial_s + parallel_s / cores``, to each group with two or more core counts."""
    median_time = F.col("median_s")
    inverse_cores = 1 / F.col("cores")
    total_time = F.col("serial_s") + F.col("parallel_s")
    return (
        _median_times(
            _filter_finite_timings(timings).filter(F.col("cores") > 0), [*by, "cores"]
        )
        .groupBy(*by)
        .agg(
            F.count("*").cast("int").alias("points"),
            F.regr_intercept(median_time, inverse_cores).alias("serial_s"),
            F.regr_slope(median_time, inverse_cores).alias("parallel_s"),
        )
        .filter(F.col("points") >= 2)
        .withColumn(
            "serial_fraction",
            F.when(total_time > _MIN_TOTAL_SECONDS, F.col("serial_s") / total_time),
        )
    )


def weekly_trend(timings: DataFrame, by: Sequence[str], time_col: str) -> DataFrame:
    """Compute each group's median time per ``week`` and its ``slowdown`` relative to the previous week with samples."""
    with_week_df = _filter_finite_timings(timings).withColumn(
        "week", F.trunc(F.col(time_col).cast("date"), "week")
    )
    return (
        _median_times(with_week_df, [*by, "week"])
        .withColumn(
            "previous_median_s",
            F.lag("median_s").over(Window.partitionBy(*by).orderBy("week")),
        )
        .withColumn("slowdown", F.try_divide("median_s", "previous_median_s"))
    )


def _filter_finite_timings(timings: DataFrame) -> DataFrame:
    return timings.filter(is_finite(F.col("elapsed_s")))


def _median_times(timings: DataFrame, by: Sequence[str]) -> DataFrame:
    return trimmed_median(timings, "elapsed_s", by).withColumnRenamed(
        "median", "median_s"
    )
