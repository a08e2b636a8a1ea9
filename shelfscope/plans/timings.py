"""Jobs that run scalability benchmarks and analyse the timing log."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.refits import time_refits
from shelfscope.operators.scaling import (
    fit_serial_fraction,
    performance_table,
    step_metrics,
    weekly_trend,
)
from shelfscope.operators.training import to_training_set
from shelfscope.plans.inputs import (
    POINT_COLUMNS,
    RATING,
    REVIEWS,
    read_listings,
    read_timings,
)
from shelfscope.sources.sinks import BatchTable
from shelfscope.sources.tables import STREAM_SCHEMAS, repartition_if_small
from shelfscope.workspace import Workspace

__all__ = [
    "timed_refits",
    "scaling_metrics",
    "performance_report",
    "serial_fraction_fit",
    "weekly_timing_trend",
]

LINE_WORKLOAD = "linear_regression"

_LOG_SCHEMA = f"{STREAM_SCHEMAS['fit_timings']}, allowed_cores int, n bigint, slope double, intercept double"


def timed_refits(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Fit the linear rating model three times each on 1, 2, 4 and 8 cores, then log and return the timings.

    The log includes the ``fit_timings`` columns, so the other jobs in this module can read it. ``cores`` is the
    number actually available to a fit, which is lower than ``allowed_cores`` if the session has too few cores.
    """
    training = to_training_set(
        repartition_if_small(read_listings(spark, data_dir).select(*POINT_COLUMNS)),
        [REVIEWS],
        RATING,
    )
    run_id = time.time_ns() // 1000
    timings = time_refits(training).withColumns(
        {"run_id": F.lit(run_id), "workload": F.lit(LINE_WORKLOAD)}
    )
    log = BatchTable(
        spark, Workspace.at(spark, base_dir).output("fit_timings.parquet"), _LOG_SCHEMA
    )
    return log.append(
        timings.withColumn("timing_id", F.xxhash64("run_id", "step_no", "repeat_no")),
        run_id,
    )


def scaling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median time, speedup and efficiency per run and step, using each run's first step as the baseline."""
    return step_metrics(
        read_timings(spark, data_dir, ["run_id", "step_no"]), ["run_id"], ["step_no"]
    )


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted time, speedup and efficiency per workload and core count across all logged runs."""
    return performance_table(read_timings(spark, data_dir, ["workload"]), ["workload"])


def serial_fraction_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's serial fraction using Amdahl's law."""
    return fit_serial_fraction(read_timings(spark, data_dir, ["run_id"]), ["run_id"])


def weekly_timing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly median fit time per workload and core count, with a week-over-week ratio to detect slowdowns."""
    timings = read_timings(spark, data_dir, ["workload", "finished_at"])
    return weekly_trend(timings, ["workload", "cores"], "finished_at")
