"""Benchmark how linear regression fit time scales with the number of cores."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.ridge import (
    PENALTY,
    moments,
    pooled_moments,
    with_line_coefficients,
)
from shelfscope.operators.training import feature_at
from shelfscope.session import max_rows_per_task
from shelfscope.workspace import materialize

CORE_COUNTS = (1, 2, 4, 8)
REPEATS = 3

_TIMING_TYPE = pa.struct(
    {
        "step_no": pa.int32(),
        "allowed_cores": pa.int32(),
        "cores": pa.int32(),
        "repeat_no": pa.int32(),
        "elapsed_s": pa.float64(),
        "finished_at": pa.timestamp("us", "UTC"),
    }
)


def time_refits(
    train_df: DataFrame,
    core_counts: Sequence[int] = CORE_COUNTS,
    repeats: int = REPEATS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Time a single-feature regression fit ``repeats`` times at each core count, after an untimed warm-up.

    A distributed aggregation first reduces the training set to moments per hash bucket, with no more buckets than
    one task can hold. These are sufficient statistics, so every fit covers all rows without sending raw data through
    a single core. Only the fit over the buckets is timed, using one task per allowed core.

    Returns one row per fit: ``step_no``, ``allowed_cores``, ``cores`` (capped at the session's parallelism),
    ``repeat_no``, ``elapsed_s``, ``finished_at``, and ``n``, ``slope`` and ``intercept``, which match across fits.
    """
    spark = train_df.sparkSession
    partial = F.col("moments")
    points = train_df.select(feature_at(0).alias("x"), F.col("label").alias("y"))
    bucket = F.pmod(F.hash("x", "y"), max_rows_per_task(spark))
    buckets = materialize(
        points.groupBy(bucket)
        .agg(moments("x", "y"))
        .select("moments")
        .repartition(max(core_counts))
    )
    means = (
        F.try_divide(F.sum(partial.n * partial[name]), F.sum(partial.n))
        for name in ("mean_x", "mean_y")
    )
    aggregate = pooled_moments(
        *(F.lit(mean or 0.0) for mean in buckets.agg(*means).first())
    )

    buckets.agg(aggregate).toArrow()
    results = []
    for step_no, max_cores in enumerate(core_counts, start=1):
        cores = min(max_cores, spark.sparkContext.defaultParallelism)
        for repeat_no in range(1, repeats + 1):
            started = time.perf_counter()
            fitted = buckets.coalesce(cores).agg(aggregate).toArrow()
            timing = (
                step_no,
                max_cores,
                cores,
                repeat_no,
                time.perf_counter() - started,
                datetime.now(timezone.utc),
            )
            results.append(
                fitted.append_column("timing", pa.array([timing], _TIMING_TYPE))
            )

    fits = with_line_coefficients(
        spark.createDataFrame(pa.concat_tables(results)), penalty
    )
    finished_at_utc = F.convert_timezone(
        None, F.lit("UTC"), F.col("finished_at").cast("timestamp_ntz")
    )
    return fits.select("timing.*", "n", "slope", "intercept").withColumn(
        "finished_at", finished_at_utc
    )
