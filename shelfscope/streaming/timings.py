"""Streaming scaling metrics for in-progress scalability tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.operators.groups import broadcast_if_small, null_safe_join
from shelfscope.operators.scaling import step_metrics
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.sinks import PartitionedLog
from shelfscope.sources.tables import stream_table
from shelfscope.streaming.runner import process_pending_batches
from shelfscope.workspace import Workspace, materialize

__all__ = ["stream_scaling_metrics"]

_LOG_SCHEMA = (
    "timing_id bigint, run_id bigint, step_no int, cores int, elapsed_s double"
)
_METRICS_SCHEMA = "run_id bigint, step_no int, cores int, samples bigint, median_s double, speedup double, efficiency double"

# Runs with adjacent ids are logged at about the same time, so they share a log partition.
_RUNS_PER_PART_BITS = 10
_LOG_PARTS = 4096


def stream_scaling_metrics(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Upsert each step's median time, speedup and efficiency as timings arrive.

    An exact median needs all samples, and a late-arriving first step changes every speedup in its run. Timings
    are therefore stored in a table rather than in one task's state, and each run affected by a batch is recomputed
    from it. The table is partitioned by run id, and only partitions containing the affected runs are read.
    """
    workspace = Workspace.at(spark, base_dir)
    timing_log = PartitionedLog(
        spark, workspace.state("scaling_metrics/timings"), _LOG_SCHEMA
    )
    metrics_table = KeyedTable(
        spark,
        workspace.output("scaling_metrics"),
        _METRICS_SCHEMA,
        ["run_id", "step_no", "cores"],
    )

    def process_batch(timings: DataFrame, batch_id: int) -> None:
        partition_id = F.pmod(
            F.shiftright("run_id", _RUNS_PER_PART_BITS), _LOG_PARTS
        ).cast("int")
        new_timings = materialize(
            timings.to(StructType.fromDDL(_LOG_SCHEMA))
            .distinct()
            .withColumn(timing_log.PART, partition_id)
        )
        timing_log.append(new_timings, batch_id)
        affected_runs = broadcast_if_small(new_timings.select("run_id"))
        previous_timings = null_safe_join(
            timing_log.read_earlier(new_timings, batch_id),
            affected_runs,
            ["run_id"],
            "semi",
        )
        metrics_table.upsert(
            step_metrics(
                previous_timings.union(new_timings.drop(timing_log.PART)).distinct(),
                ["run_id"],
                ["step_no"],
            )
        )

    process_pending_batches(
        stream_table(spark, data_dir, "fit_timings"),
        workspace,
        "scaling_metrics",
        process_batch,
    )
    return metrics_table.read()
