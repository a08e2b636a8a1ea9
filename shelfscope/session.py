"""SparkSession defaults for the CLI, and the two size limits that operators read from the session config."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_ROWS_PER_TASK = "spark.shelfscope.maxRowsPerTask"
MAX_BROADCAST_BYTES = "spark.shelfscope.maxBroadcastBytes"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("shelfscope").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per group that a task may hold in memory. Larger groups are split across tasks."""
    max_rows = int(spark.conf.get(MAX_ROWS_PER_TASK, "200000"))
    if max_rows < 10:
        raise ValueError(f"{MAX_ROWS_PER_TASK} must be at least 10, not {max_rows}.")
    return max_rows


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Tables with a larger measured size use a shuffle join."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 1024 * 1024)))
