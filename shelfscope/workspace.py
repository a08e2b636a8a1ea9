"""Intermediate storage that survives executor loss, and the directory layout of a job."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfscope.errors import StorageError
from shelfscope.filesystem import ManagedDirectories
from shelfscope.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()


@functools.cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shelfscope-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
        if not checkpoint_dir:
            if not is_local(spark):
                raise StorageError(
                    f"Set {CHECKPOINT_DIR} to a folder that all executors share."
                )
            checkpoint_dir = _local_scratch().name
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _new_folder(spark: SparkSession, prefix: str) -> str:
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage. Use for aggregates that are read more than once."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Stage a large intermediate result as Parquet, so that readers benefit from column pruning.

    The table is deleted when the context exits, so any derived results must be written before then.
    """
    spark = df.sparkSession
    managed_dirs = ManagedDirectories(spark)
    try:
        table_dir = managed_dirs.create(_new_folder(spark, "table"))
        df.write.parquet(table_dir, mode="append")
        yield spark.read.schema(df.schema).parquet(table_dir)
    finally:
        managed_dirs.remove()


@dataclass(frozen=True)
class Workspace:
    """A job's directory layout under a base path. Rerunning with the same base overwrites or resumes."""

    base: str

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str | None) -> Workspace:
        """Return the workspace at ``base_dir``, or a new one in the shared directory if ``base_dir`` is None."""
        return cls(base_dir.rstrip("/") if base_dir else _new_folder(spark, "run"))

    def input(self, name: str) -> str:
        return f"{self.base}/input/{name}"

    def output(self, name: str) -> str:
        return f"{self.base}/output/{name}"

    def model(self, name: str) -> str:
        return f"{self.base}/models/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.base}/quarantine/{name}"

    def state(self, name: str) -> str:
        return f"{self.base}/state/{name}"
