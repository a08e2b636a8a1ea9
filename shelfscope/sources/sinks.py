"""Idempotent sinks for result tables, safe to rerun after an interruption. Failed writes raise an exception."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope import filesystem
from shelfscope.errors import StorageError
from shelfscope.operators.groups import Transform, empty_table
from shelfscope.workspace import temporary_table

# The _SUCCESS marker distinguishes complete from partial output, so write it regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def replace_files(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: str | None = None,
    arrange: Transform = lambda df: df,
    **options: str | bool,
) -> None:
    """Overwrite ``path`` with ``df``, which may be derived from the existing output.

    ``arrange`` is applied just before the write, to control row order in the output files.

    Existing output is not modified until all new rows have been staged in the shared directory, so a failed
    computation leaves it readable. Raises ``StorageError`` if ``path`` contains anything other than complete or
    partial output from an earlier write, so that a mistyped path cannot delete unrelated files.
    """
    spark = df.sparkSession
    has_output = filesystem.is_write_complete(spark, path)
    if not has_output:
        output_prefixes = (
            "_temporary",
            ".spark-staging",
            "part-",
            *([f"{partition_by}="] if partition_by else []),
        )
        unexpected_files = [
            name
            for name in filesystem.list_directory(spark, path)
            if not name.startswith(output_prefixes)
        ]
        if unexpected_files:
            raise StorageError(
                f"Will not replace {path}: it holds {unexpected_files[0]}, which is not earlier output."
            )
    with temporary_table(df) if has_output else nullcontext(df) as output_df:
        writer = arrange(output_df).write.options(
            **SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static", **options
        )
        writer.save(path, file_format, "overwrite", partition_by)


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df``, and read it back."""
    replace_files(df, path, "parquet", partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_documents(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one nested JSON document per row, and read the documents back."""
    replace_files(df, path, "json", ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def replace_rows(
    df: DataFrame, keys_df: DataFrame, path: str, file_format: str
) -> None:
    """Delete the existing rows that match ``keys_df`` and insert ``df``, preserving all other rows."""
    spark = df.sparkSession
    if filesystem.is_write_complete(spark, path):
        df = (
            spark.read.load(path, file_format, df.schema)
            .join(keys_df, keys_df.columns, "anti")
            .unionByName(df)
        )
    replace_files(df, path, file_format, ignoreNullFields=False)


class BatchTable:
    """An append-only Parquet table with one partition per micro-batch. Replaying a batch is idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = path
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as batch ``batch_id`` unless it is already committed, and return the stored batch."""
        if not self.has(batch_id):
            replace_files(
                df.to(StructType.fromDDL(self._schema)),
                self._partition(batch_id),
                "parquet",
            )
        return self.batch(batch_id)

    def has(self, batch_id: int) -> bool:
        return filesystem.is_write_complete(self._spark, self._partition(batch_id))

    def batch(self, batch_id: int) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._partition(batch_id))

    def read(self) -> DataFrame:
        return self.read_with_batch_ids().drop("batch")

    def read_with_batch_ids(self) -> DataFrame:
        schema = f"{self._schema}, batch bigint"
        if not filesystem.exists(self._spark, self._folder):
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self._folder)

    def _partition(self, batch_id: int) -> str:
        return f"{self._folder}/batch={batch_id}"


class PartitionedLog:
    """A log of processed stream rows, partitioned by the integer column ``PART`` to allow partition pruning.

    Use at most a few thousand partitions. Replayed batches append duplicates, so treat the log as a set.
    """

    PART = "log_part"

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = path
        self._schema = f"{schema}, batch bigint"

    def append(self, df: DataFrame, batch_id: int) -> None:
        log_df = df.withColumn("batch", F.lit(batch_id)).to(
            StructType.fromDDL(f"{self._schema}, {self.PART} int")
        )
        # Range partitioning uses all cores and writes few files, whether a batch spans one partition or hundreds.
        repartitioned_df = log_df.repartitionByRange(
            self._spark.sparkContext.defaultParallelism, self.PART, log_df.columns[0]
        )
        repartitioned_df.write.partitionBy(self.PART).parquet(
            self._folder, mode="append"
        )

    def read_earlier(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Read rows logged before ``batch_id`` in the partitions present in ``df``, without listing the others."""
        partitions = (
            df.agg(F.collect_set(self.PART)).first()[0]
            if filesystem.exists(self._spark, self._folder)
            else []
        )
        candidate_paths = (
            f"{self._folder}/{self.PART}={partition}" for partition in partitions
        )
        existing_paths = [
            path for path in candidate_paths if filesystem.exists(self._spark, path)
        ]
        if not existing_paths:
            return empty_table(self._spark, self._schema).drop("batch")
        return (
            self._spark.read.schema(self._schema)
            .parquet(*existing_paths)
            .filter(F.col("batch") < batch_id)
            .drop("batch")
        )
