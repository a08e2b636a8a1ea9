"""Read the service's input tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope import filesystem

STREAM_SCHEMAS = {
    "listing_updates": (
        "update_id bigint, app_id bigint, developer_id bigint, developer string, category string, rating string, "
        "reviews_count string, pricing_hint string, is_removed boolean, crawled_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "uploads": "upload_id bigint, file_path string, uploaded_at timestamp_ntz, file_text string",
    "fit_timings": (
        "timing_id bigint, run_id bigint, workload string, step_no int, cores int, repeat_no int, "
        "elapsed_s double, finished_at timestamp_ntz"
    ),
}

_SMALL_BYTES_PER_CORE = 16 * 1024**2
_BATCH_FILES_PER_CORE = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a file stream, processing any backlog in micro-batches sized to the cluster."""
    path = f"{data_dir}/{name}.parquet"
    if filesystem.exists(spark, path) and not filesystem.is_directory(spark, path):
        # The file stream source accepts a directory or a glob, but not a plain file path.
        path = f"{data_dir}/{{{name}}}.parquet"
    files_per_batch = spark.sparkContext.defaultParallelism * _BATCH_FILES_PER_CORE
    return (
        spark.readStream.schema(STREAM_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether ``df`` reads too few files and bytes for its scan to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = filesystem.get_input_file_sizes(df, most_files=num_cores - 1)
    return bool(file_sizes) and sum(file_sizes) < num_cores * _SMALL_BYTES_PER_CORE


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small_input(df)
        else df
    )
