"""Jobs that stage, validate, load and profile user uploads. Each file is treated as a separate dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.file_names import base_name
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.records import infer_column_types
from shelfscope.sources.sinks import replace_table
from shelfscope.sources.tables import read_table
from shelfscope.sources.uploads import (
    OK,
    profile_files,
    inspect_files,
    parse_files,
    select_records,
    materialize_inspection,
)
from shelfscope.workspace import Workspace

__all__ = [
    "stage_uploads",
    "validate_uploads",
    "load_uploads",
    "describe_uploads",
    "infer_upload_schemas",
]

REJECTION_COLUMNS = ("upload_id", "file_path", "status", "reason")

_STAGING_SCHEMA = (
    "staged_name string, upload_id bigint, uploaded_at timestamp_ntz, file_text string"
)


def staged_files(spark: SparkSession, data_dir: str, workspace: Workspace) -> DataFrame:
    """Upsert the latest upload per file name into the staging table and return all staged files.

    Uploads that are already staged, or are older than the staged version, are skipped.
    """
    staging_dir = workspace.input("staged_uploads")
    staging = KeyedTable(
        spark,
        staging_dir,
        _STAGING_SCHEMA,
        ["staged_name"],
        newest=["uploaded_at", "upload_id"],
    )
    uploads = read_table(spark, data_dir, "uploads").filter(
        F.col("file_text").isNotNull()
    )
    staging.upsert_newer(
        uploads.withColumn("staged_name", base_name(F.col("file_path")))
    )
    return staging.read()


def stage_uploads(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Upsert the latest upload per file name into the staging table and return metadata for all staged files."""
    return staged_files(spark, data_dir, Workspace.at(spark, base_dir)).select(
        "staged_name",
        "upload_id",
        "uploaded_at",
        F.octet_length("file_text").cast("bigint").alias("size_bytes"),
        F.sha2("file_text", 256).alias("content_sha256"),
    )


def validate_uploads(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Validate each upload's format and columns, and quarantine the files that cannot be fully analysed."""
    is_invalid = F.col("status") != OK
    inspections = materialize_inspection(
        inspect_files(read_table(spark, data_dir, "uploads")), with_text=is_invalid
    )
    invalid_files = inspections.filter(is_invalid).select(
        *REJECTION_COLUMNS, "file_text"
    )
    replace_table(
        invalid_files, Workspace.at(spark, base_dir).quarantine("invalid_uploads")
    )
    return inspections.select("upload_id", "file_type", "missing_columns", "status")


def load_uploads(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Load all uploads that have both measure columns into one table, and record why other files were skipped.

    Both are written in one pass to the ``outcome=loaded`` and ``outcome=skipped`` partitions of ``output/uploads``.
    """
    is_loadable = F.col("is_loadable")
    files = inspect_files(read_table(spark, data_dir, "uploads"))
    rejection_columns = REJECTION_COLUMNS[1:]
    parsed = parse_files(
        files, ["is_loadable"], only=is_loadable, keep_once=rejection_columns
    )
    rows = parsed.filter(F.col("is_record") | ~is_loadable).select(
        *select_records(parsed).columns,
        *(F.when(~is_loadable, F.col(name)).alias(name) for name in rejection_columns),
        F.when(is_loadable, "loaded").otherwise("skipped").alias("outcome"),
    )
    stored = replace_table(
        rows, Workspace.at(spark, base_dir).output("uploads"), partition_by="outcome"
    )
    return stored.filter(F.col("outcome") == "loaded").drop(
        *rejection_columns, "outcome"
    )


def describe_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each loadable upload: size, column types, rating range, and row and column counts."""
    files = inspect_files(read_table(spark, data_dir, "uploads")).filter("is_loadable")
    return profile_files(parse_files(files, keep=["size_mb"]), ["upload_id", "size_mb"])


def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each upload in a supported format, choosing column types compatible with all values."""
    return infer_column_types(
        parse_files(read_table(spark, data_dir, "uploads")), ["upload_id"]
    )
