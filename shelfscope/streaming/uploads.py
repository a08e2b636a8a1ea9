"""Streaming ingestion of uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.prepare import is_usable
from shelfscope.plans.inputs import POINT_COLUMNS
from shelfscope.sources.sinks import BatchTable
from shelfscope.sources.tables import stream_table
from shelfscope.sources.uploads import inspect_files, parse_files, select_records
from shelfscope.streaming.runner import process_pending_batches
from shelfscope.workspace import Workspace, temporary_table

__all__ = ["stream_upload_ingest"]

_RECORD_SCHEMA = "upload_id bigint, developer string, pricing_hint string, rating_num double, reviews_num double"
_REJECTED_SCHEMA = (
    "upload_id bigint, file_path string, status string, reason string, file_text string"
)


def stream_upload_ingest(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded records exactly once, quarantine unloadable files, and return status and counts per file."""
    workspace = Workspace.at(spark, base_dir)
    records_table = BatchTable(
        spark, workspace.output("uploaded_records"), _RECORD_SCHEMA
    )
    loaded_table = BatchTable(
        spark, workspace.output("loaded_uploads"), "upload_id bigint"
    )
    rejected_table = BatchTable(
        spark, workspace.quarantine("rejected_uploads"), _REJECTED_SCHEMA
    )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        is_loadable = F.col("is_loadable")
        with_rejected_text = files.withColumn(
            "refused_text", F.when(~is_loadable, F.col("file_text"))
        )
        validation_columns = [
            "is_loadable",
            "file_path",
            "status",
            "reason",
            "refused_text",
        ]
        with temporary_table(
            parse_files(
                with_rejected_text, only=is_loadable, keep_once=validation_columns
            ).drop("names", "kinds")
        ) as parsed_rows:
            records_table.append(select_records(parsed_rows), batch_id)
            loaded_table.append(parsed_rows.filter(is_loadable), batch_id)
            rejected_table.append(
                parsed_rows.filter(~is_loadable).withColumnRenamed(
                    "refused_text", "file_text"
                ),
                batch_id,
            )

    process_pending_batches(
        inspect_files(stream_table(spark, data_dir, "uploads")),
        workspace,
        "uploaded_records",
        process_batch,
    )

    record_counts = (
        records_table.read()
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_usable(POINT_COLUMNS)).alias("usable"),
        )
    )
    upload_statuses = (
        rejected_table.read()
        .select("upload_id", "status")
        .union(loaded_table.read().select("upload_id", F.lit("loaded")))
    )
    return upload_statuses.join(record_counts, "upload_id", "left").fillna(
        0, ["records", "usable"]
    )
