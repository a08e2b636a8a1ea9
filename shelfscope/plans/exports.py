"""Jobs that parse and ingest the bulk listing exports and report their size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.json_schema import infer_nested_schema
from shelfscope.operators.prepare import is_usable
from shelfscope.plans.inputs import POINT_COLUMNS, RATING, REVIEWS
from shelfscope.sources.exports import (
    EXPORT_COLUMNS,
    NESTED_COLUMNS,
    classify_lines,
    measure_file_sizes,
    parse_lines,
)
from shelfscope.sources.sinks import replace_table
from shelfscope.sources.tables import read_table, repartition_if_small
from shelfscope.workspace import Workspace

__all__ = [
    "scan_csv",
    "scan_tsv",
    "scan_json_lines",
    "infer_json_schema",
    "input_size",
    "ingest_exports",
]


def _read_record_lines(spark: SparkSession, data_dir: str, file_type: str) -> DataFrame:
    lines = classify_lines(read_table(spark, data_dir, "export_lines"))
    return lines.filter(F.col("is_record") & (F.col("file_type") == file_type))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports, flagging malformed lines instead of dropping them."""
    return parse_lines(_read_record_lines(spark, data_dir, "csv")).select(
        "file_name", *EXPORT_COLUMNS, "is_malformed"
    )


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tab-separated ``.txt`` exports, flagging malformed lines instead of dropping them."""
    return parse_lines(_read_record_lines(spark, data_dir, "txt")).select(
        "file_name", *EXPORT_COLUMNS, "is_malformed"
    )


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON Lines exports and derive metrics from nested fields. Malformed lines are kept and flagged."""
    return parse_lines(_read_record_lines(spark, data_dir, "json")).select(
        "file_name",
        "id",
        "developer",
        "pricing_hint",
        RATING,
        REVIEWS,
        *NESTED_COLUMNS,
        "is_malformed",
    )


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the nested schema of the JSON Lines exports, with each field's type and populated record count."""
    return infer_nested_schema(
        repartition_if_small(
            _read_record_lines(spark, data_dir, "json").select("raw_line")
        ),
        "raw_line",
    )


def input_size(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Write the exports to the input directory as plain text and report their storage size by file type."""
    return measure_file_sizes(
        read_table(spark, data_dir, "export_lines"),
        Workspace.at(spark, base_dir).input("exports"),
    )


def ingest_exports(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Ingest all export formats into one table, quarantine malformed lines, and return line counts per file.

    Each line is parsed once and written to ``output/export_lines``, partitioned by ``outcome``. The ``loaded``
    partition holds the listings and ``quarantined`` holds the malformed lines. Reruns overwrite the whole table,
    so the load is idempotent.
    """
    outcome = F.col("outcome")
    lines = parse_lines(
        classify_lines(
            repartition_if_small(read_table(spark, data_dir, "export_lines"))
        )
    ).withColumn(
        "outcome",
        F.when(F.col("file_type").isNull(), "unsupported")
        .when(~F.col("is_record"), "skipped")
        .when(F.col("is_malformed"), "quarantined")
        .otherwise("loaded"),
    )
    listing_columns = (*EXPORT_COLUMNS, *NESTED_COLUMNS, RATING, REVIEWS)
    loaded_values = (
        F.when(outcome == "loaded", F.col(name)).alias(name) for name in listing_columns
    )
    quarantined_line = F.when(outcome == "quarantined", F.col("raw_line")).alias(
        "raw_line"
    )
    output_lines = lines.select(
        "file_name", "line_no", "line_id", *loaded_values, quarantined_line, "outcome"
    )
    stored_lines = replace_table(
        output_lines,
        Workspace.at(spark, base_dir).output("export_lines"),
        partition_by="outcome",
    )

    status = F.when(
        F.bool_or(outcome == "unsupported"), "unsupported_format"
    ).otherwise("loaded")
    return stored_lines.groupBy("file_name").agg(
        status.alias("status"),
        F.count("*").alias("total_lines"),
        *(
            F.count_if(outcome == name).alias(name)
            for name in ("skipped", "quarantined", "loaded")
        ),
        F.count_if(is_usable(POINT_COLUMNS)).alias("usable"),
    )
