"""End-to-end analysis jobs, from a table's input files to the published report and result document."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.analysis import AnalysisSpec, select_analysis_columns, analyze
from shelfscope.operators.concurrency import run_concurrently
from shelfscope.operators.groups import join_group_values
from shelfscope.operators.prepare import require_columns
from shelfscope.operators.profile import schema_profile
from shelfscope.operators.reports import (
    format_centers,
    performance_list,
    format_performance,
    format_records,
    build_report_rows,
    build_result_documents,
)
from shelfscope.plans.catalog import LANDED_CATALOG
from shelfscope.plans.inputs import read_timings
from shelfscope.plans.timings import LINE_WORKLOAD
from shelfscope.sources.files import dataset_size, infer_file_type, land_files
from shelfscope.sources.records import DERIVED_COLUMN_COUNT
from shelfscope.sources.sinks import replace_documents, replace_table
from shelfscope.sources.tables import read_table, repartition_if_small
from shelfscope.workspace import Workspace, materialize, temporary_table

__all__ = [
    "full_analysis",
    "publish_result_document",
    "category_analysis",
    "analyze_any_table",
]

RESULT_DOCUMENT = "result.json"
REPORT_TABLE = "report"

LISTINGS_SPEC = AnalysisSpec()
PARTS_SPEC = AnalysisSpec(measure="p_retailprice", feature="p_size", text="p_name")

RESULT_SCHEMA = (
    "size_mb double, data_types string, min_rating double, max_rating double, total_rows bigint, total_columns int, "
    "slope double, intercept double, centers string, top_pattern string, isotonic_rmse double"
)

_MODEL_COLUMNS = ("n", "slope", "intercept", "isotonic_rmse", "top_pattern")


def full_analysis(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Land the catalog as CSV, analyze the landed data, and write the report and result document."""
    workspace = Workspace.at(spark, base_dir)
    report_df = publish_with_report(
        _catalog_document(spark, data_dir, workspace), workspace, LISTINGS_SPEC
    )
    return report_df.drop("report_time", "position")


def publish_result_document(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Overwrite the result document with the landed catalog's analysis and read it back as one flattened row."""
    workspace = Workspace.at(spark, base_dir)
    centers = F.col("machine_learning.kmeans_centers")
    return publish(_catalog_document(spark, data_dir, workspace), workspace).select(
        F.col("timestamp").alias("report_time"),
        "processed_file_type",
        F.col("summary")[0].value.alias("size_text"),
        format_records(
            F.slice("summary", 2, F.size("summary")), "=", "metric", "value"
        ).alias("summary"),
        "machine_learning.linear_regression",
        format_centers(centers).alias("kmeans_centers"),
        F.size(centers).alias("center_count"),
        "machine_learning.fpgrowth",
        "machine_learning.isotonic_rmse",
        format_performance(F.col("performance")).alias("performance"),
    )


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profile, ridge and isotonic regressions, and top name pattern for each category."""
    by = ["category"]
    listings_df = select_analysis_columns(
        read_table(spark, data_dir, "app_listings"), LISTINGS_SPEC, by
    )
    return analyze(listings_df, LISTINGS_SPEC, by, with_centers=False).select(
        *by, "total_rows", *rating_range(), *_MODEL_COLUMNS
    )


def analyze_any_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "part",
    spec: AnalysisSpec = PARTS_SPEC,
) -> DataFrame:
    """Compute a table's profile, ridge and isotonic regressions, and top pattern, as configured by ``spec``."""
    results_df = analyze(
        select_analysis_columns(read_table(spark, data_dir, table), spec),
        spec,
        with_centers=False,
    )
    return results_df.select(
        "total_rows", "min_measure", "max_measure", *_MODEL_COLUMNS
    )


def rating_range() -> list[Column]:
    """Return the min and max measure columns from ``analyze``, aliased as ratings."""
    return [
        F.col("min_measure").alias("min_rating"),
        F.col("max_measure").alias("max_rating"),
    ]


def result_columns() -> list[Column | str]:
    """Return the file profile and model columns from ``analyze``, flattened to match ``RESULT_SCHEMA``."""
    return [
        "size_mb",
        "data_types",
        *rating_range(),
        "total_rows",
        "total_columns",
        *model_columns(),
    ]


def model_columns() -> list[Column | str]:
    """Return the columns for the four models from ``analyze``, with cluster centers formatted as a string."""
    return [
        "slope",
        "intercept",
        format_centers(F.col("centers")).alias("centers"),
        "top_pattern",
        "isotonic_rmse",
    ]


def land_catalog(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Land the catalog as CSV and return the landed data's analysis columns and its file and schema metadata."""
    catalog_df = read_table(spark, data_dir, "app_listings")
    path = workspace.input(LANDED_CATALOG)
    require_columns(catalog_df, LISTINGS_SPEC.columns)
    landed_df = land_files(repartition_if_small(catalog_df), path)
    return repartition_if_small(
        select_analysis_columns(landed_df, LISTINGS_SPEC)
    ), read_file_metadata(spark, path).withColumns(schema_metadata(landed_df))


def read_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Return a single row with the ``size_mb`` and ``file_type`` of the dataset at ``path``."""
    return dataset_size(spark, path).withColumn(
        "file_type", F.lit(infer_file_type(path))
    )


def schema_metadata(table: DataFrame) -> dict[str, Column]:
    """Return ``data_types`` and ``total_columns`` expressions derived from the table's schema."""
    return schema_profile(table, added_columns=DERIVED_COLUMN_COUNT)


def read_logged_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all logged timings for the linear regression workload into a single ``performance`` row."""
    return performance_list(
        read_timings(spark, data_dir, ["workload"]).filter(
            F.col("workload") == LINE_WORKLOAD
        )
    )


def publish(document: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the current result with ``document`` and return the stored copy."""
    return replace_documents(document.coalesce(1), workspace.output(RESULT_DOCUMENT))


def publish_with_report(
    document: DataFrame, workspace: Workspace, spec: AnalysisSpec
) -> DataFrame:
    """Publish ``document``, overwrite the report table with its flattened rows, and return the stored report."""
    return replace_table(
        build_report_rows(publish(document, workspace), spec),
        workspace.output(REPORT_TABLE),
    )


def _catalog_document(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> DataFrame:
    def land_and_analyze() -> DataFrame:
        landed_df, metadata_df = land_catalog(spark, data_dir, workspace)
        # Stage the data in a temporary table to avoid reparsing the CSV for each model.
        with temporary_table(landed_df) as staged_df:
            return materialize(analyze(staged_df, LISTINGS_SPEC, facts=[metadata_df]))

    results_df, performance_df = run_concurrently(
        spark,
        land_and_analyze,
        lambda: materialize(read_logged_performance(spark, data_dir)),
    )
    return build_result_documents(
        join_group_values(results_df, performance_df), LISTINGS_SPEC, time.ctime()
    )
