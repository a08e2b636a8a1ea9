"""Build the two output formats for analysis results: a nested document and a flat report table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.formatting import (
    format_fixed,
    format_line_summary,
    round_fixed,
)
from shelfscope.operators.analysis import AnalysisSpec
from shelfscope.operators.profile import SIZE_METRIC, summary_entries
from shelfscope.operators.scaling import performance_table

# Decimal places for a cluster center's measure and feature, and for RMSE.
_MEASURE_DECIMALS = 2
_FEATURE_DECIMALS = 1
_ERROR_DECIMALS = 4

_PERFORMANCE_TYPE = (
    "array<struct<cores int, time_s string, speedup string, efficiency string>>"
)


def performance_list(timings: DataFrame) -> DataFrame:
    """Collect a workload's formatted scaling metrics into one ``performance`` array, with a struct per core count."""
    record = F.struct("cores", "time_text", "speedup_text", "efficiency_text")
    records = F.sort_array(F.collect_list(record)).cast(_PERFORMANCE_TYPE)
    return performance_table(timings).agg(records.alias("performance"))


def format_centers(centers: Column) -> Column:
    """Format cluster centers as semicolon-separated ``measure/feature`` pairs."""

    def format_center(center: Column) -> Column:
        return F.concat_ws(
            "/",
            format_fixed(center.measure, _MEASURE_DECIMALS),
            format_fixed(center.feature, _FEATURE_DECIMALS),
        )

    renamed_centers = centers.cast(
        "array<struct<cluster int, measure double, feature double>>"
    )
    return F.array_join(F.transform(renamed_centers, format_center), ";")


def format_performance(performance: Column) -> Column:
    """Format scaling metrics as semicolon-separated ``cores/time/speedup/efficiency`` entries, leaving nulls empty."""
    return format_records(performance, "/", "cores", "time_s", "speedup", "efficiency")


def format_records(records: Column, separator: str, *fields: str) -> Column:
    """Format an array of structs as a string, joining ``fields`` with ``separator`` and records with semicolons."""

    def format_record(record: Column) -> Column:
        return F.array_join(
            F.array(*(record[field].cast("string") for field in fields)), separator, ""
        )

    return F.array_join(F.transform(records, format_record), ";")


def build_result_documents(
    results: DataFrame, spec: AnalysisSpec, report_time: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert each ``analyze`` output row to a nested result document, preceded by the ``keep`` columns.

    ``results`` must include the input metadata columns ``file_type``, ``size_mb``, ``data_types`` and
    ``total_columns``. The ``performance`` array column is optional.
    """
    measure_field, feature_field = _center_fields(spec)
    centers = F.transform(
        F.coalesce("centers", F.array()),
        lambda center: F.struct(
            center.cluster.alias("cluster"),
            round_fixed(center.measure, _MEASURE_DECIMALS).alias(measure_field),
            round_fixed(center.feature, _FEATURE_DECIMALS).alias(feature_field),
        ),
    )
    models = F.struct(
        format_line_summary(F.col("slope"), F.col("intercept")).alias(
            "linear_regression"
        ),
        centers.alias("kmeans_centers"),
        F.col("top_pattern").alias("fpgrowth"),
        "isotonic_rmse",
    )
    performance = (
        F.col("performance")
        if "performance" in results.columns
        else F.array().cast(_PERFORMANCE_TYPE)
    )
    return results.select(
        *keep,
        F.lit(report_time).alias("timestamp"),
        F.col("file_type").alias("processed_file_type"),
        summary_entries(spec.measure_label).alias("summary"),
        models.alias("machine_learning"),
        performance.alias("performance"),
    )


def build_report_rows(documents: DataFrame, spec: AnalysisSpec) -> DataFrame:
    """Flatten result documents to one row per report entry, with its ``report_time`` and 1-based ``position``."""
    exploded_df = documents.select(
        F.col("timestamp").alias("report_time"), F.posexplode(report_entries(spec))
    )
    return exploded_df.select(
        "report_time", (F.col("pos") + 1).alias("position"), "col.*"
    )


def report_entries(spec: AnalysisSpec) -> Column:
    """Build a document's report as an array of ``(section, item, metric, value, estimate)`` structs.

    Results go in the string field ``value``, except for the dataset size and cluster centers. These can vary
    between valid runs on the same data, so they go in the numeric field ``estimate``.
    """
    models = F.col("machine_learning")
    measure_field, feature_field = _center_fields(spec)

    def build_summary_row(entry: Column) -> Column:
        estimate_row = _report_entry(
            "summary", entry.metric, estimate=entry.value.try_cast("double")
        )
        return F.when(entry.metric == SIZE_METRIC, estimate_row).otherwise(
            _report_entry("summary", entry.metric, entry.value)
        )

    def build_model_rows(metrics: dict[str, Column]) -> Column:
        rows = F.array(
            *(
                _report_entry("machine_learning", metric, value)
                for metric, value in metrics.items()
            )
        )
        return F.filter(rows, lambda row: row.value.isNotNull())

    def build_center_rows(center: Column) -> Column:
        fields = (
            (spec.measure_label, measure_field),
            (spec.feature_label, feature_field),
        )
        return F.array(
            *(
                _report_entry(
                    "machine_learning",
                    f"Avg {label} (Center)",
                    item=center.cluster,
                    estimate=center[field],
                )
                for label, field in fields
            )
        )

    def build_performance_rows(step: Column) -> Column:
        metrics = {
            "Time (s)": step.time_s,
            "Speedup": step.speedup,
            "Efficiency": step.efficiency,
        }
        return F.array(
            *(
                _report_entry("performance", metric, value, item=step.cores)
                for metric, value in metrics.items()
            )
        )

    return F.concat(
        F.transform("summary", build_summary_row),
        build_model_rows({"linear_regression": models.linear_regression}),
        F.flatten(F.transform(models.kmeans_centers, build_center_rows)),
        build_model_rows(
            {
                "fpgrowth": models.fpgrowth,
                "isotonic_rmse": format_fixed(models.isotonic_rmse, _ERROR_DECIMALS),
            }
        ),
        F.flatten(F.transform("performance", build_performance_rows)),
    )


def _center_fields(spec: AnalysisSpec) -> tuple[str, str]:
    measure, feature = (
        label.lower().replace(" ", "_")
        for label in (spec.measure_label, spec.feature_label)
    )
    return f"avg_{measure}", f"avg_{feature}"


def _report_entry(
    section: str,
    metric: Column | str,
    value: Column | None = None,
    item: Column | int = 0,
    estimate: Column | None = None,
) -> Column:
    fields = map(F.lit, (section, item, metric, value, estimate))
    return F.struct(*fields).cast(
        "struct<section string, item int, metric string, value string, estimate double>"
    )
