"""End-to-end analysis of a user-supplied data set, with the schema inferred from its files."""

from __future__ import annotations

import functools
import time
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.errors import MissingColumnError
from shelfscope.functions.file_names import supported_type
from shelfscope.functions.numbers import to_number
from shelfscope.operators.analysis import AnalysisSpec, select_analysis_columns, analyze
from shelfscope.operators.concurrency import run_concurrently
from shelfscope.operators.groups import empty_table, union_all
from shelfscope.operators.refits import CORE_COUNTS, time_refits
from shelfscope.operators.reports import (
    performance_list,
    format_performance,
    build_result_documents,
)
from shelfscope.operators.training import to_training_set
from shelfscope.plans.analyses import (
    LISTINGS_SPEC,
    RESULT_SCHEMA,
    read_file_metadata,
    schema_metadata,
    publish_with_report,
    result_columns,
)
from shelfscope.sources.exports import write_as_files
from shelfscope.sources.files import read_files
from shelfscope.sources.line_files import read_lines
from shelfscope.sources.records import parse_records, profile_data_sets
from shelfscope.sources.sinks import replace_table
from shelfscope.sources.tables import read_table, repartition_if_small
from shelfscope.workspace import Workspace, materialize, temporary_table

__all__ = ["analyze_files"]

EXPORT_SPECS = {
    "csv": LISTINGS_SPEC,
    "json": LISTINGS_SPEC,
    "txt": replace(LISTINGS_SPEC, text="pricing_hint"),
}


class _DataSet(NamedTuple):
    path: str
    workspace: Workspace
    spec: AnalysisSpec
    schema: str | None = None
    multi_line: bool = False


def analyze_files(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Write the exports as one data set per file format, then load, analyze and benchmark each one.

    Returns one row per format. Reports, result documents and timings are written under ``output/data_sets/<format>``.
    """
    workspace = Workspace.at(spark, base_dir)
    lines = read_table(spark, data_dir, "export_lines").withColumn(
        "file_type", supported_type(F.col("file_name"))
    )

    def write_data_set(file_type: str) -> _DataSet:
        path = workspace.input(f"exports.{file_type}")
        write_as_files(lines.filter(F.col("file_type") == file_type), path)
        return _DataSet(
            path,
            Workspace(workspace.output(f"data_sets/{file_type}")),
            EXPORT_SPECS[file_type],
        )

    file_types = sorted(lines.agg(F.collect_set("file_type")).first()[0])
    data_sets = run_concurrently(
        spark,
        *(functools.partial(write_data_set, file_type) for file_type in file_types),
    )
    columns = [
        "file_type",
        *result_columns(),
        format_performance(F.col("performance")).alias("performance"),
    ]
    summaries = (
        results.select(*columns)
        for results, _ in _analyze_all(spark, data_sets, CORE_COUNTS)
    )
    return union_all(
        [
            empty_table(
                spark, f"file_type string, {RESULT_SCHEMA}, performance string"
            ),
            *summaries,
        ]
    )


def analyze_data_set(
    spark: SparkSession,
    path: str,
    base_dir: str | None = None,
    spec: AnalysisSpec = LISTINGS_SPEC,
    schema: str | None = None,
    multi_line: bool = True,
    core_counts: Sequence[int] = (),
) -> tuple[DataFrame, DataFrame]:
    """Analyze CSV, JSON Lines or TSV files and overwrite the stored report and result document.

    Returns the row of unrounded results and the stored report. The file extension determines the reader. If
    ``schema`` is omitted, it is inferred from all records. If ``multi_line`` is false, each line is one record, which
    makes large files splittable. An unsupported extension or a missing column raises before any fit or write.

    The performance section is built by timing the fit at each of ``core_counts``. The timings are written to
    ``output/timings``, along with the number of cores actually available to each fit.
    """
    data_set = _DataSet(path, Workspace.at(spark, base_dir), spec, schema, multi_line)
    return _analyze_all(spark, [data_set], core_counts)[0]


def _analyze_all(
    spark: SparkSession, data_sets: Sequence[_DataSet], core_counts: Sequence[int]
) -> list[tuple[DataFrame, DataFrame]]:
    """Load the data sets concurrently, benchmark each one in isolation, then fit and publish them concurrently."""
    with ExitStack() as stack:
        load_tasks = (
            functools.partial(stack.enter_context, _load_data_set(spark, data_set))
            for data_set in data_sets
        )
        analysis_tasks = []
        for data_set, (rows, facts) in zip(
            data_sets, run_concurrently(spark, *load_tasks)
        ):
            training_set = to_training_set(rows, ["x"], "y")
            fit_timings = (
                time_refits(training_set, core_counts, penalty=data_set.spec.penalty)
                if core_counts
                else None
            )
            analysis_tasks.append(
                functools.partial(
                    _model_and_publish, data_set, rows, facts, fit_timings
                )
            )
        return run_concurrently(spark, *analysis_tasks)


def _model_and_publish(
    data_set: _DataSet,
    rows: DataFrame,
    facts: Sequence[DataFrame],
    fits: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    workspace = data_set.workspace
    spec = data_set.spec
    if fits is not None:
        timings = replace_table(
            fits.filter(F.col("n") > 0).coalesce(1), workspace.output("timings")
        )
        facts = [
            *facts,
            performance_list(timings.withColumn("cores", F.col("allowed_cores"))),
        ]
    results = materialize(analyze(rows, spec, facts=facts))
    return results, publish_with_report(
        build_result_documents(results, spec, time.ctime()), workspace, spec
    )


@contextmanager
def _load_data_set(
    spark: SparkSession, data_set: _DataSet
) -> Iterator[tuple[DataFrame, list[DataFrame]]]:
    """Parse a data set once into a temporary table, and yield its rows and single-row metadata DataFrames.

    The rows have the columns produced by ``select_analysis_columns``.
    """
    path, _, spec, schema, multi_line = data_set
    if multi_line or schema:
        source_df = read_files(spark, path, schema, multi_line=multi_line)
        with temporary_table(
            repartition_if_small(select_analysis_columns(source_df, spec))
        ) as rows:
            yield rows, [
                read_file_metadata(spark, path).withColumns(
                    schema_metadata(source_df.drop("_corrupt_record"))
                )
            ]
        return
    # Line-based parsing extracts values and infers types in a single pass; Spark's reader would need two.
    column_mapping = {"y": spec.measure, "x": spec.feature, "text": spec.text}
    records = parse_records(
        repartition_if_small(read_lines(spark, path)), ["file_type"], column_mapping
    )
    with temporary_table(
        records.withColumns({name: to_number(F.col(name)) for name in "yx"})
    ) as parsed:
        schema_profile = materialize(
            profile_data_sets(parsed, (), F.col("y")).select(
                "data_types", "total_columns", "names"
            )
        )
        available_columns = {name.lower() for name in schema_profile.first().names}
        if missing_columns := [
            name for name in spec.columns if name.lower() not in available_columns
        ]:
            raise MissingColumnError(
                f"Missing column(s) in {path}: {', '.join(missing_columns)}."
            )
        yield parsed.filter("is_record").select(*column_mapping), [
            read_file_metadata(spark, path),
            schema_profile.drop("names"),
        ]
