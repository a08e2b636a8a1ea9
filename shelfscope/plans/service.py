"""Service jobs that run the analysis for uploads, staged files and user requests.

All inputs are analysed as groups of a single table, so the Spark job count does not grow with the number of inputs.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfscope import filesystem
from shelfscope.functions.formatting import LINE_DECIMALS, stabilize_rounding
from shelfscope.operators.analysis import select_analysis_columns, analyze, center_lists
from shelfscope.operators.concurrency import run_concurrently
from shelfscope.operators.groups import join_group_values, union_all
from shelfscope.operators.prepare import deduplicate_messages
from shelfscope.operators.reports import report_entries, build_result_documents
from shelfscope.plans.analyses import (
    LISTINGS_SPEC,
    RESULT_DOCUMENT,
    RESULT_SCHEMA,
    land_catalog,
    schema_metadata,
    read_logged_performance,
    model_columns,
    publish,
    publish_with_report,
    rating_range,
    result_columns,
)
from shelfscope.plans.catalog import LANDED_CATALOG
from shelfscope.plans.inputs import RATING, REVIEWS
from shelfscope.plans.uploads import REJECTION_COLUMNS, staged_files
from shelfscope.sources.files import infer_file_type
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.sinks import replace_rows
from shelfscope.sources.tables import read_table
from shelfscope.sources.uploads import OK, profile_files, inspect_files, parse_files
from shelfscope.workspace import Workspace, materialize, temporary_table

__all__ = [
    "upload_analysis",
    "analyze_staged_files",
    "serve_requests",
    "request_reports",
]

_FILE_KEY = ["upload_id"]
_STAGED_RESULT_SCHEMA = f"staged_name string, upload_id bigint, status string, {RESULT_SCHEMA}, reason string"


class _ParsedUploads(NamedTuple):
    """The ``select_analysis_columns`` output and metadata DataFrames for valid files, plus the rejected files."""

    rows: DataFrame
    facts: list[DataFrame]
    failures: DataFrame


def upload_analysis(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Validate, load, profile and model each upload independently, and write one result document per analysed file.

    For a failed file, the failure reason is written instead of results. A rerun overwrites the output only for
    the files it reads.
    """
    workspace = Workspace.at(spark, base_dir)
    outcomes = _analyze_uploads(read_table(spark, data_dir, "uploads"))
    documents = build_result_documents(
        outcomes.filter(_is_ok()), LISTINGS_SPEC, time.ctime(), _FILE_KEY
    )
    failures = outcomes.filter(~_is_ok()).select(*REJECTION_COLUMNS)
    file_keys = outcomes.select(*_FILE_KEY)
    run_concurrently(
        spark,
        lambda: replace_rows(
            documents, file_keys, workspace.output("upload_results.json"), "json"
        ),
        lambda: replace_rows(
            failures, file_keys, workspace.output("failed_uploads"), "parquet"
        ),
    )
    return outcomes.select(
        *_FILE_KEY, "status", "total_rows", *rating_range(), *model_columns()
    )


def analyze_staged_files(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Stage uploads by file name and upsert the analysis of the file currently staged under each name.

    Processing is incremental: a file is read and analysed only if its name has no result or the result is from a
    different upload. A failed file also overwrites the previous result, with its status and failure reason.
    """
    workspace = Workspace.at(spark, base_dir)
    results = KeyedTable(
        spark,
        workspace.output("staged_results"),
        _STAGED_RESULT_SCHEMA,
        ["staged_name"],
    )
    pending = staged_files(spark, data_dir, workspace).join(
        results.read(), ["staged_name", *_FILE_KEY], "anti"
    )
    outcomes = _analyze_uploads(pending.withColumnRenamed("staged_name", "file_path"))
    staged_name = F.col("file_path").alias("staged_name")
    results.upsert(
        outcomes.select(staged_name, *_FILE_KEY, "status", *result_columns(), "reason")
    )
    return results.read().drop("reason")


def serve_requests(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Process every analysis request and publish the results of the latest successful one.

    ``use_catalog`` takes precedence over an attached file. Each input is analysed once, even if requested repeatedly.
    Failed requests, and those older than the published one, do not overwrite the stored result document.
    The catalogue is not landed and no timings are read; :func:`request_reports` does both.
    """
    workspace = Workspace.at(spark, base_dir)
    requests = _read_requests(spark, data_dir)
    catalog = read_table(spark, data_dir, "app_listings")
    metadata_columns = {
        "file_type": F.lit(infer_file_type(LANDED_CATALOG)),
        **schema_metadata(catalog),
    }
    catalog_metadata = (
        spark.range(1, numPartitions=1).withColumns(metadata_columns).drop("id")
    )

    with _inspect_and_parse(_requested_uploads(requests, data_dir)) as files:
        rows = union_all([files.rows, select_analysis_columns(catalog, LISTINGS_SPEC)])
        outcomes = _compute_outcomes(
            files._replace(rows=rows), [catalog_metadata], with_centers=False
        )
        latest = _latest_success(requests, outcomes)
        if latest and not _is_superseded(spark, workspace, latest):
            # Responses do not include cluster centres, so only the published input is clustered.
            centers = center_lists(rows.filter(_is_input_of(latest)), LISTINGS_SPEC)
            publish(
                _build_request_document(latest, join_group_values(outcomes, centers)),
                workspace,
            )

    missing_input_status = F.when(F.col("source") == "none", "no_input").otherwise(
        "file_not_found"
    )
    is_published = F.col("request_id") == latest.request_id if latest else F.lit(False)
    summary_columns = [
        "total_rows",
        "slope",
        "intercept",
        "top_pattern",
        "isotonic_rmse",
    ]
    return _join_outcomes(
        requests, outcomes.select(*_FILE_KEY, "status", *summary_columns)
    ).select(
        "request_id",
        "source",
        F.coalesce("status", missing_input_status).alias("status"),
        *summary_columns,
        is_published.alias("is_published"),
    )


def request_reports(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Build the full profile, model and performance report for every successful request.

    The catalogue is landed as CSV and analysed from there. Each input is analysed and formatted once. The latest
    successful request's report and result document overwrite the stored ones, unless those are from a later request.
    """
    workspace = Workspace.at(spark, base_dir)
    requests, (catalog, catalog_metadata), performance = run_concurrently(
        spark,
        lambda: _read_requests(spark, data_dir),
        lambda: land_catalog(spark, data_dir, workspace),
        lambda: materialize(read_logged_performance(spark, data_dir)),
    )
    with temporary_table(catalog) as catalog_rows, _inspect_and_parse(
        _requested_uploads(requests, data_dir)
    ) as files:
        outcomes = _compute_outcomes(
            files._replace(rows=union_all([files.rows, catalog_rows])),
            [catalog_metadata],
        )

    # Small files often give results exactly on a rounding tie or zero; float noise must not change the formatted value.
    stabilized_columns = {
        name: F.when(_is_catalog(), F.col(name)).otherwise(
            stabilize_rounding(F.col(name), LINE_DECIMALS)
        )
        for name in ("slope", "intercept", "isotonic_rmse")
    }
    results = join_group_values(
        outcomes.filter(_is_ok()).withColumns(stabilized_columns), performance
    )
    latest = _latest_success(requests, outcomes)
    if latest and not _is_superseded(spark, workspace, latest):
        publish_with_report(
            _build_request_document(latest, results), workspace, LISTINGS_SPEC
        )

    documents = build_result_documents(results, LISTINGS_SPEC, time.ctime(), _FILE_KEY)
    reports = materialize(
        documents.select(*_FILE_KEY, report_entries(LISTINGS_SPEC).alias("entries"))
    )
    return _join_outcomes(requests, reports).select("request_id", F.inline("entries"))


def _is_ok() -> Column:
    return F.col("status") == OK


def _is_catalog() -> Column:
    """Match the catalogue, which is analysed as an additional input with a null ``upload_id``."""
    return F.col("upload_id").isNull()


def _is_input_of(request: Row) -> Column:
    return F.col("upload_id").eqNullSafe(F.lit(request.upload_id))


@contextmanager
def _inspect_and_parse(uploads: DataFrame) -> Iterator[_ParsedUploads]:
    """Inspect and parse the files in one scan. The yielded DataFrames are valid only inside the ``with`` block."""
    inspection_columns = ["file_path", "reason", "size_mb"]
    parsed = parse_files(
        inspect_files(uploads),
        keep=["status"],
        only=_is_ok(),
        keep_once=inspection_columns,
    )
    with temporary_table(parsed.drop("pricing_hint")) as stored:
        inspections = stored.filter("is_first").select(
            *_FILE_KEY, "file_type", "status", *inspection_columns
        )
        schemas = profile_files(stored.filter(_is_ok()), _FILE_KEY).select(
            *_FILE_KEY, "data_types", "total_columns"
        )
        rows = select_analysis_columns(
            stored.filter("is_record"),
            replace(LISTINGS_SPEC, measure=RATING, feature=REVIEWS),
            _FILE_KEY,
        )
        yield _ParsedUploads(
            rows,
            [inspections.filter(_is_ok()), schemas],
            inspections.filter(~_is_ok()).select(*REJECTION_COLUMNS),
        )


def _compute_outcomes(
    files: _ParsedUploads,
    extra_metadata: Sequence[DataFrame] = (),
    with_centers: bool = True,
) -> DataFrame:
    """Materialize one row per input with its ``status`` and either its results or a failure ``reason``."""
    results = analyze(
        files.rows,
        LISTINGS_SPEC,
        _FILE_KEY,
        with_centers,
        [*files.facts, *extra_metadata],
    )
    return materialize(
        union_all([results.withColumn("status", F.lit(OK)), files.failures])
    )


def _analyze_uploads(uploads: DataFrame) -> DataFrame:
    with _inspect_and_parse(uploads) as files:
        return _compute_outcomes(files)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate requests, adding ``source``. ``upload_id`` is null unless the source is an upload."""
    raw_requests = read_table(spark, data_dir, "analysis_requests")
    use_catalog = F.coalesce("use_catalog", F.lit(True))
    source = (
        F.when(use_catalog, "catalog")
        .when(F.col("upload_id").isNotNull(), "upload")
        .otherwise("none")
    )
    resolved = raw_requests.withColumns(
        {"source": source, "upload_id": F.when(~use_catalog, F.col("upload_id"))}
    )
    return materialize(
        deduplicate_messages(
            resolved, "request_id", ["requested_at", "source", "upload_id"]
        )
    )


def _requested_uploads(requests: DataFrame, data_dir: str) -> DataFrame:
    uploads = read_table(requests.sparkSession, data_dir, "uploads")
    return uploads.join(requests.select(*_FILE_KEY).distinct(), _FILE_KEY, "semi")


def _join_outcomes(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left join each request to its input's row in ``outcomes``.

    Most requests use the catalogue, so its row is attached to them without a shuffle to avoid a skewed join key.
    """
    source = F.col("source")
    catalog_requests = join_group_values(
        requests.filter(source == "catalog"),
        outcomes.filter(_is_catalog()).drop(*_FILE_KEY),
    )
    upload_requests = requests.filter(source == "upload").join(
        outcomes, _FILE_KEY, "left"
    )
    return union_all(
        [catalog_requests, upload_requests, requests.filter(source == "none")]
    )


def _latest_success(requests: DataFrame, outcomes: DataFrame) -> Row | None:
    successes = _join_outcomes(requests, outcomes.select(*_FILE_KEY, "status")).filter(
        _is_ok()
    )
    latest = successes.orderBy(F.desc("requested_at"), F.desc("request_id")).limit(1)
    return latest.select(
        F.col("requested_at").cast("string"), "request_id", *_FILE_KEY
    ).first()


def _build_request_document(request: Row, results: DataFrame) -> DataFrame:
    request_columns = {
        "request_id": F.lit(request.request_id),
        "requested_at": F.lit(request.requested_at),
    }
    result = results.filter(_is_input_of(request)).withColumns(request_columns)
    return build_result_documents(
        result, LISTINGS_SPEC, time.ctime(), list(request_columns)
    )


def _is_superseded(spark: SparkSession, workspace: Workspace, request: Row) -> bool:
    """Return whether a previous run already published a more recent request."""
    output_dir = workspace.output(RESULT_DOCUMENT)
    if not filesystem.is_write_complete(spark, output_dir):
        return False
    published = (
        spark.read.json(output_dir, "requested_at string, request_id bigint")
        .dropna()
        .first()
    )
    return published is not None and tuple(published) > (
        request.requested_at,
        request.request_id,
    )
