"""Tests for staging, validating, loading and profiling uploaded files."""

import csv
import io
import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.plans import uploads
from shelfscope.sources.uploads import inspect_files, parse_files, select_records
from tests import brute_force, odd_tables
from tests.brute_force import Upload, number
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_table_rows,
    collect_tuples,
    write_table,
)

FILES_SCHEMA = "upload_id bigint, file_path string, file_text string"


@pytest.fixture
def files(data_dir):
    return [Upload.read(row) for row in read_table_rows(data_dir, "uploads")]


def test_validate_uploads_reports_status_and_quarantines_invalid_files(
    spark, data_dir, files, tmp_path
):
    validation_results = uploads.validate_uploads(spark, data_dir, str(tmp_path))

    expected = [
        (file.upload_id, file.file_type, ",".join(file.missing) or None, file.status)
        for file in files
    ]
    assert_same_rows(collect_tuples(validation_results), expected)
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine/invalid_uploads").collect()
    assert sorted(row.upload_id for row in quarantined) == sorted(
        row[0] for row in expected if row[3] != "ok"
    )
    assert all(row.reason for row in quarantined)


def test_load_uploads_returns_all_records_and_reports_skipped_files(
    spark, data_dir, files, tmp_path
):
    loaded = uploads.load_uploads(spark, data_dir, str(tmp_path))

    expected = [
        (
            file.upload_id,
            row.get("developer"),
            row.get("pricing_hint"),
            number(row.get("rating")),
            number(row.get("reviews_count")),
        )
        for file in files
        for row in file.records
    ]
    assert_same_rows(collect_tuples(loaded), expected, tolerance=0)
    stored = spark.read.schema("upload_id long, status string, outcome string").parquet(
        f"{tmp_path}/output/uploads"
    )
    skipped = stored.filter("outcome = 'skipped'").drop("outcome")
    assert_same_rows(
        collect_tuples(skipped),
        [(file.upload_id, file.status) for file in files if not file.loads],
    )


def test_describe_uploads_profiles_loadable_files(spark, data_dir, files):
    expected = [
        (
            file.upload_id,
            len(file.text.encode()) / 1048576,
            file.data_types,
            *brute_force.rating_range(file.records),
            len(file.rows),
            len(file.columns) + 2,
        )
        for file in files
        if file.loads
    ]
    assert_same_rows(
        collect_tuples(uploads.describe_uploads(spark, data_dir)), expected
    )


def test_schema_inference_reports_types_and_non_null_counts(spark, data_dir, files):
    expected = [
        (
            file.upload_id,
            column,
            dtype,
            sum(row.get(column) is not None for row in file.rows),
        )
        for file in files
        for column, dtype in file.types.items()
    ]
    assert_same_rows(
        collect_tuples(uploads.infer_upload_schemas(spark, data_dir)), expected
    )


def test_schema_inference_uses_loaded_columns_and_numeric_literal_syntax(
    spark, tmp_path
):
    file_contents = {
        "nested.json": '{"rating":4,"reviews_count":1,"developer":"x","n":{"a":1,"a":2}}',
        "numbers.json": '{"rating":1234567890123456789.0,"reviews_count":%s,"e":1e2,"s":"7"}'
        % ("9" * 40),
        "blank.csv": "rating,reviews_count,developer,,\n1,2,3,4,5",
    }
    rows = [
        {"upload_id": upload_id, "file_path": path, "file_text": file_contents[path]}
        for upload_id, path in enumerate(file_contents)
    ]
    write_table(tmp_path, "uploads", rows)

    schemas = (
        uploads.infer_upload_schemas(spark, str(tmp_path))
        .filter("upload_id < 2")
        .drop("filled")
    )
    profiles = uploads.describe_uploads(spark, str(tmp_path)).select(
        "upload_id", "data_types", "total_columns"
    )

    expected_schemas = [
        {
            "rating": "integer",
            "reviews_count": "integer",
            "developer": "string",
            "n": "object",
        },
        {"rating": "double", "reviews_count": "integer", "e": "double", "s": "string"},
    ]
    assert_same_rows(
        collect_tuples(schemas),
        [
            (upload_id, *column)
            for upload_id, schema in enumerate(expected_schemas)
            for column in schema.items()
        ],
    )
    assert sorted(collect_tuples(profiles)) == [
        (0, "Numeric & Text", 6),
        (1, "Numeric & Text", 6),
        (2, "Numeric", 7),
    ]


def test_incremental_staging_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    rows = odd_tables.TABLES["uploads"]
    stale_upload = {
        "upload_id": 99,
        "file_path": "data.csv",
        "uploaded_at": datetime(2020, 1, 1),
        "file_text": "old",
    }
    for batch_id, batch in enumerate(
        [rows[1::2], rows[::2], rows[1::2], [stale_upload]]
    ):
        write_table(tmp_path / f"batch{batch_id}", "uploads", batch)
        staged = uploads.stage_uploads(
            spark, f"{tmp_path}/batch{batch_id}", f"{tmp_path}/base"
        )

    assert_same_rows(
        collect_tuples(staged), collect_tuples(uploads.stage_uploads(spark, odd_dir))
    )


CELLS = st.text(alphabet=' ,"\t\r\n\\a\u00e9\u2028\U0001f680', max_size=6)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CELLS, CELLS), min_size=40, max_size=60))
def test_special_characters_round_trip_through_upload_parsing(spark, pairs):
    def to_delimited_text(delimiter, line_terminator):
        buffer = io.StringIO(newline="")
        writer = csv.writer(
            buffer,
            delimiter=delimiter,
            lineterminator=line_terminator,
            quoting=csv.QUOTE_NONNUMERIC,
        )
        writer.writerows([("developer", "rating", "reviews_count", "pricing_hint")])
        writer.writerows((developer, 1, 2, hint) for developer, hint in pairs)
        return buffer.getvalue()

    json_lines = "\n".join(
        json.dumps(
            {"developer": developer or None, "pricing_hint": hint or None},
            ensure_ascii=False,
        )
        for developer, hint in pairs
    )
    delimited_files = [
        ("a.csv", to_delimited_text(",", "\n")),
        ("a.csv", to_delimited_text(",", "\r\n")),
        ("a.txt", to_delimited_text("\t", "\n")),
    ]
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [
            (upload_id, *file)
            for upload_id, file in enumerate([*delimited_files, ("a.json", json_lines)])
        ],
    )

    loaded = select_records(parse_files(files_df)).select(
        "upload_id", "developer", "pricing_hint"
    )
    expected = [
        (upload_id, developer or None, hint or None)
        for upload_id in range(4)
        for developer, hint in pairs
    ]
    assert_same_rows(collect_tuples(loaded), expected)


def test_long_quoted_field_is_not_truncated(spark):
    developer = 'a "quoted" line,\n' * 50_000
    text = 'developer,rating,reviews_count\n"{}",4,5\n'.format(
        developer.replace('"', '""')
    )

    assert collect_tuples(
        select_records(parse_files(make_df(spark, FILES_SCHEMA, [(1, "a.csv", text)])))
    ) == [(1, developer, None, 4.0, 5.0)]


def test_malformed_quotes_and_duplicate_columns_parse_without_dropping_records(spark):
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [
            (
                1,
                "a.csv",
                'developer,rating,reviews_count\n5" disk,1,2\n"never closed,3,4\nlast,5,6',
            ),
            (2, "b.csv", "rating,RATING,reviews_count,developer\n1,2,3,first wins"),
            (
                3,
                "c.json",
                '{"rating":1,"rating":2,"reviews_count":[3],"developer":"first wins"}',
            ),
        ],
    )

    assert {row.status for row in inspect_files(files_df).collect()} == {"ok"}
    assert_same_rows(
        collect_tuples(select_records(parse_files(files_df)).drop("pricing_hint")),
        [
            (1, '5" disk', 1.0, 2.0),
            (1, '"never closed', 3.0, 4.0),
            (1, "last", 5.0, 6.0),
            (2, "first wins", 1.0, 3.0),
            (3, "first wins", 1.0, None),
        ],
    )
