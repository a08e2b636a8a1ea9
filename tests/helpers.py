"""Test helpers for building input tables and comparing results."""

import json
import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_LISTING_FIELDS = {
    "developer_id": _ID,
    **dict.fromkeys(
        ("developer", "category", "rating", "reviews_count", "pricing_hint"), _TEXT
    ),
}
SCHEMAS = {
    "app_listings": {
        "app_id": _ID,
        "title": _TEXT,
        **_LISTING_FIELDS,
        "description": _TEXT,
        "crawled_at": _TIME,
    },
    "listing_updates": {
        "update_id": _ID,
        "app_id": _ID,
        **_LISTING_FIELDS,
        "is_removed": pa.bool_(),
        "crawled_at": _TIME,
        "received_at": _TIME,
    },
    "export_lines": {
        "line_id": _ID,
        "file_name": _TEXT,
        "line_no": _INT,
        "raw_line": _TEXT,
    },
    "uploads": {
        "upload_id": _ID,
        "file_path": _TEXT,
        "uploaded_at": _TIME,
        "file_text": _TEXT,
    },
    "analysis_requests": {
        "request_id": _ID,
        "requested_at": _TIME,
        "use_catalog": pa.bool_(),
        "upload_id": _ID,
    },
    "fit_timings": {
        "timing_id": _ID,
        "run_id": _ID,
        "workload": _TEXT,
        **dict.fromkeys(("step_no", "cores", "repeat_no"), _INT),
        "elapsed_s": pa.float64(),
        "finished_at": _TIME,
    },
    "part": {
        "p_partkey": _ID,
        "p_name": _TEXT,
        "p_size": _INT,
        "p_retailprice": pa.float64(),
    },
}


def write_table(data_dir, name, rows, files=1):
    """Append ``rows`` to an input table as new Parquet files. Rows are dicts; omitted columns are null."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    for file_index in range(files):
        table = pa.Table.from_pylist(
            list(rows)[file_index::files], pa.schema(SCHEMAS[name])
        )
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two collections of tuples are equal, ignoring order and comparing floats within ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir, tables=tuple(SCHEMAS)):
    """Assert that ``df`` has the same column names, column types and rows as the DuckDB query result."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def _sort_key(row):
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        f"{round(value, 6) + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def read_stored_documents(output_dir):
    return [
        json.loads(line)
        for part_file in sorted(Path(output_dir).glob("part-*"))
        for line in part_file.read_bytes().splitlines()
    ]
