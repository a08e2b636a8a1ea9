"""Tests for parsing and ingesting bulk export files."""

import csv
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.json_lines import parse_object
from shelfscope.operators.json_schema import infer_nested_schema
from shelfscope.plans import exports
from tests import brute_force, odd_tables
from tests.brute_force import (
    file_type,
    parse_integer,
    is_finite,
    parse_json_object,
    number,
)
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_table_rows,
    collect_tuples,
    write_table,
)


def is_record(line):
    fmt = file_type(line["file_name"])
    return bool(
        fmt
        and (line["raw_line"] or "").strip(" ")
        and (fmt == "json" or line["line_no"] > 1)
    )


def read_record_lines(data_dir, fmt):
    lines = filter(is_record, read_table_rows(data_dir, "export_lines"))
    return [line for line in lines if file_type(line["file_name"]) == fmt]


def delimited_row(line):
    fields = next(
        csv.reader(
            [line["raw_line"]],
            delimiter=brute_force.SEPARATORS[file_type(line["file_name"])],
        )
    )
    raw_id, *other_fields = [field or None for field in [*fields, *[""] * 7][:7]]
    is_malformed = len(fields) != 7 or (
        raw_id is not None and parse_integer(raw_id) is None
    )
    return line["file_name"], parse_integer(raw_id), *other_fields, is_malformed


def json_row(line):
    parsed = parse_json_object(line["raw_line"])
    record = parsed or {}
    support = record.get("support") or {}
    plans = record.get("plans")
    prices = [
        float(plan["price"])
        for plan in plans or []
        if plan and plan.get("price") is not None
    ]
    return (
        line["file_name"],
        record.get("id"),
        record.get("developer"),
        record.get("pricing_hint"),
        number(record.get("rating")),
        number(record.get("reviews_count")),
        support.get("site"),
        None if support.get("languages") is None else len(support["languages"]),
        None if plans is None else len(plans),
        max(prices, default=None),
        parsed is None,
    )


@pytest.mark.parametrize(
    ("job", "kind", "read"),
    [
        (exports.scan_csv, "csv", delimited_row),
        (exports.scan_tsv, "txt", delimited_row),
        (exports.scan_json_lines, "json", json_row),
    ],
    ids=["csv", "txt", "json"],
)
def test_scans_match_python_parsers(spark, data_dir, job, kind, read):
    assert_same_rows(
        collect_tuples(job(spark, data_dir)),
        [read(line) for line in read_record_lines(data_dir, kind)],
        tolerance=0,
    )


def test_inferred_json_schema(spark, data_dir):
    values = defaultdict(list)
    line_ids = defaultdict(set)
    parents = {}

    def visit(line_id, path, value, parent=None):
        parents[path] = parent
        values[path].append(value)
        if value is not None:
            line_ids[path].add(line_id)
        for key, member in value.items() if isinstance(value, dict) else ():
            visit(line_id, f"{path}.{key}", member, path)
        for element in value if isinstance(value, list) else ():
            visit(line_id, f"{path}[]", element, path)

    def is_in_schema(path):
        parent = parents[path]
        return parent is None or (
            brute_force.json_type(values[parent]) != "string" and is_in_schema(parent)
        )

    for line in read_record_lines(data_dir, "json"):
        for key, value in (parse_json_object(line["raw_line"]) or {}).items():
            visit(line["line_id"], key, value)

    expected = [
        (path, brute_force.json_type(values[path]), len(line_ids[path]))
        for path in parents
        if is_in_schema(path)
    ]
    assert_same_rows(
        collect_tuples(exports.infer_json_schema(spark, data_dir)), expected
    )


def test_schema_inference_handles_deep_nesting_and_uses_json_token_types(spark):
    nested_json = '{"a":[' * 9 + "1.0, null" + "]}" * 9
    lines = [
        nested_json,
        nested_json,
        '{"[]": "[1]", "big": 1%s, "far": 1e999, "e": {}, "m": [[1], [2, 3]]}'
        % ("0" * 40),
    ]

    schema_df = infer_nested_schema(make_df(spark, "line string", zip(lines)), "line")

    expected = [
        ("[]", "string", 1),
        ("big", "integer", 1),
        ("far", "double", 1),
        ("e", "object", 1),
    ]
    expected += [("m", "array", 1), ("m[]", "array", 1), ("m[][]", "integer", 1)]
    for depth in range(9):
        path = "a[]." * depth + "a"
        expected += [
            (path, "array", 2),
            (f"{path}[]", "object" if depth < 8 else "double", 2),
        ]
    assert_same_rows(collect_tuples(schema_df), expected)


def test_ingest_reconciles_line_counts_and_is_idempotent(spark, data_dir, tmp_path):
    expected, malformed_lines = [], []
    for file_name, lines in brute_force.group_by(
        read_table_rows(data_dir, "export_lines"), "file_name"
    ).items():
        counts = Counter(
            skipped=(
                sum(not is_record(line) for line in lines)
                if file_type(file_name)
                else 0
            )
        )
        for line in filter(is_record, lines):
            row = (
                json_row(line)
                if file_type(file_name) == "json"
                else delimited_row(line)
            )
            measures = (
                row[4:6] if file_type(file_name) == "json" else map(number, row[5:7])
            )
            counts["quarantined" if row[-1] else "loaded"] += 1
            counts["usable"] += not row[-1] and all(map(is_finite, measures))
            malformed_lines += [(file_name, line["line_no"], line["raw_line"])] * row[
                -1
            ]
        status = "loaded" if file_type(file_name) else "unsupported_format"
        outcome_counts = [
            counts[key] for key in ("skipped", "quarantined", "loaded", "usable")
        ]
        expected.append((file_name, status, len(lines), *outcome_counts))

    exports.ingest_exports(spark, data_dir, str(tmp_path))
    audit_df = exports.ingest_exports(spark, data_dir, str(tmp_path))

    assert_same_rows(collect_tuples(audit_df), expected)
    schema = "file_name string, line_no int, raw_line string, outcome string"
    output_df = spark.read.schema(schema).parquet(f"{tmp_path}/output/export_lines")
    assert output_df.filter("outcome = 'loaded'").count() == sum(
        row[5] for row in expected
    )
    quarantine_df = output_df.filter("outcome = 'quarantined'")
    assert_same_rows(
        collect_tuples(quarantine_df.select("file_name", "line_no", "raw_line")),
        malformed_lines,
    )


def test_ingest_quarantines_records_with_malformed_quotes(spark, tmp_path):
    # Synthetic input: every record except the last has deliberately malformed quotes.
    lines = [
        "header",
        '1,"open,a,b,4,4,x',
        '2,"closed"early,a,b,4,4,x',
        '3,in"side,a,b,4,4,x',
        '4,"fine",a,b,4,4,x',
    ]
    rows = [
        {"line_id": n, "file_name": "a.csv", "line_no": n, "raw_line": line}
        for n, line in enumerate(lines, 1)
    ]
    write_table(tmp_path, "export_lines", rows)

    assert collect_tuples(exports.ingest_exports(spark, str(tmp_path))) == [
        ("a.csv", "loaded", 5, 1, 3, 1, 1)
    ]


def test_json_validation_matches_python_parser(spark):
    # Fuzz synthetic lines with random truncations and single-character edits.
    rng = random.Random(1)
    lines = []
    for line in odd_tables.JSON_LINES[:7] * 1500:
        offset = rng.randrange(len(line) + 1)
        suffix = rng.choice([line[offset:], line[offset + 1 :], ""])
        lines.append(
            line[:offset] + rng.choice(['"', "", *"{}[],:0.e-+ \tn\\/'"]) + suffix
        )

    result_df = make_df(spark, "line string", zip(lines)).select(
        "line", parse_object(F.col("line")).isNotNull()
    )

    assert [
        line
        for line, is_object in result_df.collect()
        if is_object != (parse_json_object(line) is not None)
    ] == []
