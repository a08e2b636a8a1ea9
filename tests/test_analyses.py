"""End-to-end tests for the analysis pipeline, its report and JSON outputs, and the CLI."""

import re

import pyarrow.parquet as pq
import pytest

from shelfscope import cli
from shelfscope.errors import MissingColumnError, StorageError, UnsupportedFormatError
from shelfscope.jobs import JOBS
from shelfscope.operators.analysis import AnalysisSpec
from shelfscope.plans import analyses, clustering, data_sets, timings
from shelfscope.sources.line_files import read_lines
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    read_stored_documents,
    read_table_rows,
    collect_tuples,
)


@pytest.fixture
def expected(spark, data_dir):
    listings = read_table_rows(data_dir, "app_listings")
    xy, (min_rating, max_rating) = brute_force.points(
        listings
    ), brute_force.rating_range(listings)
    performance_df = timings.performance_report(spark, data_dir).filter(
        "workload = 'linear_regression'"
    )
    return {
        "summary": {
            "Data Types": "Numeric & Text",
            "Min Rating": f"{min_rating:.1f}",
            "Max Rating": f"{max_rating:.1f}",
            "Total Rows": f"{len(listings):,}",
            "Total Columns": "12",
        },
        "line": (
            "Coeff: {:.4f} | Intercept: {:.4f}".format(*brute_force.line(xy))
            if len(xy)
            else None
        ),
        "pattern": brute_force.top_pattern(listings),
        "rmse": brute_force.isotonic_rmse(xy),
        "centers": sorted(
            row[:3]
            for row in collect_tuples(clustering.kmeans_centers(spark, data_dir))
        ),
        "performance": sorted(
            collect_tuples(performance_df.drop("workload", "samples"))
        ),
    }


def test_report_contains_results_of_all_analyses(spark, data_dir, expected, tmp_path):
    report = analyses.full_analysis(spark, data_dir, str(tmp_path))

    landed_mb = (
        sum(part.stat().st_size for part in tmp_path.glob("input/catalog.csv/part-*"))
        / 1048576
    )
    rows = [("summary", 0, "Dataset Size (MB)", None, round(landed_mb, 2))]
    rows += [
        ("summary", 0, metric, value, None)
        for metric, value in expected["summary"].items()
    ]
    rows += [("machine_learning", 0, "fpgrowth", expected["pattern"], None)]
    if expected["line"]:
        rows += [("machine_learning", 0, "linear_regression", expected["line"], None)]
        rows += [
            ("machine_learning", 0, "isotonic_rmse", f"{expected['rmse']:.4f}", None)
        ]
    for cluster, rating, reviews in expected["centers"]:
        rows += [
            ("machine_learning", cluster, "Avg Rating (Center)", None, round(rating, 2))
        ]
        rows += [
            (
                "machine_learning",
                cluster,
                "Avg Reviews (Center)",
                None,
                round(reviews, 1),
            )
        ]
    for cores, *metrics in expected["performance"]:
        rows += [
            ("performance", cores, *pair, None)
            for pair in zip(("Time (s)", "Speedup", "Efficiency"), metrics)
        ]
    assert_same_rows(collect_tuples(report), rows, tolerance=0)


def test_published_document_reads_back_as_flattened_row(
    spark, data_dir, expected, tmp_path
):
    [(report_time, *fields)] = collect_tuples(
        analyses.publish_result_document(spark, data_dir, str(tmp_path))
    )

    assert report_time
    landed_mb = (
        sum(part.stat().st_size for part in tmp_path.glob("input/catalog.csv/part-*"))
        / 1048576
    )
    expected_row = (
        "csv",
        f"{landed_mb:.2f}",
        ";".join(f"{metric}={value}" for metric, value in expected["summary"].items()),
        expected["line"],
        ";".join(
            f"{rating:.2f}/{reviews:.1f}" for _, rating, reviews in expected["centers"]
        ),
        len(expected["centers"]),
        expected["pattern"],
        expected["rmse"],
        ";".join(
            "/".join(str(cell or "") for cell in step)
            for step in expected["performance"]
        ),
    )
    assert_same_rows([tuple(fields)], [expected_row])


def test_rerun_after_interrupted_write_leaves_one_report_and_document(
    spark, odd_dir, tmp_path, capsys
):
    command = ["run", "full_analysis", "--data", odd_dir, "--base", str(tmp_path)]
    assert cli.main(command) == 0
    (tmp_path / "output/report/_SUCCESS").unlink()
    (tmp_path / "output/report/_temporary/0").mkdir(parents=True)
    assert cli.main(command) == 0

    assert "Total Columns" in capsys.readouterr().out
    [document] = read_stored_documents(tmp_path / "output/result.json")
    assert list(document) == [
        "timestamp",
        "processed_file_type",
        "summary",
        "machine_learning",
        "performance",
    ]
    assert list(document["machine_learning"]) == [
        "linear_regression",
        "kmeans_centers",
        "fpgrowth",
        "isotonic_rmse",
    ]
    assert [
        center["cluster"] for center in document["machine_learning"]["kmeans_centers"]
    ] == [0, 1, 2]
    report_rows = pq.read_table(tmp_path / "output/report").to_pylist()
    assert [row["position"] for row in report_rows] == list(
        range(1, len(report_rows) + 1)
    )
    assert list(dict.fromkeys(row["section"] for row in report_rows)) == [
        "summary",
        "machine_learning",
        "performance",
    ]
    assert {row["report_time"] for row in report_rows} == {document["timestamp"]}


def test_cli_analyzes_user_file_with_custom_column_names(spark, tmp_path):
    lines = [
        "unit.price\tweight `kg`\tname",
        *(f"{n}\t{n}\tsteel bolt {n}" for n in range(1, 6)),
        "n/a\t\t",
    ]
    (tmp_path / "parts.TXT").write_text("\r\n".join(lines))
    column_args = [
        "--measure",
        "unit.price",
        "--feature",
        "weight `kg`",
        "--text",
        "NAME",
        "--measure-label",
        "Price",
    ]
    run_args = ["--clusters", "2", "--time-cores", "1", "2", "4", "8"]

    assert (
        cli.main(
            [
                "analyze",
                f"{tmp_path}/parts.TXT",
                "--base",
                str(tmp_path),
                *column_args,
                *run_args,
            ]
        )
        == 0
    )

    [document] = read_stored_documents(tmp_path / "output/result.json")
    models = document["machine_learning"]
    assert document["processed_file_type"] == "txt"
    assert {entry["metric"]: entry["value"] for entry in document["summary"]} == {
        "Dataset Size (MB)": "0.00",
        "Data Types": "Numeric & Text",
        "Min Price": "1.0",
        "Max Price": "5.0",
        "Total Rows": "6",
        "Total Columns": "5",
    }
    assert models["linear_regression"] == "Coeff: 0.9930 | Intercept: 0.0211"
    assert (models["fpgrowth"], models["isotonic_rmse"]) == (
        "Top Pattern: bolt (Freq: 5)",
        0.0,
    )
    assert len(models["kmeans_centers"]) == 2
    assert [step["cores"] for step in document["performance"]] == [1, 2, 4, 8]
    assert document["performance"][0]["speedup"] == "1.00x"


@pytest.mark.parametrize("multi_line", [True, False])
def test_reports_summary_and_pattern_when_no_rows_are_usable(
    spark, tmp_path, multi_line
):
    (tmp_path / "apps.json").write_text(
        '{"rating": {"stars": 4}, "reviews_count": [1], "developer": 7}\n'
    )

    _, report = data_sets.analyze_data_set(
        spark, f"{tmp_path}/apps.json", multi_line=multi_line, core_counts=[1]
    )

    assert collect_tuples(report.orderBy("position").select("metric", "value"))[1:] == [
        ("Data Types", "Numeric & Text"),
        ("Min Rating", "0.0"),
        ("Max Rating", "5.0"),
        ("Total Rows", "1"),
        ("Total Columns", "5"),
        ("fpgrowth", "Top Pattern: 7 (Freq: 1)"),
    ]


def test_analyzes_exports_as_one_data_set_per_format(spark, data_dir, tmp_path):
    lines = sorted(
        read_table_rows(data_dir, "export_lines"), key=lambda line: line["line_no"]
    )

    def build_expected_row(fmt):
        format_lines = [
            line for line in lines if brute_force.file_type(line["file_name"]) == fmt
        ]
        merged_lines = (
            format_lines
            if fmt == "json"
            else format_lines[:1]
            + [line for line in format_lines if line["line_no"] > 1]
        )
        text = "\n".join(line["raw_line"] or "" for line in merged_lines)
        upload = brute_force.Upload.read(
            {"upload_id": 0, "file_path": f"all.{fmt}", "file_text": text}
        )
        size_mb = (
            sum(len((line["raw_line"] or "").encode()) + 1 for line in format_lines)
            / 1048576
        )
        text_rows = [
            {"developer": row.get("pricing_hint" if fmt == "txt" else "developer")}
            for row in upload.records
        ]
        _, *profile_and_regression, _, rmse = upload.results
        return (
            fmt,
            size_mb,
            *profile_and_regression,
            brute_force.top_pattern(text_rows),
            rmse,
        )

    result_df = data_sets.analyze_files(spark, data_dir, str(tmp_path))

    formats = {brute_force.file_type(line["file_name"]) for line in lines} - {None}
    assert_same_rows(
        collect_tuples(result_df.drop("centers", "performance")),
        map(build_expected_row, formats),
    )
    for row in result_df.collect():
        output_dir = tmp_path / f"output/data_sets/{row.file_type}/output"
        [document] = read_stored_documents(output_dir / "result.json")
        assert re.fullmatch(
            ";".join(rf"{n}/\d+\.\d{{3}}/[\d.]+x/[\d.]+%" for n in (1, 2, 4, 8)),
            row.performance,
        )
        assert [step["cores"] for step in document["performance"]] == [1, 2, 4, 8]
        assert set(pq.read_table(output_dir / "timings")["cores"].to_pylist()) == {
            1,
            2,
            4,
        }
        assert (
            "performance" in pq.read_table(output_dir / "report")["section"].to_pylist()
        )


def test_skips_one_header_per_file_and_keeps_repeated_headers_as_records(
    spark, tmp_path
):
    (tmp_path / "my apps.txt").mkdir()
    (tmp_path / "my apps.txt/a").write_text("")
    (tmp_path / "my apps.txt/b [1]").write_bytes(
        b"\r\nx\ty\r\n1\t2\r\n\t\r\n  \r\nx\ty"
    )
    (tmp_path / "my apps.txt/c").write_text("x\ty\n3\t4\n")

    lines = read_lines(spark, f"{tmp_path}/my apps.txt").filter("is_record").collect()

    assert sorted(row.line for row in lines) == ["\t", "1\t2", "3\t4", "x\ty"]
    assert all(row.header == ["x", "y"] for row in lines)


def test_unsupported_formats_and_missing_columns_fail_before_writing_output(
    spark, odd_dir, tmp_path
):
    (tmp_path / "data.csv").write_text("rating,title\n4,a\n")

    with pytest.raises(UnsupportedFormatError, match=re.escape("data.xlsx")):
        data_sets.analyze_data_set(spark, f"{tmp_path}/data.xlsx", str(tmp_path))
    with pytest.raises(MissingColumnError, match="reviews_count, developer"):
        data_sets.analyze_data_set(spark, f"{tmp_path}/data.csv", str(tmp_path))
    with pytest.raises(MissingColumnError, match="p_weight"):
        analyses.analyze_any_table(
            spark, odd_dir, "part", AnalysisSpec("p_retailprice", "p_weight", "p_name")
        )
    assert cli.main(["analyze", f"{tmp_path}/data.csv", "--base", str(tmp_path)]) == 2
    assert (
        cli.main(
            [
                "analyze",
                f"{tmp_path}/data.csv",
                "--base",
                str(tmp_path),
                "--single-line",
            ]
        )
        == 2
    )
    assert not (tmp_path / "output").exists()


def test_write_failure_raises_storage_error_and_preserves_existing_files(
    spark, odd_dir, tmp_path
):
    (tmp_path / "output/result.json").mkdir(parents=True)
    (tmp_path / "output/result.json/notes.md").write_text("not ours")

    with pytest.raises(StorageError):
        analyses.publish_result_document(spark, odd_dir, str(tmp_path))
    assert (tmp_path / "output/result.json/notes.md").exists()


def test_cli_lists_all_jobs_and_saves_result(spark, odd_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )

    assert (
        cli.main(
            [
                "run",
                "ridge_regression",
                "--data",
                odd_dir,
                "--base",
                str(tmp_path),
                "--save",
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "output/results/ridge_regression").num_rows == 1
