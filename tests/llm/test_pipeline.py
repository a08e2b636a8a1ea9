"""End-to-end tests for the pipeline from documents to packed sequences."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import make_df
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, make_documents, generate_text

GERMAN_SYLLABLES = ("sch", "ung", "ü", "keit", "ver")


def run_pipeline_stages(spark, data_dir, rows, labels):
    docs_df = make_documents(spark, rows, f"{DOCS_SCHEMA}, lang string")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/base")
    *intermediate_dfs, packed_df = (
        spark.read.parquet(f"{data_dir}/base/output/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in intermediate_dfs)
    assert result_df.dtypes == packed_df.dtypes
    return [stage_df.collect() for stage_df in (*intermediate_dfs, result_df)]


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 80), "en") for doc_id in range(100, 300)
    ]
    clean_rows += [
        (doc_id, generate_text(doc_id, 80, GERMAN_SYLLABLES), "de")
        for doc_id in range(300, 450)
    ]
    duplicates = [
        (500, clean_rows[0][1].replace(" ", "\n"), "en"),
        (501, clean_rows[1][1] + " kalo", None),
    ]
    long_row = (502, generate_text(0, 3000), None)
    edge_cases = [(*row, None) for row in EDGE_CASE_ROWS]

    stage_outputs = run_pipeline_stages(
        spark,
        tmp_path,
        [*clean_rows, clean_rows[2], *duplicates, long_row, *edge_cases],
        [(row[0], 1) for row in clean_rows[::3]],
    )

    identified, exact_deduped, near_deduped, mixed, packed = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert not {1, 2, 3, 2**63 - 1} & set(identified)
    assert {500, 102} <= set(identified - exact_deduped)
    assert exact_deduped - near_deduped == Counter([501])
    assert all(near_deduped[row[0]] == 1 for row in [*clean_rows, long_row])
    assert mixed < near_deduped
    word_counts = Counter()
    for row in stage_outputs[3]:
        word_counts[row.lang] += len(row.text.split())
    assert word_counts["de"] / word_counts.total() == pytest.approx(
        0.17 / 0.67, abs=0.05
    )
    assert set(packed) == set(mixed)


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert run_pipeline_stages(spark, tmp_path, [], []) == [[]] * 5
