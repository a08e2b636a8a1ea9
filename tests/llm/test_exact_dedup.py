"""Tests for exact deduplication and its extendible hash index."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from shelfscope.llm import jobs, jobs_sql
from shelfscope.llm.exact_dedup import build_index, drop_exact_duplicates, read_index
from shelfscope.llm.hash_directory import split_buckets
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    make_documents,
    generate_text,
)

LONG_TEXT = generate_text(0, 300_000)
WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\t\r\nb",
    "a \x0b\x0cb",
    " a b",
    "a b ",
    "a b\n",
    "a\xa0b",
    "A b",
    "ab",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(WHITESPACE_VARIANTS, start=10),
    *(
        (doc_id, "one hot text" if doc_id % 3 == 0 else generate_text(doc_id % 250, 3))
        for doc_id in range(100, 1000)
    ),
    *[(None, "one hot text"), (102, "one hot text")] * 2,
]


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    ("bucket_bytes", "key_bits"), [(10**8, 63), (6000, 63), (6000, 6), (10**8, 1)]
)
def test_duplicate_groups_match_brute_force_with_bucket_overflow_and_hash_collisions(
    spark, tmp_path, bucket_bytes, key_bits
):
    build_index(
        make_documents(spark, ROWS), f"{tmp_path}/index", bucket_bytes, key_bits
    )

    actual = read_index(spark, f"{tmp_path}/index").drop("text_hash")

    assert Counter(collect_tuples(actual)) == Counter(brute_force_exact_dedup(ROWS))


def test_hot_key_is_spread_across_partitions_to_avoid_skew(spark, tmp_path):
    build_index(make_documents(spark, ROWS), f"{tmp_path}/index", bucket_bytes=6000)

    entries = spark.read.parquet(f"{tmp_path}/index").collect()

    hot_digest = hashlib.sha256(b"one hot text").hexdigest()
    assert (
        len({entry.owner for entry in entries if entry.text_sha256 == hot_digest}) >= 4
    )
    assert max(Counter(entry.owner for entry in entries).values()) < 120


def test_directory_doubling_splits_only_buckets_over_capacity():
    assert split_buckets([1] * 8, capacity=8) == [(0, 0, 8)]
    assert split_buckets([1, 1, 1, 1, 9, 0, 2, 2], capacity=4) == [
        (0, 1, 4),
        (4, 3, 9),
        (5, 3, 0),
        (3, 2, 4),
    ]


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [*EDGE_CASE_ROWS, (20, LONG_TEXT), (21, LONG_TEXT), (22, f"{LONG_TEXT}!")]
    docs = make_documents(spark, rows)

    deduplicated = drop_exact_duplicates(docs)

    assert deduplicated.columns == docs.columns
    duplicates = [
        (2, ""),
        (5, "the same row twice"),
        (None, "one"),
        (None, None),
        (21, LONG_TEXT),
    ]
    assert Counter((row.doc_id, row.text) for row in deduplicated.collect()) == Counter(
        rows
    ) - Counter(duplicates)
    assert drop_exact_duplicates(make_documents(spark, [])).collect() == []


def test_exact_duplicates_match_sql_on_sample_data(spark, sample_dir):
    assert_matches_corpus_sql(
        jobs.exact_duplicates(spark, sample_dir), jobs_sql.EXACT_DUPLICATES, sample_dir
    )
