"""Tests for exact top-k search against a brute-force reference."""

import math
import operator

import numpy as np
import pytest

from shelfscope.llm import jobs, jobs_sql
from shelfscope.llm.top_k import quantize, top_inner_products
from tests.helpers import collect_tuples
from tests.llm.corpus import assert_matches_corpus_sql, make_documents

RNG = np.random.default_rng(0)
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"

CASES = {
    "even": RNG.normal(size=(1500, 40)) / 8,
    "decaying": RNG.normal(size=(1500, 70)) * RNG.permutation(0.8 ** np.arange(70)),
    "tied": RNG.integers(-1, 2, size=(900, 3))
    * (np.arange(900) % 3 > 0)[:, None]
    * 1.0,
    "all_negative": np.abs(RNG.normal(size=(49, 20)))
    * np.where(np.arange(49), 1, -1)[:, None],
    "beyond_doubles": RNG.normal(size=(150, 4)) * 1e6,
    "beyond_longs": RNG.normal(size=(150, 4))
    * np.where(np.arange(150) == 7, 1e13, 1)[:, None],
}


def brute_force_top_k(vectors, query_ids, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    for query_id in query_ids:
        scores = [
            (-sum(map(operator.mul, quantized[query_id], candidate)), vec_id)
            for vec_id, candidate in quantized.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        )


@pytest.mark.parametrize(
    ("case", "values_per_task"), [*((case, 10**6) for case in CASES), ("tied", 100)]
)
def test_results_match_brute_force(spark, case, values_per_task):
    vectors = dict(enumerate(CASES[case].tolist()))
    quantized_df = quantize(make_documents(spark, vectors.items(), EMBEDDINGS_SCHEMA))

    top_k_df = top_inner_products(
        quantized_df.filter("vec_id % 50 = 0"), quantized_df, 5, values_per_task
    )

    assert sorted(collect_tuples(top_k_df)) == list(
        brute_force_top_k(vectors, range(0, len(vectors), 50), 5)
    )


def test_excludes_invalid_vectors_and_pads_short_vectors(spark):
    valid_vectors = {1: [1.0, 2.0], 2: [-0.001], 3: [], 2**62 + 1: [0.5, 0.5, 9.0]}
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    quantized_df = quantize(
        make_documents(
            spark,
            [*valid_vectors.items(), *valid_vectors.items(), (1, [3.0]), *invalid_rows],
            EMBEDDINGS_SCHEMA,
        )
    )

    assert sorted(
        collect_tuples(top_inner_products(quantized_df, quantized_df))
    ) == list(brute_force_top_k(valid_vectors, valid_vectors, 5))


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_df, empty_df = (
        quantize(make_documents(spark, rows, EMBEDDINGS_SCHEMA))
        for rows in ([(1, [1.0])], [])
    )

    assert [
        top_inner_products(*inputs).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        jobs.nearest_vectors(spark, sample_dir), jobs_sql.NEAREST_VECTORS, sample_dir
    )
