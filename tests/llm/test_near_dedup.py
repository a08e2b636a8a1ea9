"""Tests for near-deduplication against an all-pairs reference, set sketches and connected components."""

import itertools
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from shelfscope.llm import jobs, jobs_sql
from shelfscope.llm.arrays import lengths_to_offsets, mix64
from shelfscope.llm.components import connected_components
from shelfscope.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from shelfscope.llm.set_sketch import JointLikelihood, merge_sketches, sketch_sets
from shelfscope.llm.shingles import Similarity
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    make_documents,
    generate_text,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sketch_ranges(*ranges):
    elements = mix64(np.concatenate([np.array(values, np.uint64) for values in ranges]))
    return sketch_sets(elements, lengths_to_offsets(list(map(len, ranges))), 240)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(rows, shingle_size):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    word_lists = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
        for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    group_ids = [
        rows[root][0]
        for root in find_connected_components(range(len(rows)), edges).values()
    ]
    return [
        (row[0], len(shingles), group_id, row[0] == group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
    ]


def make_edge_case_texts():
    """Build near-threshold variants, a long similarity chain, texts sharing only a passage, and exact duplicates."""
    rng = random.Random(0)
    words = [f"w{number}" for number in range(400)]
    variants = [
        [f"x{rng.randrange(9)}" if rng.random() < 0.04 else word for word in words[:90]]
        for _ in range(150)
    ]
    chain = [words[start : start + 60] for start in range(100, 300, 5)]
    partial_overlaps = [
        [*words[330:], *generate_text(number, 4 + number % 12).split()]
        for number in range(100)
    ]
    threshold_cases = [
        list("abcdefghijk"),
        list("ABCDEFGHI"),
        list("mnopqrstuvw"),
        list("mnopqrst"),
    ]
    return [
        *map(" ".join, variants + chain + partial_overlaps + threshold_cases),
        *["É a", "é A", "é\ta"] * 30,
    ]


def test_merged_sketch_equals_sketch_of_union():
    small, large, union, empty = sketch_ranges(
        range(3), range(2, 5000), range(5000), range(0)
    )

    assert np.array_equal(merge_sketches(small, large), union)
    assert np.array_equal(merge_sketches(small, empty), small)


@pytest.mark.parametrize(
    ("left_only", "common", "right_only"),
    [(100, 800, 100), (0, 8, 2), (30, 30, 40), (50, 0, 50)],
)
def test_jaccard_estimate_is_unbiased_with_no_false_negatives(
    left_only, common, right_only
):
    starts = range(0, 300_000, 1000)
    union_size = left_only + common + right_only
    left = sketch_ranges(
        *(range(start, start + left_only + common) for start in starts)
    )
    right = sketch_ranges(
        *(range(start + left_only, start + union_size) for start in starts)
    )

    likelihood = JointLikelihood(
        left, right, np.full(300, left_only + common), np.full(300, common + right_only)
    )

    assert likelihood.estimate().mean() == pytest.approx(common / union_size, abs=0.01)
    assert likelihood.estimate().std() < 0.035
    assert set(likelihood.may_reach(0.8, deviations=5).tolist()) == {
        common / union_size >= 0.8
    }


@pytest.mark.parametrize("task_rows", [None, 300])
def test_components_of_paths_stars_and_random_graphs(spark, limits, task_rows):
    limits(rows=task_rows)
    rng = random.Random(1)
    edges = list(itertools.pairwise(rng.sample(range(500), 500)))
    edges += [(999, leaf) for leaf in range(500, 800)]
    edges += [tuple(rng.sample(range(1000, 1600), 2)) for _ in range(300)]

    components_df = connected_components(
        make_df(spark, "left long, right long", edges + edges[::7])
    )

    assert sorted(collect_tuples(components_df)) == sorted(
        find_connected_components(set(itertools.chain(*edges)), edges).items()
    )


@pytest.mark.parametrize(("shingle_words", "block_shingles"), [(2, 3000), (5, 100_000)])
def test_groups_match_brute_force(spark, shingle_words, block_shingles):
    texts = make_edge_case_texts()
    rows = [
        *EDGE_CASE_ROWS,
        *zip(random.Random(2).sample(range(10, 10_000), len(texts)), texts),
    ]

    groups_df = find_near_duplicates(
        make_documents(spark, rows), Similarity(shingle_words), block_shingles
    )

    assert Counter(collect_tuples(groups_df.drop("text_hash"))) == Counter(
        brute_force_near_dedup(rows, shingle_words)
    )


def test_keeps_one_row_per_group_and_compares_long_texts_in_full(spark):
    prefix = generate_text(1, 60_000)
    suffix = generate_text(2, 60_000)
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{prefix} {suffix}"),
        (21, f"{prefix} and {suffix}"),
        (22, f"{prefix} {generate_text(3, 60_000)}"),
    ]
    docs_df = make_documents(spark, rows)

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    dropped = [(5, "the same row twice"), (None, "one"), rows[-2]]
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(rows) - Counter(dropped)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        jobs.near_duplicates(spark, sample_dir), jobs_sql.NEAR_DUPLICATES, sample_dir
    )
