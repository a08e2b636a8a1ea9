"""Tests that approximate results stay within their documented error bounds."""

import bisect
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.operators import sketches
from shelfscope.operators.baskets import to_baskets
from shelfscope.operators.curves import compact_curve
from shelfscope.operators.isotonic import fit_isotonic
from shelfscope.plans import estimates, mining
from tests import brute_force
from tests.brute_force import is_finite, number
from tests.helpers import make_df, read_table_rows


@pytest.fixture
def listings(data_dir):
    return read_table_rows(data_dir, "app_listings")


def test_quantiles_are_within_rank_error_bound(spark, data_dir, listings):
    quantiles = {
        row[:3]: row
        for row in estimates.approx_measure_quantiles(spark, data_dir).collect()
    }

    for category, group_rows in brute_force.group_by(listings, "category").items():
        for measure, lower_bound in (("rating", 0), ("reviews_count", -np.inf)):
            values = sorted(
                value
                for row in group_rows
                if is_finite(value := number(row[measure])) and value > lower_bound
            )
            for percentile in (1, 25, 50, 75, 90, 99) if values else ():
                row = quantiles.pop((category, measure, percentile))
                ranks = range(
                    bisect.bisect_left(values, row.estimate) + 1,
                    bisect.bisect(values, row.estimate) + 1,
                )
                assert row.n == len(values)
                assert (
                    min(abs(rank - row.n * percentile / 100) for rank in ranks)
                    <= 0.001 * row.n + 1
                )
    assert not quantiles


def test_distinct_counts_are_within_five_percent(spark, data_dir, listings):
    groups = {
        (False, category): rows
        for category, rows in brute_force.group_by(listings, "category").items()
    }
    groups |= {(True, None): listings} if listings else {}

    for row in estimates.approx_distinct_profile(spark, data_dir).collect():
        group_rows = groups.pop((row.is_total, row.category))
        assert row.total_rows == len(group_rows)
        assert row.apps == pytest.approx(
            len({listing["app_id"] for listing in group_rows}), rel=0.05, abs=2
        )
        developer_count = len(
            {listing["developer"] for listing in group_rows} - {None, ""}
        )
        assert row.developers == (
            pytest.approx(developer_count, rel=0.05, abs=2) if developer_count else 0
        )
    assert not groups


def test_sketches_of_overlapping_batches_merge_without_double_counting(spark):
    batches = [
        spark.range(start, start + 60_000).withColumn("key", F.lit("a"))
        for start in (0, 40_000)
    ]
    first_df, second_df = (
        sketches.build_distinct_sketches(batch, ["key"], {"ids": F.col("id")})
        for batch in batches
    )

    merged = sketches.estimate_distinct_counts(
        first_df.union(second_df), ["key"], ["ids"]
    ).collect()

    assert [(row.total_rows, row.ids) for row in merged] == [
        (120_000, pytest.approx(100_000, rel=0.03))
    ] * 2


def assert_heavy_hitters(rows, texts, support, error):
    counts = Counter(word for text in texts for word in set(text.split(" ")))
    assert {word for word, freq in counts.items() if freq / len(texts) >= support} <= {
        row.word for row in rows
    }
    for row in rows:
        assert row.baskets == len(texts)
        assert counts[row.word] >= (support - error) * len(texts)
        assert 0 <= row.freq_estimate - counts[row.word] <= error * len(texts)


def test_frequent_words_are_all_reported(spark, data_dir, listings):
    words_by_column = brute_force.group_by(
        estimates.approx_frequent_words(spark, data_dir).collect(), "source_column"
    )

    for column in ("developer", "description"):
        assert_heavy_hitters(
            words_by_column[column],
            [row[column] for row in listings if row[column]],
            0.01,
            0.001,
        )


@pytest.mark.parametrize("rare_words", [8, 15, 60, 400, 1000])
def test_heavy_hitters_stay_within_error_bound_at_high_cardinality(spark, rare_words):
    texts = [
        " ".join(
            [
                *(f"{row}:{index}" for index in range(rare_words)),
                f"a{row % 99}",
                f"b{row % 125}",
            ]
        )
        for row in range(max(2500, 400_000 // rare_words))
    ]

    result_df = sketches.find_heavy_hitters(
        to_baskets(make_df(spark, "text string", zip(texts)).coalesce(2), "text"),
        0.01,
        0.001,
    )

    assert_heavy_hitters(result_df.collect(), texts, 0.01, 0.001)


def test_sampled_itemsets_are_exact_for_small_catalog(spark, data_dir, listings):
    sampled = estimates.sampled_developer_itemsets(spark, data_dir).collect()

    exact = mining.developer_itemsets(spark, data_dir).collect()
    assert {row.itemset: row.support_estimate for row in sampled} == {
        row.itemset: row.support for row in exact
    }
    assert all(
        row.baskets == sum(bool(listing["developer"]) for listing in listings)
        for row in sampled
    )


def test_sampled_support_is_within_error_bound_for_sorted_input(spark):
    text = (
        F.when(F.col("id") < 60_000, "a b")
        .when(F.col("id") < 100_000, "a")
        .otherwise(F.col("id").cast("string"))
    )
    baskets = to_baskets(spark.range(200_000).select(text.alias("text")), "text")

    itemsets = sketches.sampled_itemsets(baskets, min_support=0.1, error=0.02).collect()

    supports = {" ".join(row["items"]): row.support_estimate for row in itemsets}
    assert supports == pytest.approx({"a": 0.5, "b": 0.3, "a b": 0.3}, abs=0.02)
    assert supports["a"] != 0.5
    assert {row.baskets for row in itemsets} == {200_000}


def assert_knots_approximate_exact_fit(knots, xy):
    boundaries, predictions, counts = zip(*sorted(knots))
    exact = brute_force.isotonic(xy)
    fitted = np.array(list(exact.values()))
    assert len(set(boundaries)) == len(boundaries) <= 100
    assert (boundaries[0], boundaries[-1], set(counts)) == (
        min(exact),
        max(exact),
        {len(xy)},
    )
    assert list(predictions) == sorted(predictions)
    assert (
        np.abs(np.interp(list(exact), boundaries, predictions) - fitted).max()
        <= 0.01 * np.ptp(fitted) + 1e-9
    )


def test_compact_isotonic_model_approximates_exact_fit(spark, data_dir, listings):
    knots = estimates.compact_isotonic_model(spark, data_dir).collect()

    assert bool(knots) == bool(listings)
    if knots:
        assert_knots_approximate_exact_fit(knots, brute_force.points(listings))


@pytest.mark.parametrize(
    "shape", [lambda x: x, lambda x: x // 7, lambda x: 1.01**x, lambda x: 0 * x + 0.1]
)
def test_compact_curve_has_at_most_100_knots(spark, shape):
    xy = np.column_stack([np.arange(1000.0), shape(np.arange(1000.0))])

    assert_knots_approximate_exact_fit(
        compact_curve(
            fit_isotonic(make_df(spark, "x double, y double", xy.tolist()), "x", "y")
        ).collect(),
        xy,
    )
