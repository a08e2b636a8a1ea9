"""Tests for exact medians, scaling metrics and the scalability benchmark."""

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.operators.medians import trimmed_median
from shelfscope.operators.refits import time_refits
from shelfscope.operators.scaling import performance_table
from shelfscope.operators.training import to_training_set
from shelfscope.plans import timings
from tests import brute_force
from tests.helpers import assert_same_rows, make_df, read_table_rows, collect_tuples

RNG = np.random.default_rng(5)
GROUPS = {
    "odd count": RNG.normal(size=301).tolist(),
    "even count": RNG.normal(size=300).tolist(),
    "tight with outliers": [
        *(1 + RNG.random(200) * 1e-9).tolist(),
        -1.7e308,
        1.7e308,
        1e20,
        1e5,
    ],
    "middle in a gap": [*RNG.random(100).tolist(), *(1e9 + RNG.random(100)).tolist()],
    "mostly one value": [0.0] * 150 + RNG.random(100).tolist(),
    "one value": [0.1] * 100,
    "nothing finite": [None, math.nan, math.inf] * 40,
    "small": [1.0, 2.0, 3.0, 10.0, None],
    None: [*RNG.integers(0, 9, 99).astype(float).tolist(), None, -math.inf],
}


def brute_force_trimmed_median(values):
    finite = sorted(filter(brute_force.is_finite, values))
    trimmed = finite[len(finite) // 5 : len(finite) - len(finite) // 5]
    return len(finite), (
        (trimmed[(len(trimmed) - 1) // 2] + trimmed[len(trimmed) // 2]) / 2
        if trimmed
        else None
    )


@pytest.mark.parametrize(
    ("task_rows", "broadcast_bytes"), [(None, None), (10, None), (10, 0)]
)
def test_medians_are_exact_for_groups_of_any_size(
    spark, limits, task_rows, broadcast_bytes
):
    limits(task_rows, broadcast_bytes)
    df = make_df(
        spark,
        "name string, v double",
        [(name, value) for name, values in GROUPS.items() for value in values],
    )

    medians = trimmed_median(df, "v", ["name"])

    expected = [
        (name, *brute_force_trimmed_median(values)) for name, values in GROUPS.items()
    ]
    assert_same_rows(collect_tuples(medians), expected, tolerance=0)


@pytest.mark.parametrize("task_rows", [None, 10])
def test_weighted_median_matches_median_of_repeated_rows(spark, limits, task_rows):
    limits(task_rows)
    values = RNG.normal(size=80)
    weights = RNG.integers(1, 50, 80)
    df = make_df(spark, "v double, w bigint", zip(values.tolist(), weights.tolist()))

    repeated = np.repeat(values, weights)
    assert collect_tuples(trimmed_median(df, "v", weight=F.col("w"))) == [
        (len(repeated), np.median(repeated))
    ]
    assert collect_tuples(trimmed_median(df.filter("v > 99"), "v")) == [(0, None)]


def test_performance_table_reports_median_time_speedup_and_efficiency(spark):
    df = make_df(
        spark,
        "cores int, elapsed_s double",
        [(1, 8.0), (2, 5.0), (2, 5.0), (2, 99.0), (4, 4.0), (8, 0.0)],
    )

    assert sorted(collect_tuples(performance_table(df))) == [
        (1, 1, "8.000", "1.00x", "100.0%"),
        (2, 3, "5.000", "1.60x", "80.0%"),
        (4, 1, "4.000", "2.00x", "50.0%"),
        (8, 1, "0.000", None, None),
    ]


def test_timed_refits_logs_twelve_fits_with_same_coefficients(
    spark, data_dir, tmp_path
):
    fits = timings.timed_refits(spark, data_dir, str(tmp_path)).collect()

    xy = brute_force.points(read_table_rows(data_dir, "app_listings"))
    steps = [
        (1, 1, 1),
        (2, 2, 2),
        (3, 4, 4),
        (4, 8, spark.sparkContext.defaultParallelism),
    ]
    expected_runs = [(*step, repeat) for step in steps for repeat in (1, 2, 3)]
    assert_same_rows(
        [
            (
                fit.step_no,
                fit.allowed_cores,
                fit.cores,
                fit.repeat_no,
                fit.n,
                fit.slope,
                fit.intercept,
            )
            for fit in fits
        ],
        [(*run, len(xy), *brute_force.line(xy)) for run in expected_runs],
    )
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    assert all(
        fit.elapsed_s > 0
        and timedelta(0) < now - fit.finished_at < timedelta(minutes=10)
        for fit in fits
    )
    assert len({fit.timing_id for fit in fits}) == 12
    assert [
        row.samples
        for row in timings.scaling_metrics(spark, f"{tmp_path}/output").collect()
    ] == [3] * 4


def test_refits_use_all_rows_when_input_exceeds_task_row_limit(spark, limits):
    limits(rows=10)
    xy = RNG.normal(size=(400, 2))
    training_set = to_training_set(
        make_df(spark, "x double, y double", xy.tolist()).repartition(20), ["x"], "y"
    )

    fits = time_refits(training_set, core_counts=[1, 2], repeats=1).select(
        "cores", "n", "slope", "intercept"
    )

    assert_same_rows(
        collect_tuples(fits), [(cores, 400, *brute_force.line(xy)) for cores in (1, 2)]
    )
