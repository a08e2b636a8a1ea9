"""Tests comparing ridge and isotonic regression with brute-force references and MLlib."""

import math

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F

from shelfscope.operators.curves import extract_knots, predict_curve
from shelfscope.operators.isotonic import fit_isotonic, training_rmse
from shelfscope.operators.ridge import cross_validate, fit_line
from shelfscope.operators.training import fit_linear_model, to_training_set
from shelfscope.plans import regression
from tests import brute_force, odd_tables
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_table_rows,
    collect_tuples,
    write_table,
)

XY_SCHEMA = "x double, y double"
RNG = np.random.default_rng(3)


def expected_terms(listings):
    rows = brute_force.filter_usable(listings)
    if not rows:
        return []
    xy = brute_force.points(rows)
    tokenized_hints = [
        row["pricing_hint"].split(" ")
        for row in rows
        if row.get("pricing_hint") is not None
    ]
    vocabulary = {word for hint in tokenized_hints for word in hint}
    features = {"reviews": xy[:, 0]}
    for category in {row.get("category") for row in rows} - {None}:
        features[f"category:{category}"] = [
            row.get("category") == category for row in rows
        ]
    for word in (
        word
        for word in vocabulary
        if 5 * sum(word in hint for hint in tokenized_hints) >= len(tokenized_hints)
    ):
        features[f"word:{word}"] = [
            row.get("pricing_hint") is not None
            and word in row["pricing_hint"].split(" ")
            for row in rows
        ]
    coefficients, intercept = brute_force.fit_ridge(
        np.array(list(features.values()), float).T, xy[:, 1]
    )
    return [*zip(features, coefficients), ("intercept", intercept)]


def test_multi_feature_ridge_matches_dense_solution(spark, data_dir):
    expected = expected_terms(read_table_rows(data_dir, "app_listings"))
    assert_same_rows(
        collect_tuples(regression.ridge_multi_feature(spark, data_dir)),
        expected,
        tolerance=1e-10,
    )


@pytest.mark.parametrize(
    "constant",
    [
        {"rating": "0.1"},
        {"reviews_count": "0.1"},
        {"category": "Tax", "pricing_hint": "Free"},
        {"pricing_hint": None},
    ],
    ids=lambda constant: "+".join(constant),
)
def test_constant_columns_yield_zero_coefficients(spark, tmp_path, constant):
    listings = [row | constant for row in odd_tables.TABLES["app_listings"]]
    write_table(tmp_path, "app_listings", listings, files=2)

    assert_same_rows(
        collect_tuples(regression.ridge_multi_feature(spark, str(tmp_path))),
        expected_terms(listings),
        1e-10,
    )


def test_closed_form_ridge_matches_mllib(spark):
    df = make_df(
        spark,
        XY_SCHEMA,
        [(x, 2 * x + noise) for x, noise in RNG.normal(size=(200, 2)).tolist()],
    )

    closed_form_model = fit_line(df, "x", "y", penalty=0.5).first()

    mllib_model = fit_linear_model(to_training_set(df, ["x"], "y"), penalty=0.5).first()
    assert [closed_form_model.slope] == pytest.approx(mllib_model.coefficients)
    assert (closed_form_model.intercept, closed_form_model.rmse) == pytest.approx(
        (mllib_model.intercept, mllib_model.rmse)
    )


def test_training_set_preserves_feature_order(spark):
    values = RNG.normal(size=(100, 3))
    df = make_df(
        spark,
        "a double, b double, y double",
        [*values.tolist(), (math.inf, 1.0, 1.0), (1.0, None, 1.0)],
    )

    model = fit_linear_model(to_training_set(df, ["b", "a"], "y")).first()

    coefficients, intercept = brute_force.fit_ridge(values[:, [1, 0]], values[:, 2])
    assert (model.n, *model.coefficients, model.intercept) == pytest.approx(
        (100, *coefficients, intercept)
    )


def test_fit_line_is_exact_for_constants_and_stable_for_large_offsets(spark):
    rows = [("flat x", 0.1, float(y)) for y in (1, 2, 6)] * 7 + [
        ("flat y", float(x), 0.1) for x in range(21)
    ]
    rows += [("far", 1e9 + x, float(x)) for x in range(1, 6)]
    df = make_df(spark, f"name string, {XY_SCHEMA}", rows).repartition(5)

    models = {row.name: row for row in fit_line(df, "x", "y", ["name"]).collect()}

    assert (models["flat x"].slope, models["flat y"].slope) == (0.0, 0.0)
    assert models["flat x"].intercept == pytest.approx(3)
    assert models["far"].slope == pytest.approx(0.992979, abs=1e-6)


def test_cross_validation_requires_two_folds_and_breaks_ties_by_smallest_penalty(spark):
    df = make_df(
        spark,
        f"unit bigint, {XY_SCHEMA}",
        [(unit, 0.1, unit / 3) for unit in range(-6, 7)],
    )

    scores = cross_validate(df, "x", "y", "unit", [1.0, 0.0, 0.1]).collect()

    assert {row.penalty: row.is_best for row in scores} == {
        0.0: True,
        0.1: False,
        1.0: False,
    }
    assert {row.folds for row in scores} == {5}
    assert cross_validate(df.filter("unit % 5 = 0"), "x", "y", "unit", [0.0]).isEmpty()


def test_isotonic_fit_rmse_and_predictions_match_known_values(spark):
    curve = fit_isotonic(
        make_df(
            spark, XY_SCHEMA, [(1, 1), (2, 3), (2, 5), (3, 1), (5, 5), (math.nan, 9)]
        ),
        "x",
        "y",
    )
    test_df = make_df(spark, "x double", zip([0, 1.5, 4, 9, None, math.inf]))

    assert sorted(collect_tuples(curve.select("boundary", "n", "prediction"))) == [
        (1, 1, 1),
        (2, 2, 3),
        (3, 1, 3),
        (5, 1, 5),
    ]
    assert training_rmse(curve).first().rmse == pytest.approx(1.264911)
    assert [
        row.prediction
        for row in predict_curve(test_df, extract_knots(curve), "x").collect()
    ] == [1, 2, 4, 5, None, None]


def test_isotonic_fit_retains_rows_when_label_sum_overflows(spark):
    curve = fit_isotonic(
        make_df(spark, XY_SCHEMA, [(1, 1.0), (2, 1e308), (2, 1.5e308), (3, None)]),
        "x",
        "y",
    )

    assert sorted(collect_tuples(curve.select("boundary", "n"))) == [(1, 1), (2, 2)]


def test_isotonic_predictions_match_mllib(spark):
    df = make_df(
        spark,
        XY_SCHEMA,
        [(round(x, 1), x + noise) for x, noise in RNG.normal(size=(400, 2)).tolist()],
    )
    test_df = make_df(spark, "x double", zip(np.linspace(-5, 5, 301).tolist()))

    mllib_predictions = (
        IsotonicRegression(featuresCol="x", labelCol="y", predictionCol="theirs")
        .fit(df)
        .transform(test_df)
    )
    comparison_df = predict_curve(
        mllib_predictions, extract_knots(fit_isotonic(df, "x", "y")), "x"
    )

    assert (
        comparison_df.agg(F.max(F.abs(F.col("prediction") - F.col("theirs")))).first()[
            0
        ]
        < 1e-12
    )


def test_perfect_fit_has_no_outliers(spark, tmp_path):
    listing = odd_tables.TABLES["app_listings"][0]
    ratings = {"1": "0.1", "2": "0.1", "3": "0.7"}
    rows = [
        listing | {"reviews_count": count, "rating": ratings[count]}
        for count in "1" * 3 + "2" * 7 + "3" * 300
    ]
    write_table(tmp_path, "app_listings", rows, files=3)

    assert regression.isotonic_rmse(spark, str(tmp_path)).first().rmse == 0.0
    assert regression.rating_outliers(spark, str(tmp_path)).isEmpty()


X_VALUES = np.arange(240.0)
SHAPES = {
    "noisy": X_VALUES / 50 + RNG.normal(size=240),
    "rising": X_VALUES**1.5 / 7,
    "falling": -X_VALUES,
    "constant": np.full(240, 0.1),
    "rising, then one crash": np.append(X_VALUES[:-1], -1e5),
    "rising, then a partial crash": np.append(X_VALUES[:-1], -3e3),
    "two rising runs": X_VALUES % 120,
    None: X_VALUES[:7],
}


@pytest.mark.parametrize("broadcast_bytes", [None, 0])
def test_isotonic_fit_is_exact_for_groups_above_task_row_limit(
    spark, limits, broadcast_bytes
):
    limits(rows=60, broadcast_bytes=broadcast_bytes)
    rows = [
        (name, x, y)
        for name, labels in SHAPES.items()
        for x, y in zip(X_VALUES.tolist(), labels.tolist())
    ]

    curves = fit_isotonic(
        make_df(spark, f"shape string, {XY_SCHEMA}", rows), "x", "y", ["shape"]
    ).collect()

    assert len(curves) == len(rows)
    for name, curve in brute_force.group_by(
        sorted(curves, key=lambda row: row.boundary), "shape"
    ).items():
        xs = X_VALUES[: len(SHAPES[name])]
        fitted = [row.prediction for row in curve]
        knots = [(row.boundary, row.prediction) for row in curve if row.is_knot]
        assert fitted == sorted(fitted)
        assert fitted == pytest.approx(
            list(brute_force.isotonic(np.column_stack([xs, SHAPES[name]])).values())
        )
        assert np.interp(xs, *zip(*knots)).tolist() == fitted


def test_predict_curve_matches_numpy_when_knots_exceed_task_row_limit(spark, limits):
    limits(rows=25)
    knots = make_df(
        spark,
        "boundary double, prediction double",
        zip(X_VALUES[::3].tolist(), SHAPES["rising"][::3].tolist()),
    )
    xs = [
        *RNG.uniform(-90, 330, 300).tolist(),
        *RNG.uniform(30, 33, 90).tolist(),
        0.0,
        -0.0,
        3.0,
        3.0,
    ]

    predictions = predict_curve(
        make_df(spark, "x double", zip([*xs, None])), knots, "x"
    )

    expected = zip(xs, np.interp(xs, X_VALUES[::3], SHAPES["rising"][::3]).tolist())
    assert_same_rows(collect_tuples(predictions), [*expected, (None, None)])
