"""Tests for number parsing and formatting, using Python as the reference."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.formatting import (
    format_fixed,
    format_line_summary,
    stabilize_rounding,
)
from shelfscope.functions.numbers import free_text_to_number, to_integer, to_number
from shelfscope.operators.prepare import (
    coerce_numeric,
    drop_incomplete_rows,
    has_basket,
    filter_positive_rows,
    filter_usable_rows,
)
from shelfscope.operators.profile import profile_columns
from tests import brute_force, odd_tables
from tests.helpers import assert_same_rows, make_df, collect_tuples


def test_number_parsing_accepts_exactly_the_documented_formats(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("1.+-efd ,", repeat=length)
    ]
    texts += [
        *odd_tables.RATINGS,
        *odd_tables.BAD_NUMBERS,
        "INFINITY",
        "+Inf",
        " nAn\x01",
        "1e999",
        "1\n",
        str(2**63),
    ]
    df = make_df(spark, "text string", zip(texts))

    parsed_df = df.select(
        df.text, to_number(df.text), free_text_to_number(df.text), to_integer(df.text)
    )

    expected = [
        (
            text,
            brute_force.number(text),
            brute_force.number(text),
            brute_force.parse_integer(text),
        )
        for text in texts
    ]
    assert_same_rows(collect_tuples(parsed_df), expected, tolerance=0)


@pytest.mark.parametrize("decimals", [1, 2, 3, 4])
def test_format_fixed_rounds_exact_binary_value(spark, decimals):
    rng = random.Random(decimals)
    values = [
        4.25,
        4.35,
        0.0625,
        -1e-9,
        1234567.5,
        *(sign * 5 / 10**power for power in range(7) for sign in (1, -1)),
    ]
    values += [
        rng.randrange(-99999, 99999) / 10 ** rng.randrange(7) for _ in range(5000)
    ]
    values += [
        1e23,
        -0.0,
        1.99999,
        2.0**62,
        2.0**62 - 512,
        -(2.0**63),
        1.7976931348623157e308,
    ]
    values += [
        rng.uniform(-10, 10) * 10.0**power
        for power in [*range(25)] * 20 + [*range(25, 308, 5)]
    ]

    formatted_df = make_df(spark, "v double", zip(values)).select(
        format_fixed(F.col("v"), decimals)
    )

    assert [text for (text,) in formatted_df.collect()] == [
        f"{value:.{decimals}f}" for value in values
    ]


def test_floating_point_error_does_not_affect_rounding_ties_or_sign_of_zero(spark):
    values = [
        0.00005 + 1e-12,
        0.00015 - 1e-12,
        -2.03125 - 1e-13,
        0.00005 + 1e-9,
        -1e-12,
        -1e-9,
        1e300,
        None,
    ]

    formatted_df = make_df(spark, "v double", zip(values)).select(
        format_fixed(stabilize_rounding(F.col("v"), 4), 4)
    )

    expected = [
        "0.0000",
        "0.0002",
        "-2.0312",
        "0.0001",
        "0.0000",
        "-0.0000",
        f"{1e300:.4f}",
        None,
    ]
    assert [text for (text,) in formatted_df.collect()] == expected


def test_line_summary_is_null_for_unfitted_model(spark):
    models_df = make_df(
        spark, "slope double, intercept double", [(-1e-7, 1500.0), (None, None)]
    )

    summaries = collect_tuples(
        models_df.select(format_line_summary(F.col("slope"), F.col("intercept")))
    )

    assert summaries == [("Coeff: -0.0000 | Intercept: 1500.0000",), (None,)]


def test_filters_keep_expected_rows(spark):
    rows = [
        (1, "4.5", "10", "Acme"),
        (2, "0", "0", ""),
        (3, "unrated", "7", None),
        (4, " 4.25 ", "1,234", " "),
        (5, "inf", "1", "Acme"),
        (6, "NaN", "1", "Acme"),
    ]
    df = coerce_numeric(
        make_df(spark, "id int, a string, b string, text string", rows),
        {"a": "y", "b": "x"},
    )

    def collect_ids(filtered_df):
        return [row.id for row in filtered_df.collect()]

    assert collect_ids(drop_incomplete_rows(df, ["x", "y"])) == [1, 2, 5]
    assert collect_ids(filter_usable_rows(df, ["x", "y"])) == [1, 2]
    assert collect_ids(filter_positive_rows(df, "y")) == [1, 4, 5, 6]
    assert collect_ids(df.filter(has_basket("text"))) == [1, 4, 5, 6]
    assert collect_ids(df.filter(has_basket("text", keep_empty=True))) == [
        1,
        2,
        4,
        5,
        6,
    ]


def test_columns_of_any_type_are_profiled(spark):
    rows = [
        (0.0, ["a, b"], "\U0001f680"),
        (-0.0, ["a", "b"], " 1e3"),
        (math.nan, None, ""),
        (None, None, "inf"),
    ]

    profile_df = profile_columns(
        make_df(spark, "`a.b` double, tags array<string>, text string", rows)
    )

    assert sorted(collect_tuples(profile_df)) == [
        ("a.b", "Numeric", 1, 2, None, None, None),
        ("tags", "Text", 2, 2, None, None, None),
        ("text", "Text", 0, 4, 1, 1, 4),
    ]
