"""Scoring and compaction for fitted non-decreasing curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.binding import let
from shelfscope.functions.numbers import double_array, finite_or_null
from shelfscope.operators.groups import (
    join_group_values,
    join_group_values_adaptive,
    union_all,
)
from shelfscope.operators.ordered import add_nearest_bounds, slice_in_order
from shelfscope.operators.prepare import quoted_col
from shelfscope.session import max_rows_per_task
from shelfscope.workspace import materialize

_MAX_KNOTS_IN_PLAN = 20_000


def extract_knots(curve: DataFrame) -> DataFrame:
    """Return ``boundary`` and ``prediction`` at the endpoints of each constant run. Scoring needs only these."""
    return curve.filter("is_knot").select("boundary", "prediction")


def predict_curve(
    df: DataFrame, knots: DataFrame, feature_col: str, output_col: str = "prediction"
) -> DataFrame:
    """Add a prediction column, interpolated linearly between knots and constant outside their range.

    The prediction is null if there are no knots or the feature is not finite. A curve with few knots (the usual
    case) is inlined in the query plan to avoid a shuffle. A larger one is sort-merged with the distinct feature values.
    """
    x = finite_or_null(quoted_col(feature_col).cast("double"))
    max_inline_knots = min(_MAX_KNOTS_IN_PLAN, max_rows_per_task(knots.sparkSession))
    collected_knots = (
        knots.select("boundary", "prediction")
        .orderBy("boundary")
        .take(max_inline_knots + 1)
    )
    if not collected_knots:
        return df.withColumn(output_col, F.lit(None).cast("double"))
    if len(collected_knots) <= max_inline_knots:
        boundaries, predictions = zip(*collected_knots)
        return df.withColumn(
            output_col,
            let(
                x, lambda value: _search_and_interpolate(value, boundaries, predictions)
            ),
        )

    keyed_df = df.withColumn("boundary", x)
    points = union_all([keyed_df.select("boundary").dropna(), knots]).groupBy(
        "boundary"
    )
    sliced = slice_in_order(
        materialize(points.agg(F.max("prediction").alias("prediction"))), (), "boundary"
    )
    knot = F.when(F.col("prediction").isNotNull(), F.struct("boundary", "prediction"))
    lower = F.coalesce("below", "above")
    upper = F.coalesce("above", "below")
    interpolated = _interpolate(
        F.col("boundary"),
        lower.boundary,
        lower.prediction,
        upper.boundary,
        upper.prediction,
    )
    lookup_df = add_nearest_bounds(sliced, "boundary", knot).select(
        "boundary", interpolated.alias(output_col)
    )
    return join_group_values_adaptive(keyed_df, lookup_df, ["boundary"]).drop(
        "boundary"
    )


def compact_curve(curve: DataFrame, max_knots: int = 100) -> DataFrame:
    """Approximate the curve with at most ``max_knots`` knots, within ``1 / max_knots`` of its range at every boundary.

    The prediction range is split into equal-width bins, and the predictions in each bin are replaced by the midpoint
    of their minimum and maximum. Returns ``boundary``, ``prediction`` and ``n``, the number of training rows.
    """
    num_bins = max_knots // 2
    points = materialize(curve.select("boundary", "n", "prediction"))
    stats = points.agg(
        F.min("prediction").alias("low"),
        F.max("prediction").alias("high"),
        F.sum("n").alias("n"),
    )
    normalized = F.coalesce(
        F.try_divide(F.col("prediction") - F.col("low"), F.col("high") - F.col("low")),
        F.lit(0.0),
    )
    bins = (
        join_group_values(points.drop("n"), stats)
        .groupBy(
            "n",
            F.least(F.floor(normalized * num_bins), F.lit(num_bins - 1)).alias("band"),
        )
        .agg(
            F.array_distinct(F.array(F.min("boundary"), F.max("boundary"))).alias(
                "ends"
            ),
            (F.min("prediction") / 2 + F.max("prediction") / 2).alias("prediction"),
        )
    )
    return bins.select(F.explode("ends").alias("boundary"), "prediction", "n")


def _interpolate(x: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    # Cap at the next knot's prediction so that rounding error cannot break monotonicity.
    return F.when(
        (x0 < x) & (x < x1), F.least(y1, y0 + (y1 - y0) * ((x - x0) / (x1 - x0)))
    ).otherwise(y0)


def _search_and_interpolate(
    x: Column, boundaries: Sequence[float], predictions: Sequence[float]
) -> Column:
    """Find the last knot at or before ``x`` by binary search, and interpolate towards the next one."""
    xs = double_array(boundaries)
    ys = double_array(predictions)
    strides = F.array(
        *(F.lit(2**power) for power in reversed(range(len(boundaries).bit_length())))
    )
    interpolated = F.aggregate(
        strides,
        F.lit(0),
        lambda idx, stride: F.when(
            F.get(xs, idx + stride) <= x, idx + stride
        ).otherwise(idx),
        lambda idx: _interpolate(
            x, F.get(xs, idx), F.get(ys, idx), F.get(xs, idx + 1), F.get(ys, idx + 1)
        ),
    )
    return F.when(x.isNotNull(), interpolated)
