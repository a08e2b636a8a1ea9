"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.numbers import clamp, finite_or_null
from shelfscope.operators.groups import (
    join_group_values_adaptive,
    dispatch_by_group_size,
)
from shelfscope.operators.prepare import quoted_col
from shelfscope.workspace import materialize

_HISTOGRAM_CELLS = 16384


def trimmed_median(
    df: DataFrame, value_col: str, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Return the count (``samples``) and ``median`` of each group's finite values, or 0 and null if it has none.

    For an even count, the median is the mean of the two middle values. Symmetric trimming never changes the median,
    so the result holds for any trim fraction. ``weight`` gives the frequency of each row's value.

    Spark's exact percentile holds a group's distinct values in memory, so it is only applied to groups that pass a
    size check. Larger groups are first reduced to the values around their median.
    """
    values = df.select(
        *by,
        finite_or_null(quoted_col(value_col).cast("double")).alias("value"),
        (F.lit(1) if weight is None else weight).cast("bigint").alias("weight"),
    )
    return _weighted_median(values, by)


def _weighted_median(values: DataFrame, by: Sequence[str]) -> DataFrame:
    has_value = F.col("value").isNotNull()
    return dispatch_by_group_size(
        materialize(values),
        by,
        small=lambda df: df.groupBy(*by).agg(
            F.sum(F.when(has_value, F.col("weight")).otherwise(0)).alias("samples"),
            F.percentile("value", 0.5, F.col("weight")).alias("median"),
        ),
        large=lambda df: _weighted_median(
            _clamp_to_median_interval(df.filter(has_value), by), by
        ),
        size=has_value.cast("int"),
    ).fillna({"samples": 0})


def _clamp_to_median_interval(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Reduce each group to far fewer weighted values with the same median.

    A histogram locates an interval containing the median. Clamping all values to it preserves the median and lets
    out-of-range values be aggregated map-side before the shuffle.
    """
    value = F.col("value")
    lower = F.col("least")
    upper = F.col("greatest")
    min_max_aggs = [F.min(value).alias("least"), F.max(value).alias("greatest")]
    # Halve before subtracting to avoid overflow on very large values.
    normalized = F.try_divide(value / 2 - lower / 2, upper / 2 - lower / 2)
    histogram = (
        join_group_values_adaptive(values, values.groupBy(*by).agg(*min_max_aggs), by)
        .groupBy(*by, F.floor(normalized * _HISTOGRAM_CELLS).alias("cell"))
        .agg(F.sum("weight").alias("weight"), *min_max_aggs)
    )

    window = Window.partitionBy(*by)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("weight").over(window.orderBy("cell")),
            "total": F.sum("weight").over(window),
        }
    )
    ends_at_or_after_median = F.col("up_to") * 2 >= F.col("total")
    starts_at_or_before_median = (F.col("up_to") - F.col("weight")) * 2 <= F.col(
        "total"
    )
    # The median is either inside one bin or between two, in which case only their inner bounds matter.
    bounds = [F.max(lower), F.min(upper)]
    interval = (
        cumulative.filter(ends_at_or_after_median & starts_at_or_before_median)
        .groupBy(*by)
        .agg(F.least(*bounds).alias("least"), F.greatest(*bounds).alias("greatest"))
    )
    return (
        join_group_values_adaptive(values, interval, by)
        .groupBy(*by, clamp(value, lower, upper).alias("value"))
        .agg(F.sum("weight").alias("weight"))
    )
