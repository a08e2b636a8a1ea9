"""Isotonic regression: the least-squares fit that is non-decreasing in the feature.

Rows are first aggregated to one weighted *level* per distinct feature value, which does not change the fit. A group
with few levels is then fitted in one task with the pool adjacent violators algorithm (PAVA). A group with many
levels uses an exact distributed algorithm based on two properties:

* Adjacent levels that are pooled within a run of consecutive levels are also pooled in the global fit.
* The fit exceeds a threshold precisely after the point where the running sum of ``label - threshold`` reaches
  its minimum. The two sides of that point can be fitted independently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import clamp, finite_or_null
from shelfscope.operators.groups import (
    join_group_values_adaptive,
    dispatch_by_group_size,
)
from shelfscope.operators.in_task import (
    Group,
    apply_per_group,
    apply_per_partition_group,
)
from shelfscope.operators.ordered import (
    partition_in_order,
    add_running_sums,
    slice_in_order,
)
from shelfscope.operators.prepare import quoted_col, filter_usable_rows
from shelfscope.workspace import materialize

# A block is a level or a pooled run of levels: its feature range, row count, mean label and sum of squared deviations.
_BLOCK_COLUMNS = ("lo", "hi", "n", "mean", "scatter")
_POOL_COLUMNS = ("pool_lo", "pool_hi", "prediction")
_POOLED_SCHEMA = "lo double, hi double, n bigint, mean double, scatter double, pool_lo double, pool_hi double, prediction double"


def fit_isotonic(
    df: DataFrame, feature_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit an isotonic curve per group, using the rows where both the feature and the label are finite.

    Returns one row per distinct feature value: ``boundary`` (the value), ``n`` (its row count), ``prediction``,
    ``squared_error`` (summed over its rows) and ``is_knot`` (whether it starts or ends a constant run).
    """
    y = F.col("y")
    # Use the exact label when all labels are equal, so that a perfect fit has an error of exactly zero.
    is_constant = F.min(y) == F.max(y)
    levels = materialize(
        df.select(
            *by,
            quoted_col(feature_col).cast("double").alias("lo"),
            finite_or_null(quoted_col(label_col).cast("double")).alias("y"),
        )
        .groupBy(*by, "lo")
        .agg(
            F.count(y).alias("n"),
            F.when(is_constant, F.min(y)).otherwise(F.avg(y)).alias("mean"),
            F.when(is_constant, 0.0)
            .otherwise(F.var_pop(y) * F.count(y))
            .alias("scatter"),
        )
    )
    fitted = dispatch_by_group_size(
        filter_usable_rows(levels, ["lo"])
        .filter(F.col("n") > 0)
        .withColumn("hi", F.col("lo")),
        by,
        small=lambda blocks: _pool_in_tasks(blocks, by),
        large=lambda blocks: _fit_many_levels(blocks, by),
    )
    residual = F.col("mean") - F.col("prediction")
    return fitted.select(
        *by,
        F.col("lo").alias("boundary"),
        "n",
        "prediction",
        (F.col("scatter") + F.col("n") * residual * residual).alias("squared_error"),
        ((F.col("lo") == F.col("pool_lo")) | (F.col("lo") == F.col("pool_hi"))).alias(
            "is_knot"
        ),
    )


def training_rmse(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each curve's training row count ``n`` and ``rmse`` without rescanning the training data."""
    rmse = F.sqrt(F.sum("squared_error") / F.sum("n"))
    return (
        curve.groupBy(*by)
        .agg(F.sum("n").alias("n"), rmse.alias("rmse"))
        .filter(F.col("n") > 0)
    )


def _pool_adjacent_violators(blocks: Group) -> dict[str, Sequence]:
    """Run PAVA and return ``blocks`` sorted by feature, each with its pool's feature range and mean."""
    sort_indices = blocks["lo"].argsort()
    columns = {name: blocks[name][sort_indices].tolist() for name in _BLOCK_COLUMNS}
    pools: list[tuple[int, int, int, float]] = []
    for last, (weight, mean) in enumerate(zip(columns["n"], columns["mean"])):
        first = last
        while pools and pools[-1][-1] >= mean:
            first, _, left_weight, left_mean = pools.pop()
            weight += left_weight
            mean += (left_mean - mean) * (left_weight / weight)
        pools.append((first, last, weight, mean))

    pool_assignments = []
    for first, last, _, mean in pools:
        pool_assignments += [(columns["lo"][first], columns["hi"][last], mean)] * (
            last - first + 1
        )
    return columns | dict(zip(_POOL_COLUMNS, zip(*pool_assignments)))


def _pool_in_tasks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    return apply_per_group(
        blocks, keys, _BLOCK_COLUMNS, _pool_adjacent_violators, _POOLED_SCHEMA
    )


def _fit_many_levels(levels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pool consecutive levels within each partition, then fit the resulting blocks. Noisy data yields few blocks."""
    partitioned = partition_in_order(levels, by, "lo")
    local_fit = materialize(
        apply_per_partition_group(
            partitioned, by, _BLOCK_COLUMNS, _pool_adjacent_violators, _POOLED_SCHEMA
        )
    )
    blocks = local_fit.groupBy(*by, *_POOL_COLUMNS).agg(F.sum("n").alias("n"))
    initial_segments = blocks.withColumnsRenamed(
        {"pool_lo": "lo", "pool_hi": "hi", "prediction": "mean"}
    ).withColumns(
        {
            "scatter": F.lit(0.0),
            "after": F.lit(-math.inf),
            "floor": F.lit(-math.inf),
            "ceiling": F.lit(math.inf),
        }
    )
    fitted_blocks = _fit_segments(initial_segments, by).select(
        *by, F.col("lo").alias("block"), *_POOL_COLUMNS
    )
    keyed_levels = local_fit.select(
        *by, *_BLOCK_COLUMNS, F.col("pool_lo").alias("block")
    )
    return join_group_values_adaptive(keyed_levels, fitted_blocks, [*by, "block"]).drop(
        "block"
    )


def _fit_segments(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit each segment independently.

    A segment holds the blocks that follow the split point ``after``. Its fit lies between ``floor`` and ``ceiling``.
    """
    keys = [*by, "after", "floor", "ceiling"]
    fitted = dispatch_by_group_size(
        materialize(blocks.select(*keys, *_BLOCK_COLUMNS)),
        keys,
        small=lambda segments: _pool_in_tasks(segments, keys),
        large=lambda segments: _split_and_fit(segments, by, keys),
    )
    # Clamping only guards against rounding error, which could break monotonicity at a split point.
    return fitted.withColumn(
        "prediction", clamp(F.col("prediction"), F.col("floor"), F.col("ceiling"))
    )


def _split_and_fit(
    segments: DataFrame, by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Split each segment where its fit crosses its mean label and recurse. With no crossing, the fit is constant."""
    n, mean, hi, threshold, split_point = map(
        F.col, ("n", "mean", "hi", "prediction", "cut")
    )
    constant_fit = segments.groupBy(*keys).agg(
        F.min("lo").alias("pool_lo"),
        F.max(hi).alias("pool_hi"),
        clamp(F.sum(n * mean) / F.sum(n), F.col("floor"), F.col("ceiling")).alias(
            "prediction"
        ),
    )
    sliced = slice_in_order(
        join_group_values_adaptive(segments, constant_fit, keys), keys, "lo"
    )
    split_points = (
        add_running_sums(sliced, keys, "lo", {"excess": n * (mean - threshold)})
        .filter((F.col("excess") < 0) & (hi < F.col("pool_hi")))
        .groupBy(*keys)
        .agg(F.min_by(hi, "excess").alias("cut"))
    )
    with_splits = join_group_values_adaptive(sliced, split_points, keys)
    subsegments = with_splits.filter(split_point.isNotNull()).withColumns(
        {
            "after": F.when(hi > split_point, split_point).otherwise(F.col("after")),
            "floor": F.when(hi > split_point, threshold).otherwise(F.col("floor")),
            "ceiling": F.when(hi > split_point, F.col("ceiling")).otherwise(threshold),
        }
    )
    return (
        with_splits.filter(split_point.isNull())
        .select(*keys, *_BLOCK_COLUMNS, *_POOL_COLUMNS)
        .unionByName(_fit_segments(subsegments, by))
    )
