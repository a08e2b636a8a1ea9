"""Ordered per-group operations that, unlike a plain window, do not move a whole group into one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.groups import join_group_values_adaptive
from shelfscope.session import max_rows_per_task
from shelfscope.workspace import materialize

SLICE_COLUMN = "slice_no"


def partition_in_order(df: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """Range-partition ``df`` on ``by`` and ``order_col`` into partitions sized for a single task.

    ``df`` is scanned more than once. ``order_col`` should be unique, or nearly unique, within each group.
    """
    spark = df.sparkSession
    num_partitions = max(
        math.ceil(df.count() / max_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartitionByRange(num_partitions, *by, order_col)


def slice_in_order(df: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """Apply :func:`partition_in_order` and add the ascending partition ID as ``slice_no``.

    The result is materialized to fix the range boundaries, so all readers see the same slices after executor loss.
    """
    return materialize(
        partition_in_order(df, by, order_col).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def add_running_sums(
    sliced: DataFrame, by: Sequence[str], order_col: str, exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each of ``exprs``."""
    return _add_running_aggregates(
        sliced,
        by,
        order_col,
        exprs,
        F.asc,
        F.sum,
        lambda local, offset: local + F.coalesce(offset, F.lit(0)),
    )


def add_nearest_bounds(sliced: DataFrame, order_col: str, value: Column) -> DataFrame:
    """Forward-fill the nearest non-null ``value`` into ``below`` and backward-fill it into ``above``.

    Both include the current row. ``value`` must increase monotonically with ``order_col``.
    """
    forward_filled = _add_running_aggregates(
        sliced, (), order_col, {"below": value}, F.asc, F.max, F.coalesce
    )
    return _add_running_aggregates(
        forward_filled, (), order_col, {"above": value}, F.desc, F.min, F.coalesce
    )


def _add_running_aggregates(
    sliced: DataFrame,
    by: Sequence[str],
    order_col: str,
    exprs: Mapping[str, Column],
    direction: Callable[[str], Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute running aggregates within each slice and combine them with the totals of all preceding slices."""
    keys = [*by, SLICE_COLUMN]
    totals = sliced.groupBy(*keys).agg(
        *(aggregate(expr).alias(name) for name, expr in exprs.items())
    )
    preceding = (
        Window.partitionBy(*by)
        .orderBy(direction(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = totals.select(
        *keys, *(aggregate(name).over(preceding).alias(name) for name in exprs)
    )
    slice_window = Window.partitionBy(*keys).orderBy(direction(order_col))
    return join_group_values_adaptive(sliced, prefix_totals, keys).withColumns(
        {
            name: combine(aggregate(expr).over(slice_window), F.col(name))
            for name, expr in exprs.items()
        }
    )
