"""Helpers for grouped operations on skewed data, where one group may be too large for a single task."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.session import max_broadcast_bytes, max_rows_per_task
from shelfscope.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer knows to be empty."""
    fields = StructType.fromDDL(schema)
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def merge_group_results(dfs: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames with at most one row per group into one wide row per group, in a single shuffle."""
    unioned_df = union_all(dfs)
    value_cols = [name for name in unioned_df.columns if name not in by]
    return unioned_df.groupBy(*by).agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in value_cols)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. In a shuffle join, adaptive execution splits skewed keys."""
    aliases = {key: f"right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of a materialized or stored DataFrame is within the broadcast limit."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return size_bytes <= max_broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame fits the broadcast limit, otherwise a sort-merge join."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def join_group_values(
    df: DataFrame, group_values: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join ``group_values``, which has at most one row per group, onto ``df``. Unmatched rows get nulls."""
    if by:
        return null_safe_join(df, group_values, by, "left")
    return (
        df.withColumn("facts", group_values.select(F.struct("*")).scalar())
        .select("*", "facts.*")
        .drop("facts")
    )


def join_group_values_adaptive(
    df: DataFrame, group_values: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`join_group_values`, but broadcast ``group_values`` if small to avoid shuffling a large ``df``."""
    return join_group_values(
        df, broadcast_if_small(materialize(group_values)) if by else group_values, by
    )


def dispatch_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    small: Transform,
    large: Transform,
    size: Column | None = None,
) -> DataFrame:
    """Apply ``small`` to the groups that fit in one task and ``large`` to the rest, then union the results.

    ``df`` is read more than once, so it should be materialized. Each row adds ``size`` (default 1) to its group's size.
    """
    group_sizes = df.groupBy(*by).agg(
        F.sum(F.lit(1) if size is None else size).alias("group_size")
    )
    oversized = group_sizes.filter(
        F.col("group_size") > max_rows_per_task(df.sparkSession)
    )
    if oversized.isEmpty():
        return small(df)
    if not by:
        return large(df)
    hot_keys = broadcast_if_small(materialize(oversized.select(*by)))
    return small(null_safe_join(df, hot_keys, by, "anti")).unionByName(
        large(null_safe_join(df, hot_keys, by, "semi"))
    )


def rank_top_n(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending ``order_by`` order, with a 1-based ``rank``.

    Each task emits at most ``limit`` rows.
    """
    keyed_df = df.select(
        F.struct(
            F.struct(*order_by).alias("position"), F.struct("*").alias("row")
        ).alias("entry")
    )
    entries = (
        keyed_df.orderBy("entry")
        .limit(limit)
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    )
    return entries.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias("rank"), "col.row.*"
    )
