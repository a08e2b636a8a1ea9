"""Approximate aggregations with known error bounds, for tables where exact results would need a large shuffle."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.baskets import is_frequent
from shelfscope.operators.groups import join_group_values
from shelfscope.operators.itemsets import mine_frequent_itemsets
from shelfscope.workspace import materialize

# 2**15 registers give a standard error of about 0.6%.
_HLL_PRECISION = 15

_MAX_PARTIAL_SKETCHES = 4096


def build_distinct_sketches(
    df: DataFrame, by: Sequence[str], value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute exact ``total_rows`` and a HyperLogLog sketch of each expression's non-null values, per group."""
    sketches = [
        F.hll_sketch_agg(value, _HLL_PRECISION).alias(name)
        for name, value in value_exprs.items()
    ]
    return (
        _limit_partitions(df)
        .groupBy(*by)
        .agg(F.count("*").alias("total_rows"), *sketches)
    )


def estimate_distinct_counts(
    sketches_df: DataFrame, by: Sequence[str], sketch_cols: Sequence[str]
) -> DataFrame:
    """Merge sketches into approximate distinct counts per group, plus a grand total row flagged by ``is_total``.

    A group may have any number of sketch rows, such as one per day of data.
    """
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in sketch_cols
    ]
    merged_df = sketches_df.groupingSets([list(by), []], *by).agg(
        (F.grouping_id() > 0).alias("is_total"),
        F.sum("total_rows").alias("total_rows"),
        *estimates,
    )
    return merged_df.select("is_total", *by, "total_rows", *sketch_cols)


def estimate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, Column],
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return the percentile ``estimate`` and exact non-null count ``n`` per group, ``measure`` and ``percent``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    # The safety factor covers the extra error from merging partial summaries across many tasks.
    accuracy = math.ceil(5 / rank_error)
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("n"),
            F.percentile_approx(value, probabilities, accuracy).alias("estimates"),
        )
        for name, value in measures.items()
    ]
    return (
        _limit_partitions(df)
        .groupBy(*by)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*by, F.inline("summaries"))
        .select(
            *by, "measure", "n", F.posexplode("estimates").alias("position", "estimate")
        )
        .select(
            *by,
            "measure",
            F.lit(list(percentiles))[F.col("position")].alias("percent"),
            "n",
            "estimate",
        )
    )


def find_heavy_hitters(
    baskets: DataFrame, min_support: float, error: float
) -> DataFrame:
    """Find approximately frequent words in unweighted ``baskets``.

    Returns ``word``, the exact ``baskets`` count and ``freq_estimate``. Estimates never undercount, and overcount
    by at most ``error`` times the basket count. Every frequent word is therefore returned, and no returned word
    has support below ``min_support - error``.

    Each task runs lossy counting (Manku and Motwani, 2002): every ``1 / error`` baskets, it decrements all counts
    and prunes words that reach zero. Its memory use and output size depend on basket length, not vocabulary size.
    The remaining counts are summed by word, and the total decrement is added back.
    """
    if not 0 < error < min_support:
        raise ValueError(
            f"The error must lie between 0 and min_support, not at {error}."
        )
    counts_schema = pa.schema({"word": pa.string(), "freq": pa.int64()})

    def compute_lossy_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = counts_schema.empty_table()
        basket_count = 0
        total_decrement = 0
        for batch in batches:
            batch_counts = pa.table(
                batch["items"].flatten().value_counts().flatten(), schema=counts_schema
            )
            merged_counts = (
                pa.concat_tables([counts, batch_counts])
                .group_by("word", use_threads=False)
                .aggregate([("freq", "sum")])
            )
            basket_count += len(batch)
            decrement = math.floor(basket_count * error) - total_decrement
            counts = pa.table(
                [
                    merged_counts["word"],
                    pc.subtract(merged_counts["freq_sum"], decrement),
                ],
                schema=counts_schema,
            )
            counts = counts.filter(pc.greater(counts["freq"], 0))
            total_decrement = total_decrement + decrement
        yield from counts.append_column(
            "seen", pa.nulls(len(counts), pa.int64())
        ).to_batches()
        yield pa.record_batch(
            {
                "word": pa.nulls(1, pa.string()),
                "freq": [total_decrement],
                "seen": [basket_count],
            }
        )

    partial_counts_df = baskets.select("items").mapInArrow(
        compute_lossy_counts, "word string, freq long, seen long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(
            F.sum("freq").alias("freq"), F.sum("seen").alias("baskets")
        )
    )
    totals_df = counts_df.filter(F.col("word").isNull()).select(
        "baskets", F.col("freq").alias("taken")
    )
    estimate = F.col("freq") + F.col("taken")
    words_df = join_group_values(counts_df.select("word", "freq").dropna(), totals_df)
    return words_df.filter(is_frequent(estimate, F.col("baskets"), min_support)).select(
        "word", "baskets", estimate.alias("freq_estimate")
    )


def sample_size(error: float, failure_probability: float) -> int:
    """Return the sample size that estimates support within ``error`` at the given failure probability (Hoeffding's bound)."""
    return math.ceil(math.log(2 / failure_probability) / (2 * error**2))


def sampled_itemsets(
    baskets: DataFrame,
    min_support: float,
    error: float,
    failure_probability: float = 1e-9,
    seed: int = 1,
) -> DataFrame:
    """Mine frequent itemsets from a uniform sample of unweighted ``baskets``.

    Returns ``items``, the exact ``baskets`` count and ``support_estimate``. Each estimate is within ``error`` with
    probability at least ``1 - failure_probability``. The sample size depends only on these two parameters, so the
    mining cost is constant for larger inputs. Smaller inputs are used in full.
    """
    basket_count = baskets.count()
    target_size = sample_size(error, failure_probability)
    sample_df = (
        materialize(baskets.sample(fraction=target_size / basket_count, seed=seed))
        if basket_count > target_size
        else baskets
    )
    return mine_frequent_itemsets(sample_df, min_support).select(
        "items",
        F.lit(basket_count).cast("bigint").alias("baskets"),
        (F.col("freq") / F.col("baskets")).alias("support_estimate"),
    )


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count so the number of partial sketches sent to one reducer does not grow with the input."""
    return df.coalesce(
        max(_MAX_PARTIAL_SKETCHES, df.sparkSession.sparkContext.defaultParallelism)
    )
