"""Frequent pattern mining on developer names, pricing hints and descriptions.

Text is tokenized on single spaces and words are matched exactly. Empty names and descriptions are excluded, but an
empty pricing hint counts as a basket. An ``itemset`` is formatted as space-separated words in code point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.formatting import (
    format_itemset_label,
    format_phrase_pattern,
    format_top_pattern,
)
from shelfscope.functions.numbers import finite_positive_or_null
from shelfscope.functions.words import distinct_words, join_words
from shelfscope.operators import patterns
from shelfscope.operators.baskets import (
    match_itemsets,
    to_baskets,
    to_counted_baskets,
    find_top_pattern,
)
from shelfscope.operators.groups import merge_group_results
from shelfscope.operators.itemsets import mine_closed_itemsets, mine_frequent_itemsets
from shelfscope.operators.medians import trimmed_median
from shelfscope.operators.prepare import has_basket
from shelfscope.plans.inputs import (
    DESCRIPTION_SUPPORT,
    NAME_SUPPORT,
    PRICE_SUPPORT,
    RATING,
    REVIEWS,
    is_removed,
    read_listings,
    read_updates,
)
from shelfscope.sources.tables import read_table, repartition_if_small
from shelfscope.workspace import materialize

__all__ = [
    "developer_top_pattern",
    "developer_itemsets",
    "top_developer_itemsets",
    "closed_developer_itemsets",
    "developer_rules",
    "pricing_top_pattern",
    "pricing_itemsets",
    "pricing_itemsets_by_category",
    "pricing_pattern_ratings",
    "pricing_pattern_shift",
    "description_itemsets",
]

MIN_CONFIDENCE = 0.5
TOP_ITEMSETS = 3
MAX_DESCRIPTION_WORDS = 3


def itemset_text() -> Column:
    return join_words(F.col("items")).alias("itemset")


def _name_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_counted_baskets(read_table(spark, data_dir, "app_listings"), "developer")


def _price_baskets(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    return to_counted_baskets(
        read_table(spark, data_dir, "app_listings"), "pricing_hint", by, keep_empty=True
    )


def _name_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mine_frequent_itemsets(
        materialize(_name_baskets(spark, data_dir)), NAME_SUPPORT
    )


def _price_itemsets(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    return mine_frequent_itemsets(
        materialize(_price_baskets(spark, data_dir, by)), PRICE_SUPPORT, by
    )


def _format_itemsets(itemsets: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return itemsets.select(
        itemset_text(), F.size("items").alias("item_count"), "freq", *extra_columns
    )


def developer_top_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top pattern in developer names. The message distinguishes empty input from no frequent pattern."""
    message = format_top_pattern(F.col("baskets"), F.col("pattern"), F.col("freq"))
    return find_top_pattern(_name_baskets(spark, data_dir), NAME_SUPPORT).withColumn(
        "message", message
    )


def developer_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all itemsets with at least 1% support in developer names."""
    return _format_itemsets(
        _name_itemsets(spark, data_dir), patterns.support().alias("support")
    )


def top_developer_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent itemsets in developer names, with rank and label."""
    ranked_itemsets = patterns.top_itemsets(
        materialize(_name_baskets(spark, data_dir)), NAME_SUPPORT, TOP_ITEMSETS
    )
    return ranked_itemsets.select(
        "rank",
        itemset_text(),
        "freq",
        format_itemset_label(F.col("items"), F.col("freq")).alias("label"),
    )


def closed_developer_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine closed frequent itemsets in developer names: those with no proper superset of equal support."""
    return _format_itemsets(
        mine_closed_itemsets(materialize(_name_baskets(spark, data_dir)), NAME_SUPPORT),
        "is_maximal",
    )


def developer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between words in developer names, with at least 1% support and 50% confidence."""
    rules = patterns.association_rules(_name_itemsets(spark, data_dir), MIN_CONFIDENCE)
    return rules.withColumn("antecedent", join_words(F.col("antecedent")))


def pricing_top_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top pattern in pricing hints, or a message that none was found."""
    message = format_phrase_pattern(F.col("pattern"), F.col("freq"))
    return find_top_pattern(_price_baskets(spark, data_dir), PRICE_SUPPORT).withColumn(
        "message", message
    )


def pricing_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all itemsets with at least 20% support in pricing hints."""
    return _format_itemsets(
        _price_itemsets(spark, data_dir), patterns.support().alias("support")
    )


def pricing_itemsets_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all itemsets with at least 20% support in each category's pricing hints."""
    itemsets = _price_itemsets(spark, data_dir, ["category"])
    return itemsets.select(
        "category", itemset_text(), "freq", patterns.support().alias("support")
    )


def pricing_pattern_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean valid rating and exact median review count of the listings per frequent pricing itemset."""
    valid_rating = finite_positive_or_null(F.col(RATING))
    # A listing matches every itemset it contains, so pre-aggregate the listings before the fan-out.
    weighted_baskets = materialize(
        read_listings(spark, data_dir)
        .filter(has_basket("pricing_hint", keep_empty=True))
        .groupBy("pricing_hint", REVIEWS)
        .agg(
            F.count("*").alias("weight"),
            F.count(valid_rating).alias("rated"),
            F.sum(valid_rating).alias("rating_sum"),
        )
        .withColumn("items", distinct_words(F.col("pricing_hint")))
        .drop("pricing_hint")
    )
    matches = match_itemsets(
        weighted_baskets, mine_frequent_itemsets(weighted_baskets, PRICE_SUPPORT)
    )
    matches = matches.withColumn("itemset", join_words(F.col("itemset")))
    ratings = matches.groupBy("itemset").agg(
        F.sum("weight").alias("freq"),
        F.sum("rated").alias("rated"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating"),
    )
    medians = trimmed_median(matches, REVIEWS, ["itemset"], weight=F.col("weight"))
    return merge_group_results(
        [ratings, medians.select("itemset", F.col("median").alias("median_reviews"))],
        ["itemset"],
    )


def pricing_pattern_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pricing itemsets that are frequent in the catalog or in later crawls as emerging, fading or stable."""
    catalog = read_table(spark, data_dir, "app_listings")
    crawls = read_updates(spark, data_dir, ["pricing_hint", "is_removed"]).filter(
        ~is_removed()
    )
    old_baskets, new_baskets = (
        to_counted_baskets(df, "pricing_hint", keep_empty=True)
        for df in (catalog, crawls)
    )
    return (
        patterns.pattern_shift(old_baskets, new_baskets, PRICE_SUPPORT)
        .select(itemset_text(), "*")
        .drop("items")
    )


def description_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all itemsets of up to three words with at least 1% support in descriptions of any length."""
    baskets = to_baskets(
        repartition_if_small(
            read_table(spark, data_dir, "app_listings").select("description")
        ),
        "description",
    )
    return _format_itemsets(
        mine_frequent_itemsets(
            baskets, DESCRIPTION_SUPPORT, max_size=MAX_DESCRIPTION_WORDS
        )
    )
