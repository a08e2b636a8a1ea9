"""Frequent itemset analysis: rankings, association rules and comparisons between groups.

An itemset table is the output of ``mine_frequent_itemsets``: sorted ``items``, ``freq`` and ``baskets``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.baskets import is_frequent, match_itemsets
from shelfscope.operators.groups import join_group_values, rank_top_n, union_all
from shelfscope.operators.itemsets import mine_frequent_itemsets
from shelfscope.workspace import materialize


def support() -> Column:
    """Return the fraction of baskets that contain an itemset."""
    return F.col("freq") / F.col("baskets")


def top_itemsets(baskets: DataFrame, min_support: float, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent itemsets with their ``rank``.

    Ties are broken by size (smallest first), then by code point order.
    """
    # An itemset of size s ranks below its 2**s - 2 non-empty proper subsets, so larger itemsets need not be mined.
    max_size = (limit + 1).bit_length() - 1
    itemsets = mine_frequent_itemsets(baskets, min_support, max_size=max_size)
    return rank_top_n(
        itemsets, [-F.col("freq"), F.size("items"), F.col("items")], limit
    )


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Generate association rules from an ``antecedent`` itemset to a single ``consequent`` item.

    Each rule includes its ``freq``, ``support``, ``confidence`` and ``lift``.
    """
    materialized = materialize(itemsets)
    antecedents = materialized.select(
        F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_freq")
    )
    consequents = materialized.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), support().alias("consequent_support")
    )
    confidence = F.col("freq") / F.col("antecedent_freq")
    return (
        _explode_subsets(materialized)
        .withColumnsRenamed({"subset": "antecedent", "word": "consequent"})
        .join(antecedents, "antecedent")
        .filter(confidence >= min_confidence)
        .join(consequents, "consequent")
        .select(
            "antecedent",
            "consequent",
            "freq",
            support().alias("support"),
            confidence.alias("confidence"),
            (confidence / F.col("consequent_support")).alias("lift"),
        )
    )


def itemsets_with_lift(
    baskets: DataFrame, min_support: float, by: Sequence[str]
) -> DataFrame:
    """Mine each group's frequent itemsets and add ``lift``, the ratio of group support to overall support."""
    baskets = materialize(baskets)
    itemsets = materialize(mine_frequent_itemsets(baskets, min_support, by))
    overall = (
        match_itemsets(baskets, itemsets)
        .groupBy("itemset")
        .agg(F.sum("weight").alias("overall_freq"))
    ).withColumnRenamed("itemset", "items")
    joined = join_group_values(
        itemsets.join(overall, "items"),
        baskets.agg(F.sum("weight").alias("overall_baskets")),
    )
    lift = support() / (F.col("overall_freq") / F.col("overall_baskets"))
    return joined.select(*itemsets.columns, lift.alias("lift"))


def pattern_shift(
    old_baskets: DataFrame, new_baskets: DataFrame, min_support: float
) -> DataFrame:
    """Return itemsets frequent in either input, with their exact frequency and support in both and a ``trend``."""
    sides = {"old": old_baskets, "new": new_baskets}
    baskets = materialize(
        union_all(df.withColumn("side", F.lit(side)) for side, df in sides.items())
    )

    def sum_by_side(suffix: str) -> list[Column]:
        weights = {
            side: F.when(F.col("side") == side, F.col("weight")).otherwise(0)
            for side in sides
        }
        return [
            F.sum(weight).alias(f"{side}_{suffix}") for side, weight in weights.items()
        ]

    def is_frequent_in(side: str) -> Column:
        return is_frequent(F.col(f"{side}_freq"), F.col(f"{side}_baskets"), min_support)

    matches = match_itemsets(
        baskets, mine_frequent_itemsets(baskets, min_support, ["side"])
    )
    counts = join_group_values(
        matches.groupBy("itemset").agg(*sum_by_side("freq")),
        baskets.agg(*sum_by_side("baskets")),
    )
    trend = (
        F.when(is_frequent_in("old") & is_frequent_in("new"), "stable")
        .when(is_frequent_in("new"), "emerging")
        .otherwise("fading")
    )
    return counts.select(
        F.col("itemset").alias("items"),
        *(f"{side}_freq" for side in sides),
        *(
            F.try_divide(f"{side}_freq", f"{side}_baskets").alias(f"{side}_support")
            for side in sides
        ),
        trend.alias("trend"),
    )


def _explode_subsets(itemsets: DataFrame) -> DataFrame:
    """Explode each multi-item itemset into one row per ``word``, with the remaining items as ``subset``."""
    exploded = itemsets.filter(F.size("items") > 1).withColumn(
        "word", F.explode("items")
    )
    return exploded.withColumn("subset", F.array_remove("items", F.col("word")))
