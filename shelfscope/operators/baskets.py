"""Word baskets used as input for frequent pattern mining.

A basket table has ``items``, an array of distinct words, and ``weight``, the number of rows the basket represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.words import contains_all, distinct_words
from shelfscope.operators.groups import (
    join_group_values,
    broadcast_if_small,
    null_safe_join,
)
from shelfscope.operators.prepare import quoted_col, has_basket
from shelfscope.workspace import materialize


def to_baskets(
    df: DataFrame,
    text: str,
    by: Sequence[str] = (),
    keep_empty: bool = False,
    delimiter: str = " ",
) -> DataFrame:
    """Build one basket per row with text. With ``keep_empty``, an empty string yields the basket ``[""]``."""
    items = distinct_words(quoted_col(text).cast("string"), delimiter)
    return df.filter(has_basket(text, keep_empty)).select(
        *by, items.alias("items"), F.lit(1).alias("weight")
    )


def to_counted_baskets(
    df: DataFrame,
    text: str,
    by: Sequence[str] = (),
    keep_empty: bool = False,
    delimiter: str = " ",
) -> DataFrame:
    """Build one weighted basket per distinct text, so repeated names and phrases are tokenized only once."""
    grouped = df.filter(has_basket(text, keep_empty)).groupBy(
        *by, quoted_col(text).cast("string").alias("phrase")
    )
    phrase_counts = grouped.agg(F.count("*").alias("weight"))
    return phrase_counts.select(
        *by, distinct_words(F.col("phrase"), delimiter).alias("items"), "weight"
    )


def is_frequent(freq: Column, basket_count: Column, min_support: float) -> Column:
    """Return whether ``freq / basket_count`` is at least ``min_support``, or null if there are no baskets.

    Division is exact at the threshold, unlike multiplication: 0.01 * 700 is slightly above 7 in floating point.
    """
    return F.try_divide(freq, basket_count) >= min_support


def find_frequent_words(
    baskets: DataFrame, min_support: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's frequent words as ``word``, ``freq`` and ``baskets`` (the group's basket count)."""
    counts_with_totals = materialize(_count_words(baskets, by))
    totals = counts_with_totals.filter(F.col("word").isNull()).select(
        *by, F.col("freq").alias("baskets")
    )
    word_counts = counts_with_totals.filter(F.col("word").isNotNull())
    return join_group_values(word_counts, totals, by).filter(
        is_frequent(F.col("freq"), F.col("baskets"), min_support)
    )


def find_top_pattern(
    baskets: DataFrame, min_support: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's basket count (``baskets``) and its most frequent ``pattern`` with its ``freq``.

    ``pattern`` and ``freq`` are null if nothing meets ``min_support``.

    An itemset is never more frequent than its words, and ties are broken by fewest words, then code point order.
    The top pattern is therefore always a single word, so one word count finds it without itemset mining.
    """
    word_counts = _count_words(baskets, by)
    word, freq = F.col("word"), F.col("freq")
    top_words = word_counts.groupBy(*by).agg(
        F.coalesce(F.max(freq), F.lit(0)).alias("baskets"),
        F.min(
            F.when(word.isNotNull(), F.struct((-freq).alias("descending"), word, freq))
        ).alias("leader"),
    )
    top_pattern = F.when(
        is_frequent(F.col("leader.freq"), F.col("baskets"), min_support),
        F.col("leader"),
    )
    return top_words.select(
        *by,
        "baskets",
        top_pattern.word.alias("pattern"),
        top_pattern.freq.alias("freq"),
    )


def match_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Join each basket to every distinct ``items`` array in ``itemsets`` that it contains, added as ``itemset``.

    The join key is the itemset's first word, so each basket is checked only against itemsets it could contain.
    """
    distinct_itemsets = itemsets.select(F.col("items").alias("itemset")).distinct()
    by_first_word = broadcast_if_small(
        materialize(distinct_itemsets.withColumn("word", F.col("itemset")[0]))
    )
    candidates = null_safe_join(
        baskets.withColumn("word", F.explode("items")), by_first_word, ["word"]
    )
    return candidates.filter(contains_all(F.col("items"), F.col("itemset"))).drop(
        "word"
    )


def _count_words(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``freq`` per group and ``word``. A null sentinel word added to each basket gives the basket count."""
    words = F.array_append("items", F.lit(None).cast("string"))
    # explode_outer stops Catalyst from inferring a non-empty filter, which would tokenize every text twice more.
    occurrences = baskets.select(*by, "weight", F.explode_outer(words).alias("word"))
    return occurrences.groupBy(*by, "word").agg(F.sum("weight").alias("freq"))
