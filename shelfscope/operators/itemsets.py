"""Exact frequent itemset mining for any number of groups at once.

MLlib's FP-growth mines a single dataset and supports neither weights nor a maximum itemset size. Here, baskets are
first pruned to their group's frequent words and duplicates are merged, which leaves few baskets when texts are
short. A group that is small after pruning is mined in one task. A large group is counted level by level across the
cluster: for itemsets of up to three words, only counts are shuffled, not baskets.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.baskets import (
    find_frequent_words,
    is_frequent,
    match_itemsets,
)
from shelfscope.operators.groups import (
    join_group_values_adaptive,
    broadcast_if_small,
    dispatch_by_group_size,
    null_safe_join,
    union_all,
)
from shelfscope.operators.in_task import Group, apply_per_group
from shelfscope.workspace import materialize

_Words = tuple[str, ...]


def mine_frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    by: Sequence[str] = (),
    max_size: int | None = None,
) -> DataFrame:
    """Find all itemsets of up to ``max_size`` words whose support within their group is at least ``min_support``.

    Returns ``items`` in code point order, ``freq`` and ``baskets`` (the group's basket count). The input is read
    twice, so materialize it if it is expensive to compute.
    """
    return dispatch_by_group_size(
        _prune_baskets(baskets, min_support, by),
        by,
        small=lambda small_groups: _mine_in_tasks(
            small_groups, by, min_support, max_size
        ),
        large=lambda large_groups: _mine_level_by_level(
            large_groups, by, min_support, max_size
        ),
        size=F.size("items") + _itemset_count_bound(min_support, max_size),
    ).select(*by, "items", "freq", "baskets")


def mine_closed_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Find the closed frequent itemsets: those with no proper superset of the same frequency.

    Returns ``items``, ``freq`` and ``is_maximal`` (true if no proper superset is frequent).

    Non-closed itemsets are not enumerated, so a long repeated name costs no more than a short one. Each pass takes
    candidates that extend a closed itemset by one word and counts their co-occurring words. Words that always
    co-occur complete the closure, and the other frequent words are the next extensions. As in LCM (Uno et al., 2004),
    a closure is accepted only from the extension by the smallest of its new words, so each is found exactly once.
    """
    pruned = _prune_baskets(baskets, min_support, ())
    words = pruned.select(F.explode("items").alias("added")).distinct()
    candidates = materialize(words.withColumn("items", F.array("added")))
    results = []
    while not (results and candidates.isEmpty()):
        cooccurrences = (
            match_itemsets(pruned, candidates)
            .select("itemset", "baskets", "weight", F.explode("items").alias("word"))
            .groupBy(F.col("itemset").alias("items"), "baskets", "word")
            .agg(F.sum("weight").alias("freq"))
            .filter(is_frequent(F.col("freq"), F.col("baskets"), min_support))
            .groupBy("items")
            .agg(
                F.max("freq").alias("freq"),
                F.sort_array(F.collect_list(F.struct("word", "freq"))).alias("words"),
            )
        )
        closure = F.filter("words", lambda word: word.freq == F.col("freq")).word
        preserves_prefix = F.forall(
            F.array_except(closure, "items"), lambda word: word > F.col("added")
        )
        closed = materialize(
            candidates.join(cooccurrences, "items")
            .filter(preserves_prefix)
            .withColumn("items", closure)
        )
        results.append(
            closed.select(
                "items",
                "freq",
                (F.size("words") == F.size("items")).alias("is_maximal"),
            )
        )
        extensions = F.filter(
            F.array_except("words.word", "items"), lambda word: word > F.col("added")
        )
        extended_items = F.sort_array(F.array_append("items", F.col("added")))
        candidates = closed.select(
            "items", F.explode(extensions).alias("added")
        ).withColumn("items", extended_items)
    return union_all(results)


def _prune_baskets(
    baskets: DataFrame, min_support: float, by: Sequence[str]
) -> DataFrame:
    """Drop infrequent words, merge duplicate baskets and materialize. Adds ``baskets``, the group's basket count."""
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}."
        )
    # A group has at most (mean basket size / min_support) frequent words, regardless of its basket count.
    vocabulary = (
        find_frequent_words(baskets, min_support, by)
        .groupBy(*by)
        .agg(
            F.max("baskets").alias("baskets"),
            F.collect_list("word").alias("vocabulary"),
        )
    )
    pruned = (
        join_group_values_adaptive(baskets, vocabulary, by)
        .groupBy(
            *by,
            "baskets",
            F.sort_array(F.array_intersect("vocabulary", "items")).alias("items"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    return materialize(pruned).filter(F.size("items") > 0)


def _itemset_count_bound(min_support: float, max_size: int | None) -> Column:
    """Return a basket's contribution to an upper bound on the number of frequent itemsets.

    A few long baskets can make that number huge. The bound holds because every frequent itemset accounts for at
    least ``min_support * baskets`` of the subsets across all baskets.
    """
    num_words = F.size("items")
    max_subsets = F.least(F.pow(2, num_words), F.pow(num_words, F.lit(max_size)))
    return F.col("weight") * max_subsets / (min_support * F.col("baskets"))


def _mine_level_by_level(
    baskets: DataFrame, by: Sequence[str], min_support: float, max_size: int | None
) -> DataFrame:
    """Mine frequent itemsets with one distributed pass per itemset size.

    Each projected row holds a frequent ``prefix`` and the ``items`` that follow it in one basket.
    """
    keys = [*by, "baskets", "prefix"]
    projected = baskets.withColumn("prefix", F.array().cast("array<string>"))
    levels = []
    for size in itertools.count(1):
        level = materialize(
            projected.select(*keys, "weight", F.explode_outer("items").alias("word"))
            .filter(F.col("word").isNotNull())
            .groupBy(*keys, "word")
            .agg(F.sum("weight").alias("freq"))
            .filter(is_frequent(F.col("freq"), F.col("baskets"), min_support))
        )
        levels.append(
            level.select(
                *by,
                "baskets",
                F.array_append("prefix", F.col("word")).alias("items"),
                "freq",
            )
        )
        if size == max_size:
            break
        if size > 1:
            # Apriori pruning: a longer frequent itemset requires two frequent extensions of the same prefix.
            extensions = level.groupBy(*keys).agg(
                F.collect_list("word").alias("extensions")
            )
            extensions = materialize(extensions.filter(F.size("extensions") > 1))
            if extensions.isEmpty():
                break
            projected = null_safe_join(
                projected, broadcast_if_small(extensions), keys
            ).withColumn(
                "items", F.sort_array(F.array_intersect("extensions", "items"))
            )
            if size > 2:
                # Materialize the few remaining rows so that later levels do not recompute all earlier joins.
                projected = materialize(
                    projected.groupBy(*keys, "items").agg(
                        F.sum("weight").alias("weight")
                    )
                )
        projected = _extend_prefixes(projected, by)
    return union_all(levels)


def _extend_prefixes(projected: DataFrame, by: Sequence[str]) -> DataFrame:
    """Emit a row for each word in ``items`` but the last, appending it to ``prefix`` and keeping the words after it."""
    return (
        projected.select("*", F.posexplode_outer("items").alias("position", "word"))
        .filter(F.col("position") < F.size("items") - 1)
        .select(
            *by,
            "baskets",
            "weight",
            F.array_append("prefix", F.col("word")).alias("prefix"),
            F.slice("items", F.col("position") + 2, F.size("items")).alias("items"),
        )
    )


def _mine_in_tasks(
    baskets: DataFrame, by: Sequence[str], min_support: float, max_size: int | None
) -> DataFrame:
    def mine_group(group: Group) -> dict:
        basket_count = int(group["baskets"][0])
        weights = dict(zip(map(tuple, group["items"]), group["weight"].tolist()))
        itemsets = dict(
            _grow_itemsets(
                (), weights, lambda freq: freq / basket_count >= min_support, max_size
            )
        )
        return {
            "baskets": [basket_count] * len(itemsets),
            "items": list(itemsets),
            "freq": list(itemsets.values()),
        }

    schema = "baskets bigint, items array<string>, freq bigint"
    return apply_per_group(
        baskets, by, ["baskets", "items", "weight"], mine_group, schema
    )


def _grow_itemsets(
    prefix: _Words,
    baskets: Mapping[_Words, int],
    meets_min_support: Callable[[int], bool],
    max_size: int | None,
) -> Iterator[tuple[_Words, int]]:
    """Recursively yield the frequent itemsets that extend ``prefix``, with their frequencies.

    ``baskets`` is the projected database: the weighted suffixes that follow ``prefix`` in the baskets containing it.
    """
    counts: Counter[str] = Counter()
    for words, weight in baskets.items():
        for word in words:
            counts[word] += weight
    frequent_counts = {
        word: freq for word, freq in counts.items() if meets_min_support(freq)
    }
    yield from (((*prefix, word), freq) for word, freq in frequent_counts.items())
    if len(prefix) + 1 == max_size:
        return

    projected: defaultdict[str, Counter[_Words]] = defaultdict(Counter)
    for words, weight in baskets.items():
        frequent_words = tuple(word for word in words if word in frequent_counts)
        for position, word in enumerate(frequent_words[:-1], start=1):
            projected[word][frequent_words[position:]] += weight
    for word, suffixes in projected.items():
        yield from _grow_itemsets(
            (*prefix, word), suffixes, meets_min_support, max_size
        )
