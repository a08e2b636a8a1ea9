"""Tests for frequent itemset mining, using brute force and MLlib as references."""

import random

import pytest
from pyspark.ml.fpm import FPGrowth

from shelfscope.operators.baskets import (
    to_baskets,
    to_counted_baskets,
    find_top_pattern,
)
from shelfscope.operators.itemsets import mine_closed_itemsets, mine_frequent_itemsets
from shelfscope.operators.patterns import association_rules, pattern_shift, top_itemsets
from tests import brute_force
from tests.helpers import assert_same_rows, make_df, collect_tuples


def make_random_texts(count, seed):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(["", *"aAbcdefg"], range(9, 0, -1), k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def make_baskets(spark, texts, **options):
    return to_baskets(make_df(spark, "text string", zip(texts)), "text", **options)


def itemsets_to_dict(itemsets):
    return {tuple(row["items"]): row.freq for row in itemsets}


@pytest.mark.parametrize(
    ("task_rows", "broadcast_bytes"), [(None, None), (30, None), (30, 0)]
)
def test_frequent_itemsets_per_group_match_brute_force(
    spark, limits, task_rows, broadcast_bytes
):
    limits(task_rows, broadcast_bytes)
    groups = {
        None: make_random_texts(300, 1),
        "": make_random_texts(100, 2),
        "tiny": ["a b c d e f"],
        "rare": [*"abcdefghijkl"],
    }
    df = make_df(
        spark,
        "name string, text string",
        [(name, text) for name, texts in groups.items() for text in texts],
    )

    actual = mine_frequent_itemsets(
        to_counted_baskets(df, "text", ["name"]), 0.1, ["name"]
    ).collect()

    for name, texts in groups.items():
        group_rows = [row for row in actual if row.name == name]
        assert itemsets_to_dict(group_rows) == brute_force.itemsets(texts, 0.1)
        assert [row.baskets for row in group_rows] == [len(texts)] * len(
            itemsets_to_dict(group_rows)
        )


@pytest.mark.parametrize("task_rows", [None, 30])
@pytest.mark.parametrize("max_size", [1, 2])
def test_mining_respects_max_itemset_size(spark, limits, task_rows, max_size):
    limits(task_rows)
    texts = make_random_texts(200, 3)

    actual = mine_frequent_itemsets(
        make_baskets(spark, texts), 0.05, max_size=max_size
    ).collect()

    all_itemsets = brute_force.itemsets(texts, 0.05)
    assert itemsets_to_dict(actual) == {
        items: freq for items, freq in all_itemsets.items() if len(items) <= max_size
    }


def test_itemsets_and_association_rules_match_mllib(spark):
    baskets = make_baskets(spark, make_random_texts(256, 4))
    mllib_model = FPGrowth(minSupport=0.125, minConfidence=0.5).fit(baskets)

    itemsets_df = mine_frequent_itemsets(baskets, 0.125)

    assert itemsets_to_dict(itemsets_df.collect()) == {
        tuple(sorted(items)): freq for items, freq in mllib_model.freqItemsets.collect()
    }
    assert_same_rows(
        collect_tuples(association_rules(itemsets_df, 0.5).drop("freq")),
        [
            (
                sorted(rule.antecedent),
                *rule.consequent,
                rule.support,
                rule.confidence,
                rule.lift,
            )
            for rule in mllib_model.associationRules.collect()
        ],
    )


def test_min_support_threshold_is_inclusive(spark):
    baskets = make_baskets(
        spark, ["hit"] * 7 + ["miss"] * 6 + [f"word{index}" for index in range(687)]
    )

    assert collect_tuples(mine_frequent_itemsets(baskets, 0.01)) == [(["hit"], 7, 700)]
    assert collect_tuples(find_top_pattern(baskets, 0.01)) == [(700, "hit", 7)]
    assert collect_tuples(find_top_pattern(baskets, 0.011)) == [(700, None, None)]


@pytest.mark.parametrize("limit", [1, 3, 6, 7, 9])
def test_ranking_breaks_ties_by_size_then_lexicographically(spark, limit):
    texts = ["c b a"] * 3 + ["z"]

    ranking = (
        top_itemsets(make_baskets(spark, texts), 0.01, limit).orderBy("rank").collect()
    )

    all_itemsets = brute_force.itemsets(texts, 0.01)
    assert (
        list(itemsets_to_dict(ranking))
        == sorted(
            all_itemsets, key=lambda items: (-all_itemsets[items], len(items), items)
        )[:limit]
    )


def test_empty_text_handling_and_delimiter_are_configurable(spark):
    def collect_items(**options):
        return [
            row["items"]
            for row in make_baskets(
                spark, ["b  a\tc b", "", None, " "], **options
            ).collect()
        ]

    assert collect_items() == [["b", "", "a\tc"], [""]]
    assert collect_items(keep_empty=True) == [["b", "", "a\tc"], [""], [""]]
    assert collect_items(delimiter=r"\s+") == [["b", "a", "c"], [""]]


def test_pattern_shift_counts_itemsets_when_one_side_is_infrequent_or_empty(spark):
    old_baskets = make_baskets(spark, ["a", "a b", "a", "c"])
    new_baskets = make_baskets(spark, ["b", "b", "a"])

    assert sorted(collect_tuples(pattern_shift(old_baskets, new_baskets, 0.5))) == [
        (["a"], 3, 1, 0.75, 1 / 3, "fading"),
        (["b"], 1, 2, 0.25, 2 / 3, "emerging"),
    ]
    assert collect_tuples(
        pattern_shift(make_baskets(spark, [None]), new_baskets, 0.5)
    ) == [(["b"], 0, 2, None, 2 / 3, "emerging")]


@pytest.mark.parametrize("broadcast_bytes", [None, 0])
def test_closed_itemsets_have_no_superset_with_equal_support(
    spark, limits, broadcast_bytes
):
    limits(broadcast_bytes=broadcast_bytes)
    texts = [
        f"{text} everywhere".replace("b", "b twin") for text in make_random_texts(40, 3)
    ]
    frequent = brute_force.itemsets(texts, 0.1)

    actual = mine_closed_itemsets(make_baskets(spark, texts), 0.1).collect()

    superset_freqs = {
        items: [n for other, n in frequent.items() if set(items) < set(other)]
        for items in frequent
    }
    expected = [
        (items, freq, not superset_freqs[items])
        for items, freq in frequent.items()
        if freq not in superset_freqs[items]
    ]
    assert sorted((tuple(items), *rest) for items, *rest in actual) == sorted(expected)


def test_long_repeated_basket_yields_one_closed_itemset_without_enumerating_subsets(
    spark,
):
    words = [f"word{index:02d}" for index in range(40)]
    texts = [" ".join(words)] * 20 + [f"other{index}" for index in range(980)]

    assert collect_tuples(mine_closed_itemsets(make_baskets(spark, texts), 0.01)) == [
        (words, 20, True)
    ]
