"""DuckDB reference queries for the pattern mining jobs."""

from shelfscope.plans.common_sql import (
    LISTINGS,
    NAME_BASKETS,
    NO_BASKETS_MESSAGE,
    PRICE_BASKETS,
    UPDATES,
    baskets,
    itemsets,
    top_word,
)

_NAME_SETS = itemsets(NAME_BASKETS, 1)
_PRICE_SETS = itemsets(PRICE_BASKETS, 20)

TOP_NAME_PATTERN = f"""
SELECT coalesce(max(baskets), 0) AS baskets, max(pattern) AS pattern, max(freq) AS freq,
    coalesce(max(message), {NO_BASKETS_MESSAGE}) AS message
FROM {top_word(NAME_BASKETS, 1)}"""

NAME_ITEMSETS = f"SELECT itemset, len(items)::INT AS item_count, freq, freq / baskets AS support FROM {_NAME_SETS}"

TOP_NAME_ITEMSETS = f"""
SELECT (row_number() OVER (ORDER BY freq DESC, len(items), items))::INT AS rank, itemset, freq,
    array_to_string(items[1:3], ' ') || ' (Freq: ' || freq || ')' AS label
FROM {_NAME_SETS} ORDER BY rank LIMIT 3"""

CLOSED_NAME_ITEMSETS = f"""
WITH found AS MATERIALIZED {_NAME_SETS}
SELECT s.itemset, len(s.items)::INT AS item_count, s.freq, count(t.freq) = 0 AS is_maximal
FROM found s LEFT JOIN found t ON len(t.items) > len(s.items) AND list_has_all(t.items, s.items)
GROUP BY ALL HAVING count(*) FILTER (t.freq = s.freq) = 0"""

NAME_RULES = f"""
WITH found AS MATERIALIZED {_NAME_SETS}
SELECT a.itemset AS antecedent, c.itemset AS consequent, r.freq, r.freq / r.baskets AS support,
    r.freq / a.freq AS confidence, confidence / (c.freq / c.baskets) AS lift
FROM found r
JOIN found a ON len(a.items) = len(r.items) - 1 AND list_has_all(r.items, a.items)
JOIN found c ON len(c.items) = 1 AND list_has_all(r.items, c.items) AND NOT list_has_all(a.items, c.items)
WHERE r.freq * 2 >= a.freq"""

TOP_PRICE_PATTERN = f"""
SELECT coalesce(max(w.baskets), 0) AS baskets, max(w.pattern) AS pattern, max(w.freq) AS freq,
    coalesce('Pattern: [''' || max(w.pattern) || '''] (Freq: ' || max(w.freq) || ')', 'No patterns found') AS message
FROM {top_word(PRICE_BASKETS, 20)} w"""

PRICE_ITEMSETS = f"SELECT itemset, len(items)::INT AS item_count, freq, freq / baskets AS support FROM {_PRICE_SETS}"

CATEGORY_PRICE_ITEMSETS = f"""
SELECT g AS category, itemset, freq, freq / baskets AS support
FROM {itemsets(baskets("app_listings", "pricing_hint", "IS NOT NULL", "category"), 20)}"""

PRICE_PATTERN_RATINGS = f"""
SELECT itemset, count(*) AS freq, count(*) FILTER (isfinite(y) AND y > 0) AS rated,
    avg(y) FILTER (isfinite(y) AND y > 0) AS mean_rating, median(x) FILTER (isfinite(x)) AS median_reviews
FROM {_PRICE_SETS} JOIN {LISTINGS} ON list_has_all(string_split(pricing_hint, ' '), items) GROUP BY itemset"""

_SIDES = f"""(
    SELECT 'old' AS side, pricing_hint FROM app_listings
    UNION ALL SELECT 'new', pricing_hint FROM {UPDATES} WHERE is_removed IS NOT TRUE)"""
_SIDE_BASKETS = baskets(_SIDES, "pricing_hint", "IS NOT NULL", "side")

PRICE_PATTERN_SHIFT = f"""
WITH sides AS MATERIALIZED {_SIDE_BASKETS},
found AS (
    SELECT items, itemset,
        CASE WHEN count(*) = 2 THEN 'stable' WHEN max(g) = 'new' THEN 'emerging' ELSE 'fading' END AS trend
    FROM {itemsets(_SIDE_BASKETS, 20)} GROUP BY ALL),
counted AS (
    SELECT itemset, trend, coalesce(sum(weight) FILTER (g = 'old'), 0)::BIGINT AS old_freq,
        coalesce(sum(weight) FILTER (g = 'new'), 0)::BIGINT AS new_freq
    FROM found JOIN sides ON list_has_all(words, items) GROUP BY ALL)
SELECT itemset, old_freq, new_freq,
    old_freq / (SELECT max(baskets) FROM sides WHERE g = 'old') AS old_support,
    new_freq / (SELECT max(baskets) FROM sides WHERE g = 'new') AS new_support, trend
FROM counted"""

DESCRIPTION_ITEMSETS = f"""
SELECT itemset, len(items)::INT AS item_count, freq
FROM {itemsets(baskets("app_listings", "description", "<> ''"), 1, max_size=3)}"""
