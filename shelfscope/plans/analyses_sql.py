"""DuckDB reference queries for the analysis jobs that do not use clustering."""

from shelfscope.plans.common_sql import (
    IS_USABLE,
    LINE_AGGREGATES,
    LISTINGS,
    NO_BASKETS_MESSAGE,
    USABLE_LISTINGS,
    baskets,
    isotonic_error,
    top_word,
    rating_range,
)

CATEGORY_ANALYSIS = f"""
SELECT p.*, coalesce(l.n, 0) AS n, slope, intercept, rmse AS isotonic_rmse,
    coalesce(message, {NO_BASKETS_MESSAGE}) AS top_pattern
FROM (SELECT category, count(*) AS total_rows, {rating_range()} FROM {LISTINGS} GROUP BY category) p
LEFT JOIN (SELECT category AS g, {LINE_AGGREGATES} FROM {USABLE_LISTINGS} GROUP BY g) l ON l.g IS NOT DISTINCT FROM category
LEFT JOIN {isotonic_error(USABLE_LISTINGS, "category")} e ON e.g IS NOT DISTINCT FROM category
LEFT JOIN {top_word(baskets("app_listings", "developer", "<> ''", "category"), 1)} w
    ON w.g IS NOT DISTINCT FROM category"""

_PARTS = "(SELECT p_retailprice::DOUBLE AS y, p_size::DOUBLE AS x FROM part)"
_USABLE_PARTS = f"(SELECT * FROM {_PARTS} WHERE {IS_USABLE})"

PART_ANALYSIS = f"""
SELECT p.*, l.*, (SELECT rmse FROM {isotonic_error(_USABLE_PARTS)}) AS isotonic_rmse,
    coalesce((SELECT message FROM {top_word(baskets("part", "p_name", "<> ''"), 1)}), {NO_BASKETS_MESSAGE}) AS top_pattern
FROM (SELECT count(*) AS total_rows, {rating_range("measure")} FROM {_PARTS}) p
POSITIONAL JOIN (SELECT {LINE_AGGREGATES} FROM {_USABLE_PARTS}) l"""
