"""DuckDB reference queries for the catalog jobs."""

from shelfscope.plans.common_sql import LISTINGS

LANDED_CATALOG = """
SELECT app_id, nullif(title, '') AS title, developer_id, nullif(developer, '') AS developer,
    nullif(category, '') AS category, nullif(rating, '') AS rating, nullif(reviews_count, '') AS reviews_count,
    nullif(pricing_hint, '') AS pricing_hint, nullif(description, '') AS description, crawled_at
FROM app_listings"""

COERCED_MEASURES = f"SELECT app_id, rating, reviews_count, y AS rating_num, x AS reviews_num FROM {LISTINGS}"

RATED_LISTINGS = f"SELECT app_id, developer, y AS rating_num, x AS reviews_num FROM {LISTINGS} WHERE y > 0 OR isnan(y)"

TRAINING_SET = f"SELECT app_id, x AS feature, y AS label FROM {LISTINGS} WHERE NOT isnan(x) AND NOT isnan(y)"

WORD_BASKETS = """
WITH cells AS (
    SELECT app_id, 'developer' AS source_column, string_split(developer, ' ') AS pieces
    FROM app_listings WHERE developer <> ''
    UNION ALL
    SELECT app_id, 'pricing_hint', string_split(pricing_hint, ' ') FROM app_listings WHERE pricing_hint IS NOT NULL)
SELECT app_id, source_column, len(pieces)::INT AS piece_count, len(items)::INT AS item_count,
    array_to_string(items, ' ') AS basket
FROM (SELECT *, list_filter(pieces, lambda piece, i: list_position(pieces, piece) = i) AS items FROM cells)"""
