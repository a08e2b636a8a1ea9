"""DuckDB reference queries for the update jobs."""

from shelfscope.plans.common_sql import (
    IS_USABLE,
    LINE_AGGREGATES,
    rating_range,
    with_measures,
)

_COLUMNS = (
    "developer_id, developer, category, rating, reviews_count, pricing_hint, crawled_at"
)

VERSIONS = f"""(
    SELECT app_id, NULL::BIGINT AS update_id, {_COLUMNS}, false AS is_removed FROM app_listings
    UNION ALL
    SELECT app_id, update_id, {_COLUMNS}, is_removed IS TRUE FROM listing_updates WHERE crawled_at IS NOT NULL)"""
NEWEST_FIRST = "ORDER BY crawled_at DESC, update_id DESC NULLS LAST"

MERGED_CATALOG = f"""
SELECT app_id, update_id, {_COLUMNS} FROM {VERSIONS}
QUALIFY row_number() OVER (PARTITION BY app_id {NEWEST_FIRST}) = 1 AND NOT is_removed"""

MONTHLY_SNAPSHOTS = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', crawled_at)::DATE AS month FROM {VERSIONS}),
snapshots AS (
    SELECT month, app_id, y AS stars, CASE WHEN {IS_USABLE} THEN x END AS x, CASE WHEN {IS_USABLE} THEN y END AS y
    FROM months JOIN {with_measures(VERSIONS)} ON crawled_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, app_id {NEWEST_FIRST}) = 1 AND NOT is_removed)
SELECT month, count(app_id) AS apps, {rating_range(rating="stars")}, {LINE_AGGREGATES}
FROM months LEFT JOIN snapshots USING (month) GROUP BY month"""
