"""DuckDB reference queries for the clustering jobs that use deterministic initialization."""

from shelfscope.plans.common_sql import (
    IS_USABLE,
    USABLE_LISTINGS,
    baskets,
    itemsets,
    with_measures,
)
from shelfscope.plans.updates_sql import NEWEST_FIRST, VERSIONS

_DISTANCES = "list_transform(centers, lambda c: (x - c[1]) ** 2 + (y - c[2]) ** 2)"
_NEAREST_CLUSTER = f"(list_position({_DISTANCES}, list_min({_DISTANCES})) - 1)::INT"
_UPDATED_CENTERS = ", ".join(
    f"CASE WHEN bool_or(cluster = {j}) THEN [avg(x) FILTER (cluster = {j}), avg(y) FILTER (cluster = {j})] "
    f"ELSE centers[{j + 1}] END"
    for j in range(3)
)
_CENTERS = f"""(
    WITH RECURSIVE points AS MATERIALIZED (SELECT x, y FROM {USABLE_LISTINGS}),
    path AS (
        SELECT 0 AS moves, [[mx, my], [mx + sd, my], [mx + 2 * sd, my]] AS centers
        FROM (SELECT avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sd FROM points HAVING count(*) > 0)
        UNION ALL
        SELECT moves + 1, [{_UPDATED_CENTERS}]
        FROM (SELECT *, {_NEAREST_CLUSTER} AS cluster FROM path JOIN points ON moves < 20) GROUP BY moves, centers)
    SELECT centers FROM path WHERE moves = 20)"""


def _with_clusters(table: str) -> str:
    return f"""(
        SELECT *, CASE WHEN {IS_USABLE} THEN {_NEAREST_CLUSTER} END AS cluster, list_min({_DISTANCES}) AS distance
        FROM (SELECT *, (SELECT centers FROM model) AS centers FROM {table}))"""


REPEATABLE_SEGMENTS = f"""
WITH model AS MATERIALIZED {_CENTERS}
SELECT cluster, center[2] AS center_rating, center[1] AS center_reviews, count(x) AS listings,
    coalesce(sum(distance), 0.0) AS cost
FROM (SELECT unnest([0, 1, 2]) AS cluster, unnest(centers) AS center FROM model)
LEFT JOIN {_with_clusters(USABLE_LISTINGS)} USING (cluster) GROUP BY ALL"""

SEGMENT_PRICE_PATTERNS = f"""
WITH model AS MATERIALIZED {_CENTERS},
phrases AS MATERIALIZED {baskets(_with_clusters(USABLE_LISTINGS), "pricing_hint", "IS NOT NULL", "cluster")}
SELECT s.g AS cluster, itemset, freq, freq / s.baskets AS support,
    support / (sum(weight) / (SELECT sum(weight) FROM phrases)) AS lift
FROM {itemsets("(FROM phrases)", 20)} s JOIN phrases ON list_has_all(words, items)
GROUP BY s.g, itemset, freq, s.baskets"""

SEGMENT_MIGRATION = f"""
WITH model AS MATERIALIZED {_CENTERS},
versions AS (SELECT *, coalesce(cluster::VARCHAR, 'unusable') AS segment FROM {_with_clusters(with_measures(VERSIONS))}),
moves AS (
    SELECT coalesce(first(segment {NEWEST_FIRST}) FILTER (update_id IS NULL), 'new') AS from_segment,
        first(CASE WHEN is_removed THEN 'removed' ELSE segment END {NEWEST_FIRST}) AS to_segment
    FROM versions GROUP BY app_id)
SELECT *, count(*) AS apps FROM moves GROUP BY ALL"""
