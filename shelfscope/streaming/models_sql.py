"""DuckDB reference queries for the streaming model jobs' results after all updates have been processed."""

from shelfscope.plans.common_sql import (
    CATALOG_LINE,
    IS_USABLE,
    LINE_AGGREGATES,
    UPDATES,
    USABLE_LISTINGS,
    with_isotonic_prediction,
)

_USABLE_UPDATES = (
    f"(SELECT * FROM {UPDATES} WHERE is_removed IS NOT TRUE AND {IS_USABLE})"
)

CATEGORY_LINES = (
    f"SELECT category, {LINE_AGGREGATES} FROM {_USABLE_UPDATES} GROUP BY category"
)

WEEKLY_MODEL_ERRORS = f"""
SELECT date_trunc('week', crawled_at)::DATE AS week, count(*) AS n,
    sqrt(avg((y - line.intercept - line.slope * x) ** 2)) AS ridge_rmse,
    sqrt(avg((y - isotonic) ** 2)) AS isotonic_rmse
FROM (SELECT *, (SELECT fit FROM {CATALOG_LINE} fit) AS line FROM {with_isotonic_prediction(_USABLE_UPDATES, USABLE_LISTINGS)})
WHERE crawled_at IS NOT NULL AND line IS NOT NULL GROUP BY week"""
