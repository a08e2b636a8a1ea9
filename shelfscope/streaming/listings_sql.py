"""DuckDB reference queries for the streaming listing tables once the update feed is fully processed."""

from shelfscope.plans.common_sql import UPDATES, baskets, itemsets, rating_range
from shelfscope.plans.updates_sql import NEWEST_FIRST

CURRENT_LISTINGS = f"""
SELECT app_id, update_id, developer, pricing_hint, CASE WHEN isfinite(y) THEN y END AS rating_num,
    CASE WHEN isfinite(x) THEN x END AS reviews_num, is_removed IS TRUE AS is_removed, crawled_at
FROM {UPDATES} WHERE crawled_at IS NOT NULL QUALIFY row_number() OVER (PARTITION BY app_id {NEWEST_FIRST}) = 1"""

DAILY_PROFILE = f"""
SELECT crawled_at::DATE AS crawl_date, count(*) AS total_rows, count(*) FILTER (is_removed) AS removed_rows,
    count(*) FILTER (epoch_us(received_at) - epoch_us(crawled_at) > 24 * 3600 * 1e6) AS late_rows,
    count(*) FILTER (isfinite(stars) AND stars > 0) AS rated_rows, {rating_range(rating="stars")}
FROM (SELECT *, CASE WHEN is_removed IS NOT TRUE THEN y END AS stars FROM {UPDATES}) GROUP BY crawl_date"""

_LIVE_UPDATES = (
    f"(SELECT * FROM {UPDATES} WHERE is_removed IS NOT TRUE AND crawled_at IS NOT NULL)"
)

MONTHLY_PRICE_ITEMSETS = f"""
SELECT g AS month, itemset, freq, baskets
FROM {itemsets(baskets(_LIVE_UPDATES, "pricing_hint", "IS NOT NULL", "date_trunc('month', crawled_at)::DATE"), 20)}"""
