"""SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations

_NUMBER_PATTERN = (
    r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[fd]?|inf|infinity)|nan"
)


def parse_number(column: str) -> str:
    """Build SQL that parses ``column`` as a double, or null. DuckDB's own cast accepts slightly different formats."""
    trimmed = rf"regexp_replace({column}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    without_suffix = rf"regexp_replace({trimmed}, '([0-9.])[fdFD]$', '\1')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{_NUMBER_PATTERN}') THEN try_cast({without_suffix} AS DOUBLE) END"


def with_measures(table: str) -> str:
    """Build a subquery that adds the numeric rating ``y`` and review count ``x`` to ``table``."""
    return f"(SELECT *, {parse_number('rating')} AS y, {parse_number('reviews_count')} AS x FROM {table})"


def slope(penalty: str = "0.01") -> str:
    """Build an aggregate expression for the ridge regression slope of ``y`` on ``x``."""
    return f"""CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN 0.0
        ELSE covar_pop(x, y) / (var_pop(x) * (1 + {penalty} / stddev_pop(y))) END"""


def rating_range(name: str = "rating", rating: str = "y") -> str:
    """Build aggregate expressions for the minimum and maximum valid (finite, positive) rating."""
    valid_filter = f"FILTER (isfinite({rating}) AND {rating} > 0)"
    return f"coalesce(min({rating}) {valid_filter}, 0.0) AS min_{name}, coalesce(max({rating}) {valid_filter}, 5.0) AS max_{name}"


def isotonic_curve(table: str, group_key: str = "0") -> str:
    """Build a subquery that fits an isotonic regression of ``y`` on ``x`` per group ``g``.

    The output columns are ``g``, ``x``, ``n`` and ``prediction``. Uses the max-min formula: the fitted value at a
    point is the maximum, over interval starts at or before it, of the minimum mean over interval ends at or after it.
    """
    return f"""(
        WITH levels AS (SELECT {group_key} AS g, x, sum(y) AS s, count(*) AS n FROM {table} GROUP BY ALL),
        sums AS (
            SELECT *, sum(s) OVER w AS cs, sum(n) OVER w AS cn FROM levels WINDOW w AS (PARTITION BY g ORDER BY x)),
        least_means AS (
            SELECT z.g, z.x, z.n,
                min((z.cs - a.cs + a.s) / (z.cn - a.cn + a.n)) OVER (PARTITION BY a.g, a.x ORDER BY z.x DESC) AS m
            FROM sums a JOIN sums z ON a.g IS NOT DISTINCT FROM z.g AND a.x <= z.x)
        SELECT g, x, n, max(m) AS prediction FROM least_means GROUP BY ALL)"""


def isotonic_error(table: str, group_key: str = "0") -> str:
    """Build a subquery for the row count ``n`` and isotonic regression ``rmse`` of ``table`` per group ``g``."""
    return f"""(
        SELECT c.g, count(*) AS n, sqrt(avg((y - prediction) ** 2)) AS rmse
        FROM (SELECT {group_key} AS g, x, y FROM {table}) r
        JOIN {isotonic_curve(table, group_key)} c ON r.g IS NOT DISTINCT FROM c.g AND r.x = c.x
        GROUP BY ALL)"""


def with_isotonic_prediction(table: str, training_table: str) -> str:
    """Build a subquery that adds ``isotonic``, the prediction at ``x`` of a curve fitted on ``training_table``."""
    return f"""(
        WITH knots AS MATERIALIZED {isotonic_curve(training_table)}
        SELECT r.*, CASE WHEN NOT coalesce(isfinite(r.x), false) THEN NULL
            WHEN a.x < z.x THEN a.prediction + (z.prediction - a.prediction) * (r.x - a.x) / (z.x - a.x)
            ELSE coalesce(a.prediction, z.prediction) END AS isotonic
        FROM {table} r ASOF LEFT JOIN knots a ON r.x >= a.x ASOF LEFT JOIN knots z ON r.x <= z.x)"""


def baskets(table: str, text_column: str, condition: str, group_key: str = "0") -> str:
    """Build a subquery of distinct ``words`` lists per group ``g``, with ``weight`` and the group total ``baskets``."""
    return f"""(
        SELECT *, sum(weight) OVER (PARTITION BY g)::BIGINT AS baskets
        FROM (SELECT {group_key} AS g, list_sort(list_distinct(string_split({text_column}, ' '))) AS words, count(*) AS weight
              FROM {table} WHERE {text_column} {condition} GROUP BY ALL))"""


def itemsets(baskets_sql: str, min_support_pct: int, max_size: int = 1000) -> str:
    """Build a subquery that mines frequent itemsets per group ``g``.

    Each row has ``items`` found in at least ``min_support_pct`` percent of the group's ``baskets``, along with
    ``freq`` and the ``itemset`` text.
    """
    return f"""(
        WITH RECURSIVE b AS MATERIALIZED {baskets_sql},
        sets AS (
            SELECT DISTINCT g, []::VARCHAR[] AS items, baskets AS freq, baskets FROM b
            UNION ALL
            SELECT g, list_append(items, word), sum(weight)::BIGINT, baskets
            FROM (SELECT s.g, s.items, s.baskets, b.weight, unnest(b.words) AS word
                  FROM sets s JOIN b ON s.g IS NOT DISTINCT FROM b.g AND list_has_all(b.words, s.items)
                  WHERE len(s.items) < {max_size})
            WHERE len(items) = 0 OR word > items[-1]
            GROUP BY g, items, word, baskets HAVING sum(weight) * 100 >= baskets * {min_support_pct})
        SELECT *, array_to_string(items, ' ') AS itemset FROM sets WHERE len(items) > 0)"""


def top_word(baskets_sql: str, min_support_pct: int) -> str:
    """Build a subquery for the top ``pattern``, its ``freq`` and the report ``message`` per non-empty group ``g``."""
    return f"""(
        SELECT g, baskets,
            CASE WHEN n * 100 >= baskets * {min_support_pct} THEN word END AS pattern,
            CASE WHEN pattern IS NOT NULL THEN n END AS freq,
            coalesce('Top Pattern: ' || pattern || ' (Freq: ' || freq || ')', 'No significant patterns found')
                AS message
        FROM (SELECT g, baskets, word, sum(weight)::BIGINT AS n
              FROM (SELECT *, unnest(words) AS word FROM {baskets_sql}) GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY g ORDER BY n DESC, word) = 1)"""


LISTINGS = with_measures("app_listings")
UPDATES = with_measures("(SELECT DISTINCT * FROM listing_updates)")
IS_USABLE = "isfinite(x) AND isfinite(y)"
USABLE_LISTINGS = f"(SELECT * FROM {LISTINGS} WHERE {IS_USABLE})"
LINE_AGGREGATES = (
    f"count(x) AS n, {slope()} AS slope, avg(y) - slope * avg(x) AS intercept"
)
CATALOG_LINE = f"(SELECT {LINE_AGGREGATES} FROM {USABLE_LISTINGS} HAVING n > 0)"
NAME_BASKETS = baskets("app_listings", "developer", "<> ''")
PRICE_BASKETS = baskets("app_listings", "pricing_hint", "IS NOT NULL")
NO_BASKETS_MESSAGE = "'Insufficient data for pattern mining'"
