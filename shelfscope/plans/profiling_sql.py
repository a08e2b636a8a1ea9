"""DuckDB reference queries for the profiling jobs."""

from shelfscope.plans.common_sql import IS_USABLE, LISTINGS, parse_number, rating_range

_COLUMNS = """(
    SELECT column_name, column_type = 'VARCHAR' AS is_string,
        regexp_matches(column_type, 'INT$|INTEGER|FLOAT|DOUBLE|DECIMAL') AS is_numeric
    FROM (DESCRIBE app_listings))"""

DATASET_SUMMARY = f"""
WITH figures AS (
    SELECT count(*) AS total_rows, {rating_range()},
        (SELECT CASE WHEN bool_and(is_numeric) THEN 'Numeric' WHEN bool_or(is_numeric) THEN 'Numeric & Text'
                ELSE 'Text' END FROM {_COLUMNS}) AS data_types,
        (SELECT count(*) + 2 FROM {_COLUMNS}) AS total_columns
    FROM {LISTINGS})
SELECT unnest([1, 2, 3, 4, 5]) AS position,
    unnest(['Data Types', 'Min Rating', 'Max Rating', 'Total Rows', 'Total Columns']) AS metric,
    unnest([data_types, printf('%.1f', min_rating), printf('%.1f', max_rating), printf('%,d', total_rows),
            total_columns::VARCHAR]) AS value
FROM figures"""

COLUMN_PROFILE = f"""
WITH cells AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM app_listings) ON COLUMNS(*) INTO NAME column_name VALUE cell)
SELECT column_name, CASE WHEN is_numeric THEN 'Numeric' ELSE 'Text' END AS type_class,
    (SELECT count(*) FROM app_listings) - count(cell) AS nulls,
    count(DISTINCT cell) AS distinct_values,
    CASE WHEN is_string THEN count(*) FILTER (cell = '') END AS empties,
    CASE WHEN is_string THEN count(*) FILTER (isfinite({parse_number("cell")})) END AS numbers,
    CASE WHEN is_string THEN max(length(cell))::INT END AS max_length
FROM {_COLUMNS} LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_numeric, is_string"""

COERCION_FAILURES = rf"""
WITH cells AS (
    SELECT app_id, 'rating' AS column_name, rating AS raw_value, y AS parsed FROM {LISTINGS}
    UNION ALL
    SELECT app_id, 'reviews_count', reviews_count, x FROM {LISTINGS})
SELECT column_name, raw_value,
    CASE WHEN regexp_full_match(raw_value, '[\x00-\x20]*') THEN 'blank' WHEN isnan(parsed) THEN 'nan'
         WHEN isinf(parsed) THEN 'infinite' ELSE 'unparsable' END AS reason,
    count(*) AS occurrences, min(app_id) AS example_app_id
FROM cells WHERE raw_value IS NOT NULL AND NOT coalesce(isfinite(parsed), false) GROUP BY ALL"""

CLEANING_FUNNEL = f"""
SELECT category, count(*) AS total_rows,
    count(*) FILTER (NOT isnan(x) AND NOT isnan(y)) AS complete_rows,
    count(*) FILTER ({IS_USABLE}) AS usable_rows,
    count(*) FILTER (isfinite(y) AND y > 0) AS rated_rows,
    count(*) FILTER (developer <> '') AS developer_baskets,
    count(pricing_hint) AS pricing_baskets
FROM {LISTINGS} GROUP BY category"""

DEVELOPER_PROFILE = f"""
SELECT developer_id, count(*) AS total_rows, count(DISTINCT app_id) AS apps, {rating_range()},
    median(x) FILTER (isfinite(x)) AS median_reviews
FROM {LISTINGS} GROUP BY developer_id"""
