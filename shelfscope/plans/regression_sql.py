"""DuckDB reference queries for the regression jobs."""

from shelfscope.plans.common_sql import (
    CATALOG_LINE,
    LINE_AGGREGATES,
    UPDATES,
    USABLE_LISTINGS,
    isotonic_curve,
    isotonic_error,
    with_isotonic_prediction,
    slope,
)

RATING_LINE = f"SELECT *, printf('Coeff: %.4f | Intercept: %.4f', slope, intercept) AS summary FROM {CATALOG_LINE}"

RATING_LINE_WITH_ERROR = f"""
SELECT n, slope, intercept, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM (SELECT x, y, line.* FROM (SELECT *, (SELECT fit FROM {CATALOG_LINE} fit) AS line FROM {USABLE_LISTINGS})) GROUP BY ALL"""

LINE_PREDICTIONS = f"""
SELECT update_id, app_id, CASE WHEN isfinite(x) THEN line.intercept + line.slope * x END AS prediction
FROM (SELECT *, (SELECT fit FROM {CATALOG_LINE} fit) AS line FROM {UPDATES})"""

DEVELOPER_LINES = f"""
SELECT l.*, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM (SELECT developer_id, {LINE_AGGREGATES} FROM {USABLE_LISTINGS} GROUP BY developer_id) l
JOIN {USABLE_LISTINGS} u ON l.developer_id IS NOT DISTINCT FROM u.developer_id GROUP BY ALL"""

PENALTY_SCORES = f"""
WITH folded AS (SELECT x, y, (app_id % 5 + 5) % 5 AS fold FROM {USABLE_LISTINGS}),
trials AS (SELECT fold, unnest([0, 0.01, 0.1, 1, 10]::DOUBLE[]) AS penalty FROM (SELECT DISTINCT fold FROM folded)),
lines AS (
    SELECT t.fold, penalty, {slope("penalty")} AS slope, avg(y) - slope * avg(x) AS intercept
    FROM trials t JOIN folded f ON t.fold <> f.fold GROUP BY t.fold, penalty),
scores AS (
    SELECT penalty, fold, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
    FROM lines JOIN folded USING (fold) GROUP BY ALL)
SELECT penalty, count(*)::INT AS folds, avg(rmse) AS mean_rmse, max(rmse) AS worst_rmse,
    row_number() OVER (ORDER BY round(mean_rmse, 13), penalty) = 1 AS is_best
FROM scores GROUP BY penalty"""

RATING_CURVE = (
    f"SELECT x AS reviews_num, n, prediction FROM {isotonic_curve(USABLE_LISTINGS)}"
)

CURVE_ERROR = f"SELECT n, rmse FROM {isotonic_error(USABLE_LISTINGS)}"

CURVE_PREDICTIONS = f"""
SELECT update_id, CASE WHEN isfinite(x) THEN x END AS reviews_num, isotonic AS prediction
FROM {with_isotonic_prediction(UPDATES, USABLE_LISTINGS)}"""

CATEGORY_CURVES = f"SELECT g AS category, x AS reviews_num, n, prediction FROM {isotonic_curve(USABLE_LISTINGS, 'category')}"

_TRAIN = f"(SELECT * FROM {USABLE_LISTINGS} WHERE app_id % 5 <> 0)"

MODEL_ERRORS = f"""
WITH scored AS (
    SELECT *, (SELECT fit FROM (SELECT {LINE_AGGREGATES}, avg(y) AS mean FROM {_TRAIN}) fit) AS line
    FROM {with_isotonic_prediction(USABLE_LISTINGS, _TRAIN)}),
errors AS (
    SELECT unnest(['mean', 'ridge', 'isotonic']) AS model,
        CASE WHEN app_id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
        y - unnest([line.mean, line.intercept + line.slope * x, isotonic]) AS error
    FROM scored WHERE line.n > 0)
SELECT model, split, count(*) AS n, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae FROM errors GROUP BY ALL"""

RATING_OUTLIERS = f"""
SELECT app_id, y AS rating_num, x AS reviews_num, prediction,
    CASE WHEN y > prediction THEN 'above' ELSE 'below' END AS direction
FROM {USABLE_LISTINGS} JOIN {isotonic_curve(USABLE_LISTINGS)} USING (x)
QUALIFY abs(y - prediction) > greatest(3 * sqrt(avg((y - prediction) ** 2) OVER ()), 1e-12)"""
