"""DuckDB reference queries for the timing jobs."""

_TIMINGS = """(
    SELECT *, CASE WHEN isfinite(elapsed_s) THEN elapsed_s END AS seconds FROM (SELECT DISTINCT * FROM fit_timings))"""

SCALING_METRICS = f"""
SELECT *,
    first_value(median_s) OVER (PARTITION BY run_id ORDER BY step_no, cores) / nullif(median_s, 0) AS speedup,
    speedup / nullif(cores, 0) AS efficiency
FROM (SELECT run_id, step_no, cores, count(seconds) AS samples, median(seconds) AS median_s
      FROM {_TIMINGS} GROUP BY ALL)"""

PERFORMANCE_TABLE = f"""
SELECT workload, cores, samples, printf('%.3f', time) AS time_text, printf('%.2fx', speedup) AS speedup_text,
    printf('%.1f%%', speedup / cores * 100) AS efficiency_text
FROM (SELECT *, first_value(time) OVER (PARTITION BY workload ORDER BY cores) / nullif(time, 0) AS speedup
      FROM (SELECT workload, cores, count(*) AS samples, median(seconds) AS time
            FROM {_TIMINGS} WHERE cores > 0 AND seconds IS NOT NULL GROUP BY ALL))"""

SERIAL_FRACTIONS = f"""
SELECT run_id, count(*)::INT AS points, regr_intercept(time, 1 / cores) AS serial_s,
    regr_slope(time, 1 / cores) AS parallel_s,
    CASE WHEN serial_s + parallel_s > 1e-6 THEN serial_s / (serial_s + parallel_s) END AS serial_fraction
FROM (SELECT run_id, cores, median(seconds) AS time
      FROM {_TIMINGS} WHERE cores > 0 AND seconds IS NOT NULL GROUP BY ALL)
GROUP BY run_id HAVING points >= 2"""

WEEKLY_TREND = f"""
SELECT *, lag(median_s) OVER (PARTITION BY workload, cores ORDER BY week) AS previous_median_s,
    median_s / nullif(previous_median_s, 0) AS slowdown
FROM (SELECT workload, cores, date_trunc('week', finished_at)::DATE AS week, count(*) AS samples,
          median(seconds) AS median_s
      FROM {_TIMINGS} WHERE seconds IS NOT NULL GROUP BY ALL)"""
