"""Tests that every job expressible in SQL matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfscope.jobs import JOBS
from shelfscope.plans import (
    analyses_sql,
    catalog_sql,
    clustering_sql,
    exports_sql,
    mining_sql,
    profiling_sql,
    regression_sql,
    timings_sql,
    updates_sql,
    uploads_sql,
)
from shelfscope.streaming import listings_sql, models_sql
from tests.helpers import assert_matches_sql

EXPECTED = {
    "category_analysis": analyses_sql.CATEGORY_ANALYSIS,
    "analyze_any_table": analyses_sql.PART_ANALYSIS,
    "land_catalog_csv": catalog_sql.LANDED_CATALOG,
    "coerce_measures": catalog_sql.COERCED_MEASURES,
    "rated_listings": catalog_sql.RATED_LISTINGS,
    "training_set": catalog_sql.TRAINING_SET,
    "word_baskets": catalog_sql.WORD_BASKETS,
    "describe_dataset": profiling_sql.DATASET_SUMMARY,
    "column_profile": profiling_sql.COLUMN_PROFILE,
    "coercion_failures": profiling_sql.COERCION_FAILURES,
    "cleaning_funnel": profiling_sql.CLEANING_FUNNEL,
    "developer_profile": profiling_sql.DEVELOPER_PROFILE,
    "stage_uploads": uploads_sql.STAGED_UPLOADS,
    "input_size": exports_sql.SIZE_BY_FILE_TYPE,
    "merge_listing_updates": updates_sql.MERGED_CATALOG,
    "monthly_snapshot_trend": updates_sql.MONTHLY_SNAPSHOTS,
    "ridge_regression": regression_sql.RATING_LINE,
    "linear_regression": regression_sql.RATING_LINE_WITH_ERROR,
    "ridge_predict": regression_sql.LINE_PREDICTIONS,
    "ridge_by_developer": regression_sql.DEVELOPER_LINES,
    "ridge_cross_validation": regression_sql.PENALTY_SCORES,
    "isotonic_fit": regression_sql.RATING_CURVE,
    "isotonic_rmse": regression_sql.CURVE_ERROR,
    "isotonic_predict": regression_sql.CURVE_PREDICTIONS,
    "isotonic_by_category": regression_sql.CATEGORY_CURVES,
    "model_comparison": regression_sql.MODEL_ERRORS,
    "rating_outliers": regression_sql.RATING_OUTLIERS,
    "developer_top_pattern": mining_sql.TOP_NAME_PATTERN,
    "developer_itemsets": mining_sql.NAME_ITEMSETS,
    "top_developer_itemsets": mining_sql.TOP_NAME_ITEMSETS,
    "closed_developer_itemsets": mining_sql.CLOSED_NAME_ITEMSETS,
    "developer_rules": mining_sql.NAME_RULES,
    "pricing_top_pattern": mining_sql.TOP_PRICE_PATTERN,
    "pricing_itemsets": mining_sql.PRICE_ITEMSETS,
    "pricing_itemsets_by_category": mining_sql.CATEGORY_PRICE_ITEMSETS,
    "pricing_pattern_ratings": mining_sql.PRICE_PATTERN_RATINGS,
    "pricing_pattern_shift": mining_sql.PRICE_PATTERN_SHIFT,
    "description_itemsets": mining_sql.DESCRIPTION_ITEMSETS,
    "kmeans_repeatable": clustering_sql.REPEATABLE_SEGMENTS,
    "cluster_pricing_patterns": clustering_sql.SEGMENT_PRICE_PATTERNS,
    "cluster_migration": clustering_sql.SEGMENT_MIGRATION,
    "scaling_metrics": timings_sql.SCALING_METRICS,
    "performance_report": timings_sql.PERFORMANCE_TABLE,
    "serial_fraction_fit": timings_sql.SERIAL_FRACTIONS,
    "weekly_timing_trend": timings_sql.WEEKLY_TREND,
    "stream_current_listings": listings_sql.CURRENT_LISTINGS,
    "stream_daily_profile": listings_sql.DAILY_PROFILE,
    "stream_pricing_itemsets": listings_sql.MONTHLY_PRICE_ITEMSETS,
    "stream_ridge": models_sql.CATEGORY_LINES,
    "stream_model_error": models_sql.WEEKLY_MODEL_ERRORS,
    "stream_scaling_metrics": timings_sql.SCALING_METRICS,
}

# One job per strategy for handling groups that are too large for a single task.
LARGE_GROUP_JOBS = [
    "developer_profile",
    "weekly_timing_trend",
    "pricing_pattern_ratings",
    "isotonic_by_category",
    "isotonic_predict",
    "pricing_itemsets_by_category",
    "description_itemsets",
    "kmeans_repeatable",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Return a future per selected test. Comparisons run concurrently because query planning dominates runtime."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(name, tables):
        assert_matches_sql(
            JOBS[name](spark, data_dirs[tables]), EXPECTED[name], data_dirs[tables]
        )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            test.name: pool.submit(compare, **test.callspec.params)
            for test in selected_tests
        }


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()


@pytest.mark.parametrize("name", LARGE_GROUP_JOBS)
def test_job_matches_sql_when_groups_exceed_task_row_limit(
    spark, sample_dir, limits, name
):
    limits(rows=20)
    assert_matches_sql(JOBS[name](spark, sample_dir), EXPECTED[name], sample_dir)
