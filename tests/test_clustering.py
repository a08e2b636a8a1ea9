"""K-means can converge to different local optima, so these tests check invariants that hold for any valid solution."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from shelfscope.operators import kmeans_steps
from shelfscope.operators.kmeans import (
    assign_clusters,
    compare_cluster_counts,
    fit_kmeans,
    fit_kmeans_from_fixed_start,
)
from shelfscope.operators.training import assemble_features
from shelfscope.plans import clustering
from tests import brute_force
from tests.helpers import assert_same_rows, make_df, read_table_rows, collect_tuples

XY_SCHEMA = "x double, y double"


def assert_converged(rows, xy, k=3, scale=1.0):
    """Assert that ``rows`` hold distinct, sorted, converged centers with the correct cluster sizes and costs."""
    rows = sorted(rows, key=lambda row: row.cluster)
    centers = [(row.center_reviews, row.center_rating) for row in rows]
    assert [row.cluster for row in rows] == list(
        range(min(k, len(np.unique(xy + 0.0, axis=0))))
    )
    assert centers == sorted(set(centers))
    if rows:
        labels, distances = brute_force.assign_points(xy, centers, scale)
        assert [row.listings for row in rows] == np.bincount(labels).tolist()
        assert min(row.listings for row in rows) > 0
        assert [row.cost for row in rows] == pytest.approx(
            np.bincount(labels, distances)
        )
        assert brute_force.cost_after_one_iteration(
            xy, centers, scale
        ) >= distances.sum() * (1 - 1e-9)


@pytest.fixture
def listings(data_dir):
    return read_table_rows(data_dir, "app_listings")


def test_kmeans_converges(spark, data_dir, listings):
    assert_converged(
        clustering.kmeans_centers(spark, data_dir).collect(),
        brute_force.points(listings),
    )


def test_standardized_kmeans_converges(spark, data_dir, listings):
    xy = brute_force.points(listings)
    stddevs = xy.std(axis=0) if len(xy) else 1
    assert_converged(
        clustering.kmeans_standardized(spark, data_dir).collect(), xy, scale=stddevs
    )


@pytest.mark.parametrize("task_rows", [None, 40])
def test_kmeans_converges_per_category(spark, data_dir, listings, limits, task_rows):
    limits(rows=task_rows)
    centers_by_category = brute_force.group_by(
        clustering.kmeans_by_category(spark, data_dir).collect(), "category"
    )

    for category, group_rows in brute_force.group_by(listings, "category").items():
        assert_converged(
            centers_by_category.pop(category, []), brute_force.points(group_rows)
        )
    assert not centers_by_category


@pytest.mark.parametrize(
    "job", [clustering.kmeans_centers, clustering.kmeans_standardized]
)
def test_centers_do_not_depend_on_task_row_limit(spark, sample_dir, limits, job):
    single_task_rows = collect_tuples(job(spark, sample_dir))
    limits(rows=40)

    assert_same_rows(collect_tuples(job(spark, sample_dir)), single_task_rows)


def test_single_task_and_distributed_fits_reach_same_local_optimum(spark, limits):
    df = make_df(spark, XY_SCHEMA, np.random.default_rng(2).random((120, 2)).tolist())

    def fit_models():
        return collect_tuples(
            compare_cluster_counts(df, ["x", "y"], [2, 5])
            .selectExpr("*", "center[0]")
            .drop("center")
        )

    single_task_rows = fit_models()
    limits(rows=40)
    assert_same_rows(fit_models(), single_task_rows)


def test_silhouette_scores_match_pairwise_computation(spark, data_dir, listings):
    xy = brute_force.points(listings)
    models = brute_force.group_by(
        clustering.kmeans_choose_k(spark, data_dir).orderBy("cluster").collect(), "k"
    )
    unique_points, weights = np.unique(xy, axis=0, return_counts=True)
    pair_distances = ((unique_points[:, None] - unique_points[None]) ** 2).sum(axis=2)

    assert sorted(models) == [k for k in range(2, 9) if k <= len(unique_points)]
    for k, rows in models.items():
        assert_converged(rows, xy, k)
        labels, _ = brute_force.assign_points(
            unique_points, [(row.center_reviews, row.center_rating) for row in rows]
        )
        membership = (labels[:, None] == np.arange(k)) * weights[:, None]
        distance_sums = pair_distances @ membership
        sizes = membership.sum(axis=0)
        is_member = membership > 0
        intra_dist = distance_sums[is_member] / np.maximum(sizes[labels] - 1, 1)
        inter_dist = np.where(is_member, np.inf, distance_sums / sizes).min(axis=1)
        scores = np.where(
            sizes[labels] > 1,
            (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
            0,
        )
        assert [row.silhouette for row in rows] == pytest.approx(
            scores @ membership / sizes
        )


def test_assignments_label_all_usable_rows_and_overwrite_output(
    spark, data_dir, listings, tmp_path
):
    clustering.cluster_assignments(spark, data_dir, str(tmp_path))
    assignments_df = clustering.cluster_assignments(spark, data_dir, str(tmp_path))

    centers_df = spark.read.parquet(f"{tmp_path}/models/listing_centers")
    centers = [row.center for row in centers_df.orderBy("cluster").collect()]
    xy = brute_force.points(listings)
    labels = brute_force.assign_points(xy, centers)[0].tolist() if centers else []
    expected = [
        (row["app_id"], y, x, label, *centers[label][::-1])
        for row, (x, y), label in zip(
            brute_force.filter_usable(listings), xy.tolist(), labels, strict=True
        )
    ]
    assert_same_rows(collect_tuples(assignments_df), expected, tolerance=0)


@pytest.mark.parametrize("task_rows", [None, 30])
def test_centers_match_mllib_on_well_separated_clusters(spark, limits, task_rows):
    limits(rows=task_rows)
    blobs = (
        np.random.default_rng(0).normal(size=(3, 80, 3))
        + 1000 * np.arange(3)[:, None, None]
    )
    df = make_df(spark, f"{XY_SCHEMA}, z double", blobs.reshape(-1, 3).tolist())

    centers = [
        row.center
        for row in fit_kmeans(df, ["x", "y", "z"]).orderBy("cluster").collect()
    ]

    mllib_centers = (
        KMeans(k=3, seed=1).fit(assemble_features(df, ["x", "y", "z"])).clusterCenters()
    )
    assert np.array(centers) == pytest.approx(blobs.mean(axis=1))
    assert np.array(centers) == pytest.approx(
        np.array(sorted(map(tuple, mllib_centers)))
    )


def test_centers_do_not_depend_on_partitioning(spark):
    df = make_df(spark, XY_SCHEMA, np.random.default_rng(1).random((500, 2)).tolist())

    models = [
        fit_kmeans(df.repartition(partitions), ["x", "y"]).orderBy("cluster").collect()
        for partitions in (1, 7)
    ]

    assert models[0] == models[1]


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    df = make_df(
        spark,
        XY_SCHEMA,
        [(1.0, 1.0), (1.0, 1.0), (2.0, 2.0), (float("inf"), 1.0), (None, 1.0)],
    )

    model = fit_kmeans(df, ["x", "y"])

    assert sorted(collect_tuples(model)) == [
        (0, [1.0, 1.0], 2, 0.0),
        (1, [2.0, 2.0], 1, 0.0),
    ]
    assert [
        row.cluster for row in assign_clusters(df, model, ["x", "y"]).collect()
    ] == [0, 0, 1, None, None]
    scores_df = compare_cluster_counts(df, ["x", "y"], [2, 3]).select(
        "k", "cluster", "silhouette"
    )
    assert sorted(collect_tuples(scores_df)) == [(2, 0, 1.0), (2, 1, 0.0)]


@pytest.mark.parametrize("task_rows", [None, 10])
def test_identical_initial_centers_assign_all_rows_to_first_cluster(
    spark, limits, task_rows
):
    limits(rows=task_rows)
    df = make_df(spark, XY_SCHEMA, [(0.1, y / 7) for y in range(50)] * 3)

    model = fit_kmeans_from_fixed_start(df, ["x", "y"]).orderBy("cluster").collect()

    assert [row.size for row in model] == [150, 0, 0]
    assert [row.cost for row in model][1:] == [0.0, 0.0]


def test_empty_clusters_are_reinitialized():
    points = np.array([[0.0], [1.0], [10.0], [11.0], [30.0]])
    scale = np.ones(1)
    initial_centers = np.array([[-50.0], [5.0], [99.0]])

    clusters = kmeans_steps.run_lloyd(
        points,
        np.ones(5),
        initial_centers,
        scale,
        kmeans_steps.make_convergence_rule(3, scale, 1e-9),
    )

    assert clusters.center.ravel().tolist() == [0.5, 10.5, 30.0]


def test_center_converges_to_origin_without_rounding_error():
    points = np.array([[0.0], [50.0]])
    scale = np.ones(1)
    rule = kmeans_steps.make_convergence_rule(2, scale, 1e-9)

    clusters = kmeans_steps.run_lloyd(
        np.vstack([points, [[51.0]]]), np.full(3, 3.0), points + 0.1, scale, rule
    )

    assert clusters.center[0, 0] == 0.0
