"""Tests for physical plan properties that keep the jobs fast on large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from shelfscope.jobs import JOBS
from shelfscope.operators.groups import join_group_values_adaptive
from shelfscope.operators.in_task import apply_per_group
from shelfscope.operators.ordered import SLICE_COLUMN, add_running_sums, slice_in_order
from shelfscope.operators.versions import latest_per_key
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.uploads import parse_files
from tests.helpers import make_df, collect_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def settings(spark):
    overrides = {}

    def set_conf(values):
        overrides.update(values)
        for key, value in values.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overrides:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("coerce_measures", "app_id rating reviews_count", 0),
        ("word_baskets", "app_id developer pricing_hint", 0),
        ("scan_csv", "file_name line_no raw_line", 0),
        ("scan_json_lines", "file_name line_no raw_line", 0),
        ("describe_dataset", "rating", 1),
        ("ridge_regression", "rating reviews_count", 1),
        ("ridge_cross_validation", "app_id rating reviews_count", 1),
        ("ridge_by_developer", "developer_id rating reviews_count", 1),
        ("approx_measure_quantiles", "category rating reviews_count", 1),
        ("developer_top_pattern", "developer", 3),
        ("infer_upload_schemas", "upload_id file_path file_text", 2),
        ("describe_uploads", "upload_id file_path file_text", 3),
    ],
)
def test_plan_has_single_pruned_scan_expected_shuffles_and_no_python_udfs(
    spark, sample_dir, plan_of, name, columns, shuffles
):
    plan = plan_of(JOBS[name](spark, sample_dir))

    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) <= set(columns.split())
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(
    ("name", "column", "fits_models"),
    [
        ("load_uploads", "file_text", False),
        ("upload_analysis", "file_text", True),
        ("serve_requests", "file_text", True),
        ("ingest_exports", "raw_line", False),
        ("infer_json_schema", "raw_line", False),
    ],
)
def test_raw_text_is_scanned_once_and_parsed_in_jvm(
    spark, odd_dir, settings, name, column, fits_models
):
    settings(
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    first_execution_id = status_store.executionsList().last().executionId() + 1

    JOBS[name](spark, odd_dir).collect()

    listener_bus.waitUntilEmpty()
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(
            first_execution_id, status_store.executionsList().last().executionId() + 1
        )
    )
    plans = [
        execution.get().physicalPlanDescription().split("== Initial Plan")[0]
        for execution in executions
        if execution.isDefined()
    ]
    assert len(re.findall(rf"FileScan.*ReadSchema.*{column}", "\n".join(plans))) == 1
    assert fits_models or not re.search("Python|Arrow", "".join(plans))


@pytest.mark.parametrize(
    ("broadcast_bytes", "join"), [(None, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_group_values_are_broadcast_only_below_size_threshold(
    spark, limits, plan_of, broadcast_bytes, join
):
    limits(broadcast_bytes=broadcast_bytes)

    assert join in plan_of(
        join_group_values_adaptive(
            spark.range(1000), spark.range(50).withColumn("fact", F.lit(1)), ["id"]
        )
    )


def test_skew_join_splits_hot_null_key_above_broadcast_threshold(
    spark, limits, settings, plan_of
):
    limits(broadcast_bytes=0)
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40",
        }
    )
    skewed_df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    joined = join_group_values_adaptive(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )

    assert sum(row["count"] == 30_000 for row in joined.collect()) == 30_000
    assert "skew=true" in plan_of(joined)


def test_latest_per_key_applies_partial_group_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        latest_per_key(
            spark.range(1000).withColumn("key", F.col("id") % 3), ["key"], ["id"]
        )
    )

    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_running_sum_splits_large_groups_across_tasks(spark, limits):
    limits(rows=100)
    sliced = slice_in_order(
        spark.range(1000).withColumn("key", F.when(F.col("id") % 10 == 0, 1)),
        ["key"],
        "id",
    )

    running_counts = add_running_sums(
        sliced, ["key"], "id", {"so_far": F.lit(1)}
    ).collect()

    assert sliced.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0] < 150
    assert all(
        row.so_far == (row.id // 10 + 1 if row.key else row.id - row.id // 10)
        for row in running_counts
    )


def test_apply_per_group_preserves_groups_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    group_sizes = {
        (None, 1): 7,
        (None, None): 1,
        ("", 2**62 + 1): 30,
        ("", 2**62): 14,
        ("a", None): 3,
    }
    df = make_df(
        spark,
        "a string, b bigint, v int",
        [(*key, v) for key, size in group_sizes.items() for v in range(size)],
    )

    counts = apply_per_group(
        df, ["a", "b"], ["v"], lambda group: {"size": [len(group["v"])]}, "size int"
    )

    assert sorted(collect_tuples(counts), key=repr) == sorted(
        ((*key, size) for key, size in group_sizes.items()), key=repr
    )


def test_only_large_uploads_are_split_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files = [
        (num_records, "a.csv", "rating,reviews_count\n" + "4.5,1000\n" * num_records)
        for num_records in (100, 150_000)
    ]

    parsed = parse_files(
        make_df(spark, "upload_id bigint, file_path string, file_text string", files)
    )

    record_partitions = parsed.filter("is_record").select(
        "upload_id", F.spark_partition_id().alias("task")
    )
    partition_stats = record_partitions.groupBy("upload_id").agg(
        F.count("*"), F.count_distinct("task")
    )
    assert sorted(collect_tuples(partition_stats)) == [
        (100, 100, 1),
        (150_000, 150_000, 4),
    ]


@pytest.mark.parametrize("broadcast_bytes", [None, 0])
def test_keyed_table_compacts_deltas_above_broadcast_threshold(
    spark, limits, plan_of, tmp_path, broadcast_bytes
):
    limits(broadcast_bytes=broadcast_bytes)
    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    table.upsert(spark.range(3).withColumn("value", F.lit(0)))
    table.upsert(spark.range(2, 4).withColumn("value", F.lit(1)))

    assert sorted(collect_tuples(table.read())) == [(0, 0), (1, 0), (2, 1), (3, 1)]
    assert ("LeftAnti" in plan_of(table.read())) == (broadcast_bytes is None)
