"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from shelfscope.jobs import JOBS
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.sinks import BatchTable, PartitionedLog
from tests import brute_force, odd_tables
from tests.brute_force import Upload
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    read_table_rows,
    collect_tuples,
    write_table,
)
from tests.test_jobs_against_sql import EXPECTED

SOURCES = {
    "stream_current_listings": "listing_updates",
    "stream_daily_profile": "listing_updates",
    "stream_pricing_itemsets": "listing_updates",
    "stream_ridge": "listing_updates",
    "stream_model_error": "listing_updates",
    "stream_scaling_metrics": "fit_timings",
}


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Append rows to a source table and run a job. With ``inject_failure``, fail right after the job's first write."""

    def fail_after(write_fn):
        def write_and_fail(*args):
            write_fn(*args)
            raise RuntimeError("made-up stop")

        return write_and_fail

    def append_and_run(job_name, table, rows, inject_failure=False):
        write_table(tmp_path / "data", table, rows)
        if inject_failure:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up stop"
            ):
                patch.setattr(KeyedTable, "upsert", fail_after(KeyedTable.upsert))
                patch.setattr(BatchTable, "append", fail_after(BatchTable.append))
                JOBS[job_name](spark, f"{tmp_path}/data", f"{tmp_path}/base")
            return None
        return JOBS[job_name](spark, f"{tmp_path}/data", f"{tmp_path}/base")

    return append_and_run


def feed_three_batches_with_restart(feed, job_name, table):
    rows = random.Random(job_name).sample(
        odd_tables.TABLES[table], len(odd_tables.TABLES[table])
    )
    feed(job_name, table, rows[0::3])
    feed(job_name, table, rows[1::3], inject_failure=True)
    return feed(job_name, table, rows[2::3])


def update(update_id, day=1, month=1, **overrides):
    timestamp = datetime(2025, month, day)
    return {
        "update_id": update_id,
        "app_id": update_id,
        "crawled_at": timestamp,
        "received_at": timestamp,
        **overrides,
    }


@pytest.mark.parametrize("name", SOURCES)
def test_result_is_independent_of_batching_arrival_order_and_restarts(
    feed, odd_dir, tmp_path, name
):
    write_table(tmp_path / "data", "app_listings", odd_tables.TABLES["app_listings"])

    assert_matches_sql(
        feed_three_batches_with_restart(feed, name, SOURCES[name]),
        EXPECTED[name],
        odd_dir,
    )


def expected_ingest_ledger(data_dir):
    return [
        (
            file.upload_id,
            "loaded" if file.loads else file.status,
            len(file.records),
            len(brute_force.filter_usable(file.records)),
        )
        for file in map(Upload.read, read_table_rows(data_dir, "uploads"))
    ]


def test_every_upload_is_loaded_or_rejected(spark, data_dir):
    assert_same_rows(
        collect_tuples(JOBS["stream_upload_ingest"](spark, data_dir)),
        expected_ingest_ledger(data_dir),
    )


def test_uploads_are_ingested_exactly_once_across_restarts(
    spark, feed, odd_dir, tmp_path
):
    ledger = feed_three_batches_with_restart(feed, "stream_upload_ingest", "uploads")

    expected = expected_ingest_ledger(odd_dir)
    assert_same_rows(collect_tuples(ledger), expected)
    rejected = spark.read.parquet(
        f"{tmp_path}/base/quarantine/rejected_uploads"
    ).filter("reason is not null")
    assert rejected.count() == sum(status != "loaded" for _, status, _, _ in expected)


def test_stream_leaves_session_config_unchanged(spark, odd_dir):
    original_conf = spark.conf.getAll

    JOBS["stream_ridge"](spark, odd_dir)

    assert spark.conf.getAll == original_conf


def test_infrequent_itemsets_are_dropped_and_newly_frequent_ones_include_prior_counts(
    feed,
):
    def run_batch(first_id, hints, month=1):
        rows = [
            update(first_id + index, month=month, pricing_hint=hint)
            for index, hint in enumerate(hints)
        ]
        return sorted(
            collect_tuples(feed("stream_pricing_itemsets", "listing_updates", rows))
        )

    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    assert run_batch(0, ["old", "old", "new", "a", "b", "c"]) == [
        (january, "old", 2, 6)
    ]
    assert run_batch(10, list("defgh")) == []
    assert run_batch(20, ["other"], month=2) == [(february, "other", 1, 1)]
    assert run_batch(30, ["new", "new"]) == [
        (january, "new", 3, 13),
        (february, "other", 1, 1),
    ]


def test_saved_models_are_reused_after_catalog_changes(feed, tmp_path):
    listing = {"app_id": 1, "crawled_at": datetime(2025, 1, 1), "reviews_count": "1"}
    write_table(tmp_path / "data", "app_listings", [listing | {"rating": "4"}])
    feed(
        "stream_model_error",
        "listing_updates",
        [update(1, day=6, rating="3", reviews_count="9")],
    )
    write_table(
        tmp_path / "data", "app_listings", [listing | {"app_id": 2, "rating": "1"}]
    )

    errors = feed(
        "stream_model_error",
        "listing_updates",
        [update(2, day=19, rating="2", reviews_count="0")],
    )

    assert sorted(collect_tuples(errors)) == [
        (date(2025, 1, 6), 1, 1.0, 1.0),
        (date(2025, 1, 13), 1, 2.0, 2.0),
    ]


def test_online_kmeans_updates_centroids_with_half_life_decay(feed, tmp_path):
    catalog = [
        {
            "app_id": index,
            "crawled_at": datetime(2025, 1, 1),
            "rating": "2",
            "reviews_count": count,
        }
        for index, count in enumerate(["0"] * 4 + ["1000"] * 4 + ["9000"] * 4)
    ]
    write_table(tmp_path / "data", "app_listings", catalog)
    after_30_days = [
        update(update_id, day=31, rating="4", reviews_count="100")
        for update_id in (1, 2, 2)
    ]
    after_60_days = [
        update(update_id, day=2, month=3, rating="5", reviews_count="150")
        for update_id in (3, 4)
    ]
    ignored_updates = [
        update(5, rating="1", reviews_count="1", is_removed=True),
        update(6, rating="?", reviews_count="1"),
    ]

    feed("stream_online_kmeans", "listing_updates", after_30_days + ignored_updates)
    feed(
        "stream_online_kmeans",
        "listing_updates",
        after_60_days + after_30_days,
        inject_failure=True,
    )
    late_update = update(
        7, rating="4", reviews_count="2020", received_at=datetime(2025, 4, 1)
    )
    centroid_history = feed("stream_online_kmeans", "listing_updates", [late_update])

    assert sorted(
        collect_tuples(
            centroid_history.filter("cluster = 0 and step < 3").drop("cluster")
        )
    ) == [
        (0, 2.0, 0.0, 4.0, date(2025, 1, 1), 0),
        (1, 3.0, 50.0, 4.0, date(2025, 1, 31), 2),
        (2, 4.0, 100.0, 4.0, date(2025, 3, 2), 4),
    ]
    after_late_update = centroid_history.filter("step = 3").select(
        "center_reviews", "updates"
    )
    assert sorted(collect_tuples(after_late_update)) == [(100, 4), (1204, 1), (9000, 0)]


def test_online_kmeans_processes_each_usable_update_exactly_once(spark, data_dir):
    updates_by_id = {
        row["update_id"]: row
        for row in read_table_rows(data_dir, "listing_updates")
        if not row["is_removed"]
    }

    centroid_history = JOBS["stream_online_kmeans"](spark, data_dir).collect()

    last_step = max((row.step for row in centroid_history), default=None)
    assert sum(row.updates for row in centroid_history if row.step == last_step) == len(
        brute_force.filter_usable(updates_by_id.values())
    )


def test_online_kmeans_is_independent_of_batching_for_ordered_input(
    spark, feed, sample_dir, tmp_path
):
    write_table(
        tmp_path / "data", "app_listings", read_table_rows(sample_dir, "app_listings")
    )
    rows = sorted(
        read_table_rows(sample_dir, "listing_updates"),
        key=lambda row: row["received_at"],
    )

    for start, end in ((0, 5), (5, len(rows) * 2 // 5), (len(rows) * 2 // 5, None)):
        centroid_history = feed(
            "stream_online_kmeans", "listing_updates", rows[start:end]
        )

    assert centroid_history.select("step").distinct().count() > 4
    assert_same_rows(
        collect_tuples(centroid_history),
        collect_tuples(JOBS["stream_online_kmeans"](spark, sample_dir)),
    )


def test_partitioned_log_prunes_partitions_not_in_current_batch(spark, tmp_path):
    log = PartitionedLog(spark, f"{tmp_path}/log", "id bigint")

    def make_batch(*rows):
        return make_df(spark, f"id bigint, {log.PART} int", rows)

    for batch_id, batch in enumerate(
        [
            make_batch((1, 10), (2, 20)),
            make_batch((3, 20), (4, 30)),
            make_batch((5, 20)),
        ]
    ):
        log.append(batch, batch_id)
    history_df = log.read_earlier(make_batch((5, 20), (6, 40)), batch_id=2)

    assert sorted(collect_tuples(history_df)) == [(2,), (3,)]
    assert all(f"{log.PART}=20/" in path for path in history_df.inputFiles())


def test_stream_does_not_use_state_store(spark, odd_dir, tmp_path):
    JOBS["stream_daily_profile"](spark, odd_dir, str(tmp_path))

    assert (tmp_path / "state/daily_profile/progress/offsets").exists()
    assert not (tmp_path / "state/daily_profile/progress/state").exists()
