"""Tests for file I/O, output tables and workspace storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope.errors import StorageError, UnsupportedFormatError
from shelfscope.operators.profile import describe
from shelfscope.plans import updates, updates_sql
from shelfscope.sources.files import dataset_size, land_files, read_files
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.sinks import BatchTable, replace_table
from shelfscope.workspace import Workspace, shared_folder, temporary_table
from tests import odd_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    read_table_rows,
    collect_tuples,
    write_table,
)

KEYED_SCHEMA = "key string, version int, value string"
CELLS = st.none() | st.text(
    alphabet=" ,\"'#\t\r\n\\\x00a\u00a0\ufeff\u2028\U0001f680", max_size=5
)


@pytest.mark.parametrize("suffix", ["csv", "TXT", "json"])
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(pairs=st.lists(st.tuples(CELLS, CELLS), min_size=80, max_size=120))
def test_landed_files_round_trip(spark, tmp_path_factory, suffix, pairs):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    rows = [
        (first, 2**62 + index, timestamp, last)
        for index, (first, last) in enumerate([("first", "last"), *pairs])
    ]
    df = make_df(spark, "first string, id bigint, at timestamp_ntz, last string", rows)

    loaded = land_files(df, f"{tmp_path_factory.getbasetemp()}/landed.{suffix}")

    expected = (
        rows
        if suffix == "json"
        else [tuple(None if cell == "" else cell for cell in row) for row in rows]
    )
    assert_same_rows(collect_tuples(loaded), expected)


def test_read_files_detects_format_from_extension_and_infers_schema(spark, tmp_path):
    (tmp_path / "a.CSV").write_bytes(b'n,text\r\n1,"two\nlines, ""quoted"""\r\n')
    (tmp_path / "a.txt").write_text('n\ttext\n1\t"two\nlines, ""quoted"""\n')
    (tmp_path / "a.json").write_text('{"n": 1, "text": "two\\nlines, \\"quoted\\""}\n')
    (tmp_path / "a.dat").write_text("n;text\n1;a\n")

    for file_name in ("a.CSV", "a.txt", "a.json"):
        assert collect_tuples(read_files(spark, f"{tmp_path}/{file_name}")) == [
            (1, 'two\nlines, "quoted"')
        ]
    assert collect_tuples(
        read_files(spark, f"{tmp_path}/a.dat", file_type="csv", sep=";")
    ) == [(1, "a")]
    with pytest.raises(UnsupportedFormatError):
        read_files(spark, f"{tmp_path}/a.dat")


def test_dataset_size_sums_all_files_and_is_omitted_when_none_exist(spark, tmp_path):
    for file_name in ("a.csv", "b.csv"):
        (tmp_path / file_name).write_bytes(b"x" * 786_432)
    df = make_df(spark, "price decimal(5, 2), stars double", [(None, 0.0)])

    assert collect_tuples(dataset_size(spark, f"{tmp_path}/*.csv")) == [(1.5,)]
    assert collect_tuples(
        describe(df, "stars", size=dataset_size(spark, str(tmp_path)))
    ) == [
        (1, "Dataset Size (MB)", "1.50"),
        (2, "Data Types", "Numeric"),
        (3, "Min Rating", "0.0"),
        (4, "Max Rating", "5.0"),
        (5, "Total Rows", "1"),
        (6, "Total Columns", "2"),
    ]
    assert (
        describe(df, "stars", size=dataset_size(spark, f"{tmp_path}/gone.csv"))
        .first()
        .metric
        == "Data Types"
    )


def test_replace_table_overwrites_only_previous_output(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("years of work")

    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(StorageError):
            replace_table(spark.range(3), str(path))
    assert (tmp_path / "thesis.txt").read_text() == "years of work"
    assert [
        replace_table(spark.range(num_rows), f"{tmp_path}/table").count()
        for num_rows in (3, 2)
    ] == [3, 2]


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    original_df = replace_table(spark.range(3), f"{tmp_path}/table")

    with pytest.raises(Exception, match="made-up failure"):
        replace_table(
            original_df.withColumn("id", F.raise_error("made-up failure").cast("long")),
            f"{tmp_path}/table",
        )

    assert sorted(collect_tuples(spark.read.parquet(f"{tmp_path}/table"))) == [
        (0,),
        (1,),
        (2,),
    ]
    assert sorted(
        collect_tuples(replace_table(original_df.filter("id > 0"), f"{tmp_path}/table"))
    ) == [(1,), (2,)]


def test_default_workspaces_are_unique_and_under_checkpoint_dir(spark):
    first = Workspace.at(spark, None)
    second = Workspace.at(spark, None)

    assert first != second
    assert first.base.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(5)) as table:
        assert table.count() == 5
        table_dir = Path(table.inputFiles()[0].removeprefix("file://")).parent
        assert table_dir.exists()
    assert not table_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )

    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_upsert_keeps_latest_row_across_deltas_and_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], newest=["version"], max_deltas=2
    )
    assert table.read().isEmpty()

    expected = {}
    for batch in [
        [("a", 2, "first"), ("a", 1, "stale"), (None, 1, "null key")],
        [("a", 1, "stale"), ("b", None, "no version")],
        [("b", 0, None)],
        [],
        [("a", 2, "same version, later write"), (None, 0, "stale")],
    ]:
        table.upsert(make_df(spark, KEYED_SCHEMA, batch))
        expected |= {row[0]: row for row in batch if row[2] != "stale"}
        assert_same_rows(collect_tuples(table.read()), expected.values())


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"], max_deltas=0)
    table.upsert(make_df(spark, KEYED_SCHEMA, [("a", 1, "kept")]))

    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(
            table.read().withColumn(
                "value", F.raise_error("made-up failure").cast("string")
            )
        )

    reopened = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"], max_deltas=0)
    assert collect_tuples(reopened.read()) == [("a", 1, "kept")]
    reopened.upsert(make_df(spark, KEYED_SCHEMA, [("b", 1, "new")]))
    assert reopened.read().count() == 2


def test_cleanup_deletes_only_superseded_directories_written_by_same_instance(
    spark, tmp_path
):
    KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"]).upsert(
        make_df(spark, KEYED_SCHEMA, [("a", 0, "earlier run")])
    )
    table = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"], max_deltas=0)

    for version in range(1, 5):
        table.upsert(make_df(spark, KEYED_SCHEMA, [("a", version, "this run")]))

    assert sorted(int(directory.name[:10]) for directory in tmp_path.iterdir()) == [
        1,
        7,
        9,
    ]
    assert [int(Path(directory).name[:10]) for directory in table.superseded()] == [
        1,
        7,
    ]


def test_small_upserts_rewrite_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], max_deltas=3, parts=8
    )
    table.upsert(
        make_df(spark, KEYED_SCHEMA, [(str(key), 0, "first") for key in range(200)])
    )
    initial_files = set(table.read().inputFiles())

    for version in range(1, 9):
        table.upsert(make_df(spark, KEYED_SCHEMA, [("7", version, "changed")]))

    current_files = set(table.read().inputFiles())
    assert len({Path(path).parent.name for path in current_files ^ initial_files}) == 1
    assert len({Path(path).parent.name for path in current_files & initial_files}) == 7
    assert_same_rows(
        collect_tuples(table.read().filter("version > 0")), [("7", 8, "changed")]
    )
    assert table.read().count() == 200


def test_upsert_newer_skips_stale_and_unchanged_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"], newest=["version"])
    table.upsert_newer(
        make_df(
            spark,
            KEYED_SCHEMA,
            [("a", 1, "kept"), ("b", None, "old"), (None, 2, "kept")],
        )
    )

    table.upsert_newer(
        make_df(
            spark,
            KEYED_SCHEMA,
            [("a", 1, "kept"), ("b", 0, "new"), (None, 1, "old"), ("c", None, "new")],
        )
    )

    assert sorted(
        row.key for row in spark.read.parquet(f"{tmp_path}/*-delta").collect()
    ) == ["b", "c"]
    assert sorted(row.value for row in table.read().collect()) == [
        "kept",
        "kept",
        "new",
        "new",
    ]


def test_batch_table_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/log", "id bigint")
    assert table.read().isEmpty()

    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)

    assert sorted(collect_tuples(table.read())) == [(0,), (1,)]


def test_incremental_merge_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    newest_first = sorted(
        odd_tables.TABLES["listing_updates"],
        key=lambda row: row["received_at"],
        reverse=True,
    )
    for index, batch in enumerate(
        [newest_first[:90], newest_first[90:], newest_first[50:120]]
    ):
        write_table(
            tmp_path / str(index), "app_listings", odd_tables.TABLES["app_listings"]
        )
        write_table(tmp_path / str(index), "listing_updates", batch)
        merged = updates.merge_listing_updates(
            spark, f"{tmp_path}/{index}", f"{tmp_path}/base"
        )

    assert_matches_sql(merged, updates_sql.MERGED_CATALOG, odd_dir)
    quarantined = updates.quarantined_updates(
        spark, Workspace(f"{tmp_path}/base")
    ).read()
    null_timestamp_ids = {
        row["update_id"] for row in newest_first if row["crawled_at"] is None
    }
    assert sorted(row.update_id for row in quarantined.collect()) == sorted(
        null_timestamp_ids
    )


def test_merge_after_catalog_append_matches_full_recompute(spark, odd_dir, tmp_path):
    oldest_first = sorted(
        odd_tables.TABLES["app_listings"], key=lambda row: row["crawled_at"]
    )
    write_table(
        tmp_path / "data", "listing_updates", odd_tables.TABLES["listing_updates"]
    )
    for listings in (oldest_first[:40], oldest_first[40:]):
        write_table(tmp_path / "data", "app_listings", listings)
        merged = updates.merge_listing_updates(
            spark, f"{tmp_path}/data", f"{tmp_path}/base"
        )

    assert_matches_sql(merged, updates_sql.MERGED_CATALOG, odd_dir)


@pytest.mark.parametrize("suffix", ["CSV", "JSON", "TXT"])
def test_landed_catalog_loads_with_inferred_schema(spark, sample_dir, tmp_path, suffix):
    columns = ["app_id", "developer", "rating"]
    land_files(
        spark.read.parquet(f"{sample_dir}/app_listings.parquet").select(*columns),
        f"{tmp_path}/apps.{suffix}",
    )

    loaded = read_files(spark, f"{tmp_path}/apps.{suffix}")

    assert [dtype.removeprefix("big") for _, dtype in loaded.dtypes] == [
        "int",
        "string",
        "string",
    ]
    rows = (
        [row[column] for column in columns]
        for row in read_table_rows(sample_dir, "app_listings")
    )
    expected = (
        tuple(None if cell == "" and suffix != "JSON" else cell for cell in row)
        for row in rows
    )
    assert_same_rows(collect_tuples(loaded), expected)
