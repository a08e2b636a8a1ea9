"""Fixtures for the shared Spark session and the input datasets used to test the jobs."""

import os

import pytest

from shelfscope.session import MAX_BROADCAST_BYTES, MAX_ROWS_PER_TASK, build_session
from tests import odd_tables
from tests.helpers import SCHEMAS, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def limits(spark):
    """Lower the size limits for one test, so that small inputs exercise the large-input code paths."""

    def set_limits(rows=None, broadcast_bytes=None):
        for key, value in (
            (MAX_ROWS_PER_TASK, rows),
            (MAX_BROADCAST_BYTES, broadcast_bytes),
        ):
            if value is not None:
                spark.conf.set(key, str(value))

    yield set_limits
    spark.conf.unset(MAX_ROWS_PER_TASK)
    spark.conf.unset(MAX_BROADCAST_BYTES)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.TABLES.items():
        write_table(dataset_dir, name, rows, files=3)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(dataset_dir, name, [])
    return str(dataset_dir)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
