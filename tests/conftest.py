"""Shared fixtures: a local Spark session and the directories of exported test tables."""

import os

import pytest

from survey_lake.lake import Lake
from survey_lake.session import start_session
from tests.awkward import RowGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "survey-lake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with one that has daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            # AQE would coalesce small inputs into one partition, so no group would ever span partitions.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path), "stg")


@pytest.fixture(scope="session")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), RowGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
