"""Shared fixtures for the Spark session and input tables."""

import os

import pytest

from querytrail.operators.split_window import SEGMENT_ROWS_SETTING
from querytrail.session import create_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session with a time zone far from UTC, which must not affect results."""
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_dir_for_scale(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables with on the order of 10,000 events."""
    return _data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Directory of realistic tables with on the order of 100,000 events."""
    return _data_dir_for_scale("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables: ties, boundary values, nulls and adversarial text."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def split_windows(spark):
    """Force window partitions to be split into segments, even for tiny inputs."""
    spark.conf.set(SEGMENT_ROWS_SETTING, "5")
    yield
    spark.conf.unset(SEGMENT_ROWS_SETTING)
