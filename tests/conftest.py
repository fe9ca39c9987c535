"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.settings import NO_BROADCAST_CONF
from tests.tables import write_tables
from webvane.runtime import session_settings
from webvane.session import open_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = open_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "30",
            # Use a large UTC offset to expose dates that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of edge-case tables, partitioned by snapshot."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), partitioned=True, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcasts so joins are planned as if both sides were large."""
    with session_settings(spark, NO_BROADCAST_CONF):
        yield
