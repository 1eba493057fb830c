"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from boardmood.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Use a time zone with daylight saving time to catch code that treats forum timestamps as timezone-aware.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("boardmood tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_tables"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty_tables"))


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over the sample tables, small hand-built edge-case tables, and empty tables."""
    return request.getfixturevalue(f"{request.param}_dir")
