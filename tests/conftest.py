"""Shared pytest fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from attrhouse import Warehouse, start_session
from tests.helpers import NON_UTC_TIME_ZONE, paths_of_large_tables, settings
from tests.odd_tables import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the smallest realistic dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Directory of tables large enough to measure sketch and model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables with many nulls, duplicates, ties and malformed values."""
    return write_tables(tmp_path_factory.mktemp("odd"), rows=300, seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty tables with the same schemas as ``odd_dir``."""
    return write_tables(tmp_path_factory.mktemp("empty"), rows=0, seed=1)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with paths_of_large_tables(spark):
        yield


@pytest.fixture
def foreign_time_zone(spark) -> Iterator[None]:
    with settings(spark, NON_UTC_TIME_ZONE):
        yield
