"""Shared fixtures: the Spark session, provided datasets and small generated datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from tallyguard.session import build_session
from tests import sample_data

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            # Allow three attempts per task so that tests can inject task failures.
            "spark.master": "local[*,3]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the provided dataset with about 1,500 payments."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to the provided dataset with about 15,000 payments."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to the provided dataset with about 150,000 payments and 400 held-out fraud cases."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to edge-case tables with nulls, infinities, duplicates, hot keys and invalid keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    return sample_data.write_data_dir(data_dir, sample_data.generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset of empty tables."""
    return sample_data.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the large-table code paths used on a cluster."""
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)
