"""Shared fixtures for the Spark session and raw data folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from landfall.session import create_session, local_settings
from tests.raw_data import generate_edge_case_rows, write_raw_folder

# Tests run many tiny jobs and write many tiny files, so start-up costs matter more than peak speed.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        {
            **local_settings(os.cpu_count()),
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Tests read stage metrics, and at this limit Spark evicts even recent skipped stages.
            "spark.ui.retainedStages": "100000",
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_folder(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return a raw data folder with about 3,000 realistic arrivals."""
    return get_test_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a raw data folder with about 30,000 realistic arrivals, enough to test estimates."""
    return get_test_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(medium_dir: str) -> str:
    """Return the copy of the medium folder with nulls, duplicate rows and duplicate keys.

    Falls back to ``medium_dir`` if that copy does not exist.
    """
    folder = get_test_data_folder("odd")
    return folder if Path(folder).is_dir() else medium_dir


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a raw data folder with nulls, duplicates, extreme values and malformed text."""
    return write_raw_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a raw data folder with empty tables."""
    return write_raw_folder(tmp_path_factory.mktemp("empty"))
