"""Shared pytest fixtures for the Spark session and sample tables."""

import os

import pytest
from pyspark.sql import SparkSession

from lanewise import build_session
from tests.untidy_lab import generate_dirty_lab

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST exposes any step that treats the lab's naive timestamps as timezone-aware.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample tables at each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def untidy_folder(spark, tmp_path_factory) -> str:
    """Return a directory of small random tables with nulls, duplicates and invalid values."""
    return generate_dirty_lab(seed=1).write(tmp_path_factory.mktemp("untidy"))


@pytest.fixture(params=["sample", "untidy"])
def lab_folder(request, data_dir, untidy_folder) -> str:
    """Parametrize a test over the sample and dirty data directories."""
    return untidy_folder if request.param == "untidy" else f"{data_dir}/sf0.01"


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings until the end of the test."""
    original_values = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings) -> None:
    """Disable AQE partition coalescing so that small data stays spread across partitions, as large data would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
