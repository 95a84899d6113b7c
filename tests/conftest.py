"""Shared fixtures: a session-scoped SparkSession and the sample data locations."""

import os
from contextlib import contextmanager

import pytest

from reelmart.plans.loading import load_directly
from reelmart.session import build_session
from reelmart.warehouse.published import PublishedWarehouse
from tests.odd_inputs import EDGE_CASE_INPUTS
from tests.support import write_raw


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, which finish faster without the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings: dict):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in reversed(original_settings.items()):
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_settings


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_raw(tmp_path_factory.mktemp("odd"), **EDGE_CASE_INPUTS)


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def sample_warehouse(spark, sample_data, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("sample"))
    load_directly(spark, sample_data, location, "sample")
    return PublishedWarehouse(spark, location)
