"""Shared pytest fixtures."""

import os

import pytest

from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import write_tables
from trustgauge.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        # Allow one retry per task so that tests can simulate executor loss.
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("trustgauge-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)
