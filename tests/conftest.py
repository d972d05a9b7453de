"""Shared fixtures for the Spark session and the shop datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from tallyhouse.session import start_session
from tallyhouse.storage.warehouse import Warehouse
from tests.shops import CLEAN_SHOP, write_edge_case_shop, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local Spark session in a time zone with daylight saving time. Results must not depend on the time zone."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the directory of the sample tables for ``scale_factor``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """A realistic dataset with a few thousand orders."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    """A realistic dataset with enough history to evaluate a trained model."""
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    """A dataset of edge cases."""
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def tidy_shop(tmp_path_factory) -> str:
    """A dataset that passes every data quality check and is small enough to verify by hand."""
    return write_shop(tmp_path_factory.mktemp("tidy"), **CLEAN_SHOP)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    """A dataset in which every table is empty."""
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
