"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("venuelens-tests")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset with 1,000 typical listings."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def typical_dir() -> str:
    """Dataset with 10,000 typical listings."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Dataset consisting mostly of edge-case values."""
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset in which every table except `dashboard_filters` is empty."""
    filters = tables.make_edge_case_tables()["dashboard_filters"]
    return tables.write_tables(
        tmp_path_factory.mktemp("empty"), dashboard_filters=filters
    )


@pytest.fixture(scope="session")
def unreadable_dir(tmp_path_factory) -> str:
    """Dataset in which all ratings and costs are non-numeric."""
    edge_case_tables = tables.make_edge_case_tables()
    for row in edge_case_tables["listings"]:
        row.update(rate="NEW", approx_cost_for_two="ask")
    return tables.write_tables(
        tmp_path_factory.mktemp("unreadable"), **edge_case_tables
    )
