"""Shared fixtures: a single Spark session and the extracts used by most tests."""

from __future__ import annotations

import os

import pytest

from holdfast import Warehouse, get_session
from holdfast.plans.build import build_warehouse
from tests.odd_extract import generate_edge_case_tables
from tests.support import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Limit UI history so completed jobs and their plans don't fill the small default heap.
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "10",
            "spark.ui.retainedStages": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small():
    """Return the path to the smallest generated extract."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Return the path to a generated extract large enough for statistical assertions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Write a small extract and delivery that cover edge cases."""
    return write_extract(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write an extract and delivery with no rows."""
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def built(spark, odd, tmp_path_factory):
    """Build a warehouse with all marts from the edge-case extract. Tests must not modify them."""
    warehouse = Warehouse(spark, odd, target=str(tmp_path_factory.mktemp("built")))
    build_warehouse(warehouse)
    return warehouse


@pytest.fixture
def spark_setting(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
