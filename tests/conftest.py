"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from sensorlake import build_session
from tests.awkward_fleet import write_edge_case_fleet
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, so planning and codegen dominate the runtime.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_fleet(output_dir)
    return str(output_dir)


@pytest.fixture
def hot_keys(spark):
    """Make small test tables use the query plans intended for large, skewed data."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["ordinary", "hot"])
def either_plan(request):
    """Run the test once with the default plans and once with the skew-handling plans."""
    if request.param == "hot":
        request.getfixturevalue("hot_keys")


@pytest.fixture(params=["fleet", "awkward"])
def any_dir(request):
    """Run the test on the standard dataset, then on the edge-case dataset with skew handling."""
    if request.param == "awkward":
        request.getfixturevalue("hot_keys")
    return request.getfixturevalue(f"{request.param}_dir")
