"""Shared fixtures for the Spark session and the test datasets."""

import os
from contextlib import ExitStack

import pytest

from coldframe.session import build_session, changed_settings
from tests import built_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # A large, fractional-hour UTC offset exposes any accidental use of local days or hours.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def many_partitions(settings):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def tables_root():
    """Return the root directory of the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "sf0.01"])
def delivered_dir(request, tables_root):
    """Provide the project's real tables at two scale factors."""
    return os.path.join(tables_root, request.param)


@pytest.fixture(scope="session", params=["delivered", "awkward", "empty"])
def data_dir(request, tables_root, tmp_path_factory):
    """Provide the real tables, a copy with nulls, hot keys and outliers, and an empty copy."""
    if request.param == "delivered":
        return os.path.join(tables_root, "sf0.01")
    build_copy = (
        built_tables.awkward_copy
        if request.param == "awkward"
        else built_tables.empty_copy
    )
    return build_copy(
        os.path.join(tables_root, "sf0.001"), tmp_path_factory.mktemp(request.param)
    )
