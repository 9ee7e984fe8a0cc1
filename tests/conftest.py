"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from pubworks.session import build_session
from tests.building import session_settings
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.defaultJavaOptions": "-Xms1g -Xmn512m -XX:+UseParallelGC",
        # Avoid UTC and UTF-8 to expose any reliance on the default time zone or encoding.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def tables():
    """Return a function mapping a scale factor such as `sf0.01` to its generated data directory."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span tasks even in tiny shuffles."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
