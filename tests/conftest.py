"""Shared fixtures: the Spark session and the sample datasets under ``TEST_DATA_DIR``."""

import os

import pytest

from shoplake.operators.skew import BROADCAST_BYTES_SETTING, CROWDED_ROWS_SETTING
from shoplake.session import build_session, using_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The tests run many short jobs, which do not benefit from the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Results must not depend on the session time zone, so test with one that has daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample data folder {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def data():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return sample_folder("sf0.1")


@pytest.fixture
def low_crowding_threshold(spark):
    """Lower the thresholds so that small tables have both skewed and non-skewed keys and are not broadcast."""
    with using_settings(spark, {CROWDED_ROWS_SETTING: 4, BROADCAST_BYTES_SETTING: 0}):
        yield
