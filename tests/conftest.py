"""Shared fixtures for the Spark session and the sample data."""

import os
from pathlib import Path

import pytest

from reelrank.session import CHECKPOINT_SETTING, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a small local Spark session. Its time zone is far from UTC to expose time-zone-dependent results."""
    spark_conf = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
    }
    session = build_session("reelrank-tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
