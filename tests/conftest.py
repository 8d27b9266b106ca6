import os
from pathlib import Path

import pytest

from cohortspark.session import create_session
from cohortspark.sources.workspace import Workspace

pytest.register_assert_rewrite("tests.support", "tests.brute_force")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Fail on implicit cross joins.
        "spark.sql.crossJoin.enabled": "false",
    }
    session = create_session("cohortspark tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
