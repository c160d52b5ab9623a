from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from changeloom.session import build_session
from tests.builders import ALL_KEYS_HOT_CONFIG


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Exclude this rule so that literal rows take the same codegen path as stored rows.
            "spark.sql.optimizer.excludedRules": (
                "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation"
            ),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample datasets `sf0.001`, `sf0.01` and `sf0.1`."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping], None]]:
    """Override Spark session settings and restore them after the test."""
    original_settings = {}

    def apply_settings(settings: Mapping) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["plain", "hot keys"])
def either_plan(
    request: pytest.FixtureRequest, configure: Callable[[Mapping], None]
) -> None:
    """Run the test once with the default plans and once with the hot-key plans."""
    if request.param == "hot keys":
        configure(ALL_KEYS_HOT_CONFIG)
