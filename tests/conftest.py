"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from clickmill.runtime import BROADCAST_CELLS_SETTING, build_session
from tests.support.odd_rows import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with DST transitions, since no result should depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one retry per task, since tasks can also be retried on a cluster.
    session = build_session("local[4,2]", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory) -> str:
    """Return the path to the smallest tables, with edge-case rows added."""
    return write_with_edge_case_rows(
        data_root / "sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def larger_tables(data_root, tmp_path_factory) -> str:
    """Return the path to tables large enough for training, with edge-case rows added."""
    return write_with_edge_case_rows(
        data_root / "sf0.01", tmp_path_factory.mktemp("larger-tables")
    )


def _override_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def low_broadcast_limit(spark):
    """Lower the broadcast thresholds so that no vocabulary or weight table is broadcast."""
    yield from _override_settings(
        spark,
        {BROADCAST_CELLS_SETTING: "20", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


@pytest.fixture
def many_partitions(spark):
    """Prevent Spark from coalescing small scan and shuffle partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.files.minPartitionNum": "8",
    }
    yield from _override_settings(spark, settings)
