from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerloom import Warehouse, build_session
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session that deliberately uses a non-UTC time zone, since results must not depend on it."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("ledgerloom-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def data_with(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes the given rows as input tables in a temporary directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("data"), **rows)


@pytest.fixture
def warehouse_with(
    spark: SparkSession, data_with, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Warehouse]:
    """Return a factory that creates a warehouse seeded with the given rows."""
    return lambda **rows: Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), seed=data_with(**rows)
    )
