"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ebbtide import CORE_POLICY, FolderTables, Warehouse, build_session
from ebbtide.sources.tables import load_tables
from tests.extracts import generate_edge_case_rows, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tables(spark: SparkSession, awkward_dir: str) -> dict[str, DataFrame]:
    """Load the nine business tables from the edge-case extract."""
    return load_tables(spark, FolderTables(spark, awkward_dir), CORE_POLICY.names)


@pytest.fixture
def warehouse(
    spark: SparkSession, tables: dict[str, DataFrame], tmp_path: Path
) -> Warehouse:
    """Create an empty warehouse over the edge-case extract. Tests may modify its source mapping."""
    return Warehouse(spark, str(tmp_path / "warehouse"), dict(tables))
