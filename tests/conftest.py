"""Shared pytest fixtures for the Spark session and test directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ticklake.session import build_session
from ticklake.sources.lake import Lake
from ticklake.sources.storage import Location

SPARK_CONF = {
    # Retry failed tasks, as a cluster would.
    "spark.master": "local[*,2]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use a half-hour UTC offset with DST to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    # Code compilation and process startup dominate the runtime on tiny inputs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        "-XX:ParallelGCThreads=2 -Djdk.lang.Process.launchMechanism=VFORK"
    ),
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("ticklake tests", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the input tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Return an empty lake with its layers directly under `tmp_path`."""
    return Lake.under(spark, str(tmp_path))


@pytest.fixture
def writes(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Capture the DataFrame of each write started during the test."""
    captured_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer: DataFrameWriter, df: DataFrame) -> None:
        captured_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    return captured_dfs
