"""Shared fixtures: a local SparkSession and the input table directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cupel.session import HOT_KEY_MIN_ROWS, build_session
from cupel.sources.schemas import INPUT_TABLES
from tests.odd_inputs import generate_edge_case_tables
from tests.support import session_settings, write_inputs

# Settings after the first three only reduce the fixed overhead of thousands of tiny jobs.
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("cupel-tests", "local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("odd"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def no_rows(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, ())
    )


@pytest.fixture(params=["medium", "odd_rows", "no_rows"])
def any_tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths: disable auto-broadcast joins and let any key count as hot."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_MIN_ROWS: "1"}
    with session_settings(spark, settings):
        yield
