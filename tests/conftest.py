from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from roomtide.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a time zone far from UTC to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale_factor}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture
def data_dir(tmp_path: Path) -> str:
    """Create an empty input directory for the test to populate."""
    (tmp_path / "data").mkdir()
    return str(tmp_path / "data")


@pytest.fixture
def store_dir(tmp_path: Path) -> str:
    return str(tmp_path / "store")


def _override_spark_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    spark.conf.set(key, value)
    yield
    spark.conf.unset(key)


@pytest.fixture
def uncoalesced(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    yield from _override_spark_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that each task sends multiple batches to Python, as with large partitions."""
    yield from _override_spark_conf(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "64"
    )


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that Spark uses shuffle joins, as it must with large tables."""
    yield from _override_spark_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")
