"""Materialize intermediate DataFrames as compressed Parquet in the shared scratch directory.

A corpus job shuffles about as much data as it reads. Once a step's output is written, its shuffle files are
no longer needed, so Spark is configured to delete them immediately instead of waiting for garbage collection.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from roomtide.sources.scratch import create_scratch_dir

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = Lock()
_active_writers: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, str] = {}


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup. With concurrent threads, the last to exit restores the session's setting."""
    with _lock:
        if not _active_writers[spark]:
            _saved_settings[spark] = spark.conf.get(SHUFFLE_CLEANUP_KEY)
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(SHUFFLE_CLEANUP_KEY, _saved_settings.pop(spark))


def write_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a DataFrame to a new Parquet directory."""
    with freeing_shuffle_files(df.sparkSession):
        df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame. The result survives executor loss and gives Spark size statistics for join planning."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
