"""SparkSession configuration tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs scan the same columns many times; caching generated code avoids recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streaming jobs accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Listing a few years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Unlike legacy INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_UNLIMITED_BYTES = str(2**31 - 1)

_lock = Lock()
_active_block_counts: Counter[SparkSession] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    ``settings`` override all defaults in this module, and the cluster configuration overrides ``SQL_DEFAULTS``.
    """
    builder = SparkSession.builder.appName("roomtide").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in SQL_DEFAULTS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


@contextmanager
def batching_by_rows(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches sent to Python by row count only, for actions run within this context.

    With a byte limit, Spark recomputes the size of every column after each row, which for small rows takes several
    times as long as the transfer itself. A session with an explicit byte limit, or with no row limit, is left
    unchanged. When contexts overlap across threads, the last one to exit restores the default.
    """
    with _lock:
        should_override = _active_block_counts[spark] > 0 or (
            BATCH_BYTES not in spark.conf.getAll and int(spark.conf.get(BATCH_ROWS)) > 0
        )
        if should_override:
            spark.conf.set(BATCH_BYTES, _UNLIMITED_BYTES)
            _active_block_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            if should_override:
                _active_block_counts[spark] -= 1
                if not _active_block_counts[spark]:
                    del _active_block_counts[spark]
                    spark.conf.unset(BATCH_BYTES)
