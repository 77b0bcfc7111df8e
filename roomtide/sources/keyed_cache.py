"""A result cache backed by a bucketed Spark table.

The cache quickly grows larger than a day's lookups. It is bucketed by key hash, so a lookup join shuffles only the
requested keys and never the cache itself.
"""

from __future__ import annotations

import hashlib
import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from roomtide.operators.grouping import full_parallelism
from roomtide.sources import files
from roomtide.sources.scratch import create_local_df
from roomtide.sources.store import CHANGE, READ_ERRORS, WHOLE, VersionedFolder

# Each append adds a file to every bucket. Compact after this many appends to keep lookups fast.
MAX_ADDITIONS = 32

_BUCKETS_FILE = "buckets.json"


class KeyedCache:
    """A cache with a fixed DDL schema (``columns``) and at most one row per non-null ``key``. Single writer only.

    Each append is a table partition that becomes visible only once committed. All state is stored under ``path``,
    so any session can open the cache, even if the table is not registered in its catalog. The first write fixes
    the bucket count: ``n_buckets`` if given, otherwise the session's parallelism.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        columns: str,
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.columns = columns
        self._additions = VersionedFolder(spark, f"{path}/additions")
        self.n_buckets = n_buckets or full_parallelism(spark)
        if self._additions.exists():
            self.n_buckets = json.loads(
                files.read_text(spark, f"{self._additions.current()}/{_BUCKETS_FILE}")
            )

    def _table(self) -> str:
        """Register the cache in the catalog as an external table if needed, and return the table name."""
        table_name = (
            "roomtide_cache_"
            + hashlib.sha256(f"{self.path} {self.n_buckets}".encode()).hexdigest()[:24]
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.columns}, addition string) USING parquet "
            f"PARTITIONED BY (addition) CLUSTERED BY ({self.key}) SORTED BY ({self.key}) "
            f"INTO {self.n_buckets} BUCKETS LOCATION {{location}}",
            location=files.qualify_path(self.spark, f"{self.path}/rows"),
        )
        return table_name

    def read(self) -> DataFrame:
        """Return a snapshot of the cache. Later appends do not affect the returned DataFrame."""
        if not self._additions.exists():
            return create_local_df(self.spark, [], self.columns)
        table_name = self._table()
        committed_write_ids = [
            version.write_id for version in self._additions.live_versions()
        ]
        self.spark.catalog.recoverPartitions(table_name)
        return (
            self.spark.table(table_name)
            .filter(col("addition").isin(committed_write_ids))
            .drop("addition")
        )

    def is_damaged(self) -> bool:
        """Return whether any of the cache's files is unreadable."""
        try:
            self.read().count()
        except READ_ERRORS:
            return True
        return False

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the cache misses: rows whose key is not in the cache."""
        return df.join(self.read(), self.key, "left_anti")

    def add(self, df: DataFrame) -> None:
        """Append rows, writing at most one file per bucket. Keys must be unique and not already cached."""
        self._write(df, CHANGE if self._additions.exists() else WHOLE)
        if len(self._additions.live_versions()) > MAX_ADDITIONS:
            self._write(self.read(), WHOLE)

    def start_afresh(self) -> None:
        """Clear the cache. Existing data files are not deleted, but are no longer read."""
        self._write(create_local_df(self.spark, [], self.columns), WHOLE)

    def _write(self, df: DataFrame, kind: str) -> None:
        table_name = self._table()
        write_id = f"a{uuid4().hex}"
        # Repartition by bucket ID, because Spark skips a shuffle by key for rows read from the cache itself.
        bucket_id = pmod(F.hash(self.key), self.n_buckets)
        with self._additions.new_version(kind, write_id) as version_dir:
            bucketed_df = df.repartitionById(self.n_buckets, bucket_id).withColumn(
                "addition", lit(write_id)
            )
            bucketed_df.select(self.spark.table(table_name).columns).write.insertInto(
                table_name
            )
            files.write_text(
                self.spark, f"{version_dir}/{_BUCKETS_FILE}", json.dumps(self.n_buckets)
            )
