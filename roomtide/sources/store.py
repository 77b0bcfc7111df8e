"""Versioned output storage with atomic commits.

Spark's overwrite mode deletes a table before writing its replacement, so a failure in between loses both.
Here each write goes to a new version directory and becomes visible only once its commit marker exists. Nothing
is renamed or deleted, which also suits object stores. Each output supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from roomtide.sources import files

_COMMIT_MARKER = "_COMMITTED"
_LAYOUT_FILE = "_layout.json"
WHOLE, CHANGE = "whole", "change"

# Exceptions that can be raised when reading a missing or corrupt output.
READ_ERRORS = (FileNotFoundError, ValueError, Py4JJavaError, PySparkException)

# Compact the table into a full snapshot after this many upserts to keep reads cheap.
MAX_PENDING_UPSERTS = 16


class Version(NamedTuple):
    number: int
    kind: str
    write_id: str
    path: str


class VersionedFolder:
    """A directory of numbered versions, where the latest committed version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        committed = []
        for marker in files.glob(self.spark, f"{self.path}/*/{_COMMIT_MARKER}"):
            version_dir = marker.removesuffix(f"/{_COMMIT_MARKER}")
            number, kind, _, write_id = version_dir.rpartition("/")[2].split("-", 3)
            committed.append(Version(int(number), kind, write_id, version_dir))
        return committed

    def exists(self) -> bool:
        return bool(self.versions())

    def current(self) -> str:
        """Return the path of the latest committed version."""
        return self.live_versions()[-1].path

    def current_write_id(self) -> str | None:
        """Return the write ID of the latest committed version, or None if there are no versions."""
        committed = self.versions()
        return committed[-1].write_id if committed else None

    def has_write(self, write_id: str | None) -> bool:
        """Return whether a write with this ID has already been committed."""
        return write_id is not None and any(
            version.write_id == write_id for version in self.versions()
        )

    @contextmanager
    def new_version(
        self, kind: str = WHOLE, write_id: str | None = None
    ) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it only if the block exits without an error."""
        number = max((version.number for version in self.versions()), default=0) + 1
        # The random token avoids collisions with files left behind by a failed attempt.
        version_dir = f"{self.path}/{number:010d}-{kind}-{uuid4().hex[:8]}-{write_id or 'unnamed'}"
        yield version_dir
        files.write_text(self.spark, f"{version_dir}/{_COMMIT_MARKER}", "")

    def live_versions(self) -> list[Version]:
        """Return the latest full snapshot (``WHOLE``) and all subsequent deltas (``CHANGE``)."""
        committed = self.versions()
        if not committed:
            raise FileNotFoundError(f"nothing is stored in {self.path}")
        return committed[
            max(
                index
                for index, version in enumerate(committed)
                if version.kind == WHOLE
            ) :
        ]


class StoredTable(VersionedFolder):
    """A versioned Parquet or JSON table that supports overwrites plus either appends or upserts, but not both.

    The ``write_id``, such as a run ID, becomes part of the directory name. Appends and upserts with a
    ``write_id`` are idempotent: retrying one after a restart is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path)
        self.file_format = file_format

    def replace(
        self, df: DataFrame, write_id: str | None = None, partition: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data."""
        return self._scan(
            df.schema, [self._write(df, WHOLE, write_id, partition=partition)]
        )

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        if not self.has_write(write_id):
            self._write(df, CHANGE if self.exists() else WHOLE, write_id)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], write_id: str | None = None
    ) -> None:
        """Upsert ``df`` as a delta that supersedes all stored rows with the same non-null keys."""
        if self.has_write(write_id):
            return
        self._write(df, CHANGE if self.exists() else WHOLE, write_id, keys)
        _, *deltas = self.live_versions()
        if len(deltas) >= MAX_PENDING_UPSERTS:
            self._write(self.read(), WHOLE, None, keys)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the returned DataFrame."""
        snapshot, *deltas = live_versions = self.live_versions()
        layout = json.loads(
            files.read_text(self.spark, f"{live_versions[-1].path}/{_LAYOUT_FILE}")
        )
        schema, keys = schema or StructType.fromJson(layout["schema"]), layout["keys"]
        if not keys or not deltas:
            return self._scan(schema, [version.path for version in live_versions])

        base_df = self._scan(schema, [snapshot.path])
        deltas_df = reduce(
            DataFrame.union,
            (
                self._scan(schema, [delta.path]).withColumn(
                    "_version", lit(delta.number)
                )
                for delta in deltas
            ),
        )
        max_versions_df = deltas_df.groupBy(*keys).agg(
            F.max("_version").alias("_version")
        )
        latest_df = deltas_df.join(
            max_versions_df, [*keys, "_version"], "left_semi"
        ).select(*base_df.columns)
        return latest_df.unionByName(base_df.join(max_versions_df, keys, "left_anti"))

    def read_as_written(self, write_id: str) -> DataFrame:
        """Read the rows of a single write, ignoring any later writes."""
        version_dir = next(
            version.path for version in self.versions() if version.write_id == write_id
        )
        layout = json.loads(
            files.read_text(self.spark, f"{version_dir}/{_LAYOUT_FILE}")
        )
        return self._scan(StructType.fromJson(layout["schema"]), [version_dir])

    def is_readable(self) -> bool:
        """Return whether the table exists and all of its files can be opened."""
        try:
            self.read().count()
        except READ_ERRORS:
            return False
        return True

    def _scan(self, schema: StructType | str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).format(self.file_format).load(paths)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        write_id: str | None,
        keys: Sequence[str] = (),
        partition: str | None = None,
    ) -> str:
        with self.new_version(kind, write_id) as version_dir:
            df.write.format(self.file_format).option("ignoreNullFields", False).save(
                version_dir, partitionBy=partition
            )
            layout = {"schema": df.schema.jsonValue(), "keys": list(keys)}
            files.write_text(
                self.spark, f"{version_dir}/{_LAYOUT_FILE}", json.dumps(layout)
            )
        return version_dir


class PartitionedTable(VersionedFolder):
    """A versioned Parquet table partitioned by an integer column. Each delta overwrites entire partitions."""

    def __init__(self, spark: SparkSession, path: str, partition: str):
        super().__init__(spark, path)
        self.partition = partition

    def replace(
        self,
        df: DataFrame,
        write_id: str | None = None,
        *,
        only_their_partitions: bool = False,
    ) -> None:
        with self.new_version(
            CHANGE if only_their_partitions else WHOLE, write_id
        ) as version_dir:
            df.hint("rebalance", self.partition).write.parquet(
                version_dir, partitionBy=self.partition
            )
            files.write_text(
                self.spark, f"{version_dir}/{_LAYOUT_FILE}", df.schema.json()
            )

    def read(self) -> DataFrame:
        """Read the latest version of each partition. Later writes do not affect the returned DataFrame."""
        versions = self.live_versions()
        schema = StructType.fromJson(
            json.loads(
                files.read_text(self.spark, f"{versions[-1].path}/{_LAYOUT_FILE}")
            )
        )
        version_dfs, seen_partitions = [], set()
        for version in reversed(versions):
            partition_dirs = files.glob(
                self.spark, f"{version.path}/{self.partition}=*"
            )
            unseen_partitions = {
                int(path.rpartition("=")[2]) for path in partition_dirs
            } - seen_partitions
            if unseen_partitions or not version_dfs:
                df = (
                    self.spark.read.schema(schema)
                    .parquet(version.path)
                    .select(*schema.names)
                )
                version_dfs.append(
                    df.filter(~col(self.partition).isin(seen_partitions))
                )
            seen_partitions |= unseen_partitions
        return reduce(DataFrame.union, version_dfs)
