"""Access to a job's input tables and output locations."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    lit,
    month,
    unix_micros,
    xxhash64,
    year,
)

from roomtide.sources import files
from roomtide.sources.csv_files import read_csv
from roomtide.sources.keyed_cache import KeyedCache
from roomtide.sources.schemas import INPUT_SCHEMAS
from roomtide.sources.scratch import create_scratch_dir, create_local_df
from roomtide.sources.store import StoredTable, VersionedFolder
from roomtide.validation import require_columns

log = logging.getLogger(__name__)

MAIN_BOOKINGS_TABLE = "bookings"
# The main table is partitioned by arrival month, e.g. 202412. Bookings with no arrival date go to partition 0.
ARRIVAL_MONTH = "arrival_month"
REPLY_LOG_TABLE = "model_replies"


def content_digest(df: DataFrame) -> str:
    """Return an order-independent, 16-digit hex hash of the rows, which must be distinct."""
    (digest,) = df.agg(bit_xor(xxhash64(*df.columns))).first()
    return f"{(digest or 0) % 2**64:016x}"


def _to_year_month(date_col: Column) -> Column:
    return coalesce(100 * year(date_col) + month(date_col), lit(0))


class Workspace:
    """Resolves inputs at ``data_dir/NAME.parquet`` or ``NAME.csv`` (file or directory) and outputs in ``store_dir``.

    Inputs are read-only. Without a ``store_dir``, outputs go to a dedicated scratch directory that is
    retained until the Spark application ends.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._store_dir = store_dir

    @property
    def store_dir(self) -> str:
        if self._store_dir is None:
            self._store_dir = create_scratch_dir(self.spark)
        return self._store_dir

    def input(self, name: str, required: tuple[str, ...] = ()) -> DataFrame:
        """Read an input table with its declared schema. Missing columns are null unless they are ``required``."""
        path = f"{self.data_dir}/{name}"
        schema = INPUT_SCHEMAS[name]
        if self._format(name) == "csv":
            return read_csv(self.spark, f"{path}.csv", schema, required)
        if required:
            require_columns(
                f"{path}.parquet",
                self.spark.read.parquet(f"{path}.parquet").columns,
                required,
            )
        return self.spark.read.schema(schema).parquet(f"{path}.parquet")

    def optional_input(self, name: str) -> DataFrame:
        """Read an input table, or return an empty DataFrame with its schema if the table is missing."""
        if self.has_input(name):
            return self.input(name)
        log.warning("%s has no %s table; going on without it", self.data_dir, name)
        return create_local_df(self.spark, [], INPUT_SCHEMAS[name].toDDL())

    def input_stream(self, name: str, files_per_batch: int = 0) -> DataFrame:
        """Read a Parquet input as a file stream. A ``files_per_batch`` of 0 means no limit per micro-batch."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file but accepts a glob that matches one.
        return reader.parquet(f"{self.data_dir}/{{{name}}}.parquet")

    def bookings(self, required: tuple[str, ...] = ()) -> DataFrame:
        """Read the main bookings table stored by the feed loader, falling back to the input table."""
        return self._main_table(required).drop(ARRIVAL_MONTH)

    def bookings_arriving(
        self, start_date: date, end_date: date, required: tuple[str, ...] = ()
    ) -> DataFrame:
        """Read bookings arriving within the inclusive date range, with partition pruning for a stored table."""
        df = self._main_table(required).filter(
            col("arrival_date").between(start_date, end_date)
        )
        if ARRIVAL_MONTH in df.columns:
            df = df.filter(
                col(ARRIVAL_MONTH).between(
                    _to_year_month(lit(start_date)), _to_year_month(lit(end_date))
                )
            )
        return df.drop(ARRIVAL_MONTH)

    def store_bookings(self, df: DataFrame) -> DataFrame:
        """Overwrite the main bookings table without a shuffle. Input sorted by arrival date yields the fewest files."""
        with_month_df = df.withColumn(
            ARRIVAL_MONTH, _to_year_month(col("arrival_date"))
        )
        return (
            self.table(MAIN_BOOKINGS_TABLE)
            .replace(with_month_df, partition=ARRIVAL_MONTH)
            .drop(ARRIVAL_MONTH)
        )

    def booking_files(self) -> DataFrame:
        """List the ``path``, ``length`` and ``modified`` time of the main bookings files without reading them."""
        if self.has_table(MAIN_BOOKINGS_TABLE):
            location = self.table(MAIN_BOOKINGS_TABLE).current()
        else:
            location = f"{self.data_dir}/bookings.{self._format('bookings')}"
        files_df = self.spark.read.load(location, "binaryFile")
        return files_df.select(
            "path", "length", unix_micros("modificationTime").alias("modified")
        )

    def bookings_in(self, paths: list[str]) -> DataFrame:
        """Read bookings from a subset of the paths listed by ``booking_files``."""
        bookings_df = self.bookings()
        if not paths:
            return bookings_df.limit(0)
        if (
            not self.has_table(MAIN_BOOKINGS_TABLE)
            and self._format("bookings") == "csv"
        ):
            return read_csv(self.spark, paths, bookings_df.schema)
        return self.spark.read.schema(bookings_df.schema).parquet(*paths)

    def bookings_version(self) -> str:
        """Return a fingerprint of the current booking files, used to detect stale derived tables."""
        return content_digest(self.booking_files())

    def replies(self) -> DataFrame:
        """Return the union of external text model replies from the input table and the stored reply log."""
        input_df = self.optional_input("model_replies")
        return (
            input_df.unionByName(self.table(REPLY_LOG_TABLE).read())
            if self.has_table(REPLY_LOG_TABLE)
            else input_df
        )

    def has_bookings(self) -> bool:
        return self.has_table(MAIN_BOOKINGS_TABLE) or self.has_input("bookings")

    def has_input(self, name: str) -> bool:
        return bool(self._input_formats(name))

    def has_table(self, name: str) -> bool:
        return self._store_dir is not None and self.table(name).exists()

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.store_dir}/tables/{name}")

    def report(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.store_dir}/reports/{name}", "json")

    def model(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.store_dir}/models/{name}")

    def export(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.store_dir}/exports/{name}")

    def cache(self, name: str, key: str, columns: str) -> KeyedCache:
        return KeyedCache(self.spark, f"{self.store_dir}/caches/{name}", key, columns)

    def stream_folder(self, name: str) -> str:
        return f"{self.store_dir}/streams/{name}"

    def _main_table(self, required: tuple[str, ...]) -> DataFrame:
        return (
            self.table(MAIN_BOOKINGS_TABLE).read()
            if self.has_table(MAIN_BOOKINGS_TABLE)
            else self.input("bookings", required)
        )

    def _format(self, name: str) -> str:
        return "csv" if self._input_formats(name) == {"csv"} else "parquet"

    def _input_formats(self, name: str) -> set[str]:
        return {
            path.rpartition(".")[2]
            for path in files.glob(
                self.spark, f"{self.data_dir}/{name}.{{parquet,csv}}"
            )
        }
