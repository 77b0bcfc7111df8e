"""Staging journal that orders incoming rows by load time.

Watermarks rely on ordered input, but a delivery (one input micro-batch) may contain years of rows in any order.
The journal partitions each delivery by load-time period so that a stream can process the periods sequentially.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    greatest,
    lit,
    unix_date,
)

from roomtide.functions.dates import utc_date
from roomtide.sources import files
from roomtide.sources.store import VersionedFolder

_CLOCK_FILE = "_clock.json"


class Period(NamedTuple):
    name: str
    file_pattern: str


class LoadJournal(VersionedFolder):
    """Stores rows with ``read_on``, an effective load date that never decreases from one period to the next."""

    def file(self, df: DataFrame, delivery_id: str, days_per_period: int) -> DataFrame:
        """Write a delivery to the journal idempotently and return its stored rows.

        ``read_on`` is the UTC date of ``loaded_at`` or the latest ``read_on`` of earlier deliveries, whichever is later.
        """
        watermark = (
            json.loads(files.read_text(self.spark, f"{self.current()}/{_CLOCK_FILE}"))
            if self.exists()
            else None
        )
        read_on = greatest(
            utc_date(col("loaded_at")), date_from_unix_date(lit(watermark).cast("int"))
        )
        journal_df = df.withColumn("read_on", read_on)

        def read_delivery(path: str) -> DataFrame:
            return (
                self.spark.read.schema(journal_df.schema)
                .parquet(path)
                .select(*journal_df.columns)
            )

        if not self.has_write(delivery_id):
            with self.new_version(write_id=delivery_id) as version_dir:
                with_period_df = journal_df.withColumn(
                    "period", floor(unix_date("read_on") / days_per_period)
                )
                with_period_df.write.parquet(version_dir, partitionBy="period")
                (max_day,) = (
                    read_delivery(version_dir).agg(F.max(unix_date("read_on"))).first()
                )
                files.write_text(
                    self.spark,
                    f"{version_dir}/{_CLOCK_FILE}",
                    json.dumps(watermark if max_day is None else max_day),
                )
        return read_delivery(
            next(
                version.path
                for version in self.versions()
                if version.write_id == delivery_id
            )
        )

    def periods(self) -> list[Period]:
        """Return the periods of all committed deliveries, in the order they must be processed."""
        versions_by_path = {version.path: version for version in self.versions()}
        partitions = []
        for partition_dir in files.glob(self.spark, f"{self.path}/*/period=*"):
            version_dir, _, number = partition_dir.rpartition("/period=")
            if version_dir in versions_by_path:
                partitions.append(
                    (
                        versions_by_path[version_dir],
                        int(number),
                        f"{partition_dir}/*.parquet",
                    )
                )
        return [
            Period(f"{version.write_id}period{number}", pattern)
            for version, number, pattern in sorted(partitions)
        ]
