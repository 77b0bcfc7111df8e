"""Helpers for per-group ranking, aggregation and repartitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_no``.

    Spark applies the limit in every task before the shuffle, so a large group is never sent whole to one partition.
    """
    ranked = df.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("rank_no") <= limit)


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum every other column."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def full_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into ``full_parallelism`` partitions.

    Without an explicit count, AQE coalesces small partitions, which leaves cores idle during CPU-heavy work.
    """
    return df.repartition(full_parallelism(df.sparkSession), *keys)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core before expensive per-row work, unless 75% of cores would already be used.

    Spark packs files into partitions and often ends up just short of one per core. In that case a full shuffle
    would cost more than the extra parallelism saves.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 4 * df.rdd.getNumPartitions() >= 3 * cores else df.repartition(cores)
