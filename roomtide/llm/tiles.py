"""Skew-tolerant pairwise comparison of the rows within each index bucket.

An oversized bucket is hash-partitioned into blocks, and every pair of blocks forms a tile. Each pair of rows is
then compared in exactly one tile, tile sizes are bounded, and pairs are never materialized as DataFrame rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from roomtide.llm.arrays import find_run_starts
from roomtide.llm.staging import stage

TileComparator = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no tile spans two batches, and yield each batch with its tile offsets."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts = find_run_starts(*(rows[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        remainder = rows[starts[-1] :]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def compare_within_buckets(
    entries: DataFrame,
    bucket_cols: Sequence[str],
    block_rows: int,
    compare: TileComparator,
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles and their offsets.

    ``entries`` must have a ``node`` column that is unique within each bucket, and ``bucket_cols`` must be non-null
    integer columns. Each tile is sorted by an added ``side`` column: rows with side -1 should be compared with
    rows with side 1, and rows with side 0 with each other. Blocks average at most ``block_rows`` rows.
    """
    block_counts = entries.groupBy(*bucket_cols).agg(
        ceil(count("*") / block_rows).alias("n_blocks")
    )
    skewed_buckets = stage(block_counts.filter("n_blocks > 1"))
    block = pmod(xxhash64("node"), "n_blocks")
    other_block = col("other")
    keys = [*bucket_cols, "tile"]
    tiles = (
        entries.join(skewed_buckets, list(bucket_cols), "left")
        .fillna({"n_blocks": 1})
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .select(
            *entries.columns,
            (
                least(block, other_block) * col("n_blocks")
                + greatest(block, other_block)
            ).alias("tile"),
            signum(block - other_block).cast("tinyint").alias("side"),
        )
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compare(rows, bounds) for rows, bounds in rebatch_by_tile(batches, keys)
        )

    return (
        tiles.repartition(*keys)
        .sortWithinPartitions(*keys, "side")
        .mapInArrow(compare_tiles, schema)
    )
