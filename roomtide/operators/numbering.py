"""Assign consecutive row numbers across a whole table without a single-partition sort."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roomtide.defaults import SEED
from roomtide.functions.numeric import seeded_hash
from roomtide.functions.packing import pack_rows, unpack_rows
from roomtide.operators.grouping import full_parallelism
from roomtide.sources.scratch import materialize

# monotonically_increasing_id stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33

ROWS_PER_TASK = 2_000_000
# A task holds its rows twice: to number them and to sort them for writing. Both would spill if they exceeded memory.
BYTES_PER_TASK = 128 << 20
_FIELD_BYTES, _TEXT_BYTES = 8, 16
_RANGES_PER_TASK = 8
# A task buffers this much before serialising one block per target partition. Larger blocks compress better.
_MAX_BUFFER_BYTES = 64 << 20
_BLOCK_SCHEMA = "_task int, size long, block binary"
_ROWS_PER_BATCH = 10_000


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Prepend a column that numbers the rows 1..N. ``order`` must uniquely identify each row.

    Rows are range-partitioned and sorted, so even a skewed leading value is spread over many tasks, then
    materialized with their offset in the partition. A row's number is that offset plus the row counts of all
    earlier partitions, regardless of the range boundaries Spark chose or of task retries.
    """
    sorted_df = df.repartitionByRange(
        full_parallelism(df.sparkSession), *order
    ).sortWithinPartitions(*order)
    indexed_df = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("_range", shiftright("_id", _ROW_OFFSET_BITS))
    partition_counts = indexed_df.groupBy("_range").count()
    preceding_rows = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = materialize(
        partition_counts.select("_range", preceding_rows.alias("_before"))
    )
    row_number = col("_before") + col("_id") % (1 << _ROW_OFFSET_BITS) + 1
    return indexed_df.join(offsets, "_range").select(
        row_number.alias(name), *df.columns
    )


def _with_range_index(keyed_df: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``_piece``, the number of the group's sorted cut points at or below the row's key, using binary search."""
    max_cuts = cuts.agg(F.max(F.size("_cuts"))).first()[0] or 0
    if not max_cuts:
        return keyed_df.withColumn("_piece", lit(0))

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            try_element_at("_cuts", index + step) <= col("_key"), index + step
        ).otherwise(index)

    steps = lit([2**power for power in reversed(range(max_cuts.bit_length()))])
    return keyed_df.join(cuts, "_group", "left").withColumn(
        "_piece", aggregate(steps, lit(0), advance_index)
    )


def _serialise_blocks(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sorted_batch = pa.concat_batches(batches).sort_by("_task")
    task_ids, starts, lengths = np.unique(
        sorted_batch["_task"].to_numpy(), return_index=True, return_counts=True
    )
    sizes, blocks = zip(*map(pack_rows, map(sorted_batch.slice, starts, lengths)))
    return pa.record_batch({"_task": task_ids, "size": sizes, "block": blocks})


def _pack_by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= _MAX_BUFFER_BYTES:
            yield _serialise_blocks(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield _serialise_blocks(buffer)


def _shuffle_and_number(
    assigned_df: DataFrame, n_tasks: int, columns: StructType, name: str
) -> DataFrame:
    """Shuffle rows by ``_task`` and number each partition consecutively, offset by its minimum ``_before``.

    Rows are shuffled as compressed columnar blocks. A row-wise shuffle takes several times the space, and beyond
    a few hundred partitions Spark also sorts on the map side and spills every row.
    """
    use_large_types = (
        assigned_df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    arrow_schema = to_arrow_schema(
        assigned_df.schema, prefers_large_types=use_large_types
    )

    def number_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = (
            pair
            for batch in batches
            for pair in zip(batch["size"].to_pylist(), batch["block"])
        )
        if blocks := [unpack_rows(size, block, arrow_schema) for size, block in packed]:
            partition = pa.concat_batches(blocks)
            blocks.clear()
            order = pc.sort_indices(
                partition,
                [("_before", "ascending"), ("_key", "ascending")],
                null_placement="at_start",
            )
            row_numbers = pa.array(
                pc.min(partition["_before"]).as_py() + 1 + np.arange(len(partition))
            )
            for start in range(0, len(partition), _ROWS_PER_BATCH):
                batch_slice = slice(start, start + _ROWS_PER_BATCH)
                yield partition.select(columns.names).take(
                    order[batch_slice]
                ).add_column(0, name, row_numbers[batch_slice])

    shuffled_df = assigned_df.mapInArrow(_pack_by_task, _BLOCK_SCHEMA).repartitionById(
        n_tasks, "_task"
    )
    return shuffled_df.mapInArrow(
        number_partition, StructType([StructField(name, LongType()), *columns])
    )


def number_by_keys(
    df: DataFrame,
    group: Column,
    key: Column,
    name: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Number wide rows 1..N by ``group``, such as a day, and then by an integer ``key`` that is unique within it.

    Unlike ``number_rows``, this never materializes the wide rows. Hash-sampled keys split each group into ranges,
    and each range's offset is computed from row counts over those two columns alone. The rows are then shuffled
    once, into partitions of consecutive numbers and of bounded size, regardless of row count or group skew.
    A partition has about ``rows_per_task`` rows, or fewer if they are too wide to be sorted in memory.
    """
    row_bytes = sum(
        _FIELD_BYTES + _TEXT_BYTES * isinstance(field.dataType, StringType)
        for field in df.schema
    )
    rows_per_task = min(rows_per_task, BYTES_PER_TASK // row_bytes)
    spark = df.sparkSession
    keyed_df = df.withColumns({"_group": group, "_key": key})
    is_cut_point = (
        pmod(seeded_hash(col("_key"), SEED), max(rows_per_task // _RANGES_PER_TASK, 1))
        == 0
    )
    cuts = (
        keyed_df.where(is_cut_point)
        .groupBy("_group")
        .agg(sort_array(collect_list("_key")).alias("_cuts"))
    )
    ranged_df = _with_range_index(keyed_df, materialize(cuts))
    preceding_rows = F.sum("count").over(Window.orderBy("_group", "_piece")) - col(
        "count"
    )
    range_offsets = materialize(
        ranged_df.groupBy("_group", "_piece")
        .count()
        .withColumn("_before", preceding_rows)
    )

    n_rows = range_offsets.agg(F.sum("count")).first()[0] or 0
    n_tasks = max(n_rows // rows_per_task + 1, spark.sparkContext.defaultParallelism)
    task_id = expr(f"_before div {n_rows // n_tasks + 1}").cast("int").alias("_task")
    assigned_df = ranged_df.join(
        range_offsets.select("_group", "_piece", "_before", task_id),
        ["_group", "_piece"],
    )
    return _shuffle_and_number(
        assigned_df.select("_task", "_before", "_key", *df.columns),
        n_tasks,
        df.schema,
        name,
    )
