"""Streaming sinks that process all available input files with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roomtide.sources.workspace import Workspace


def run_available_now(
    workspace: Workspace, writers: Mapping[str, DataStreamWriter]
) -> list[StreamingQuery]:
    """Run the named streams concurrently, each from its checkpoint, until all available input is processed."""
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{workspace.stream_folder(name)}/checkpoint"
            )
            queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return queries


def get_append_sink_path(workspace: Workspace, name: str) -> str:
    return f"{workspace.stream_folder(name)}/rows"


def append_streams(
    workspace: Workspace, *partition_by: str, **streams: DataFrame
) -> list[DataFrame]:
    """Concurrently append each stream to the Parquet table of the same name, and return the tables."""
    sink_paths = {name: get_append_sink_path(workspace, name) for name in streams}
    writers = {
        name: df.writeStream.format("parquet")
        .option("path", sink_paths[name])
        .partitionBy(list(partition_by))
        for name, df in streams.items()
    }
    run_available_now(workspace, writers)
    return [
        workspace.spark.read.schema(df.schema).parquet(sink_paths[name])
        for name, df in streams.items()
    ]


def upsert_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    keys: Sequence[str],
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Apply ``transform_batch`` to each micro-batch, upsert the result into the named table, and return the table."""
    table = workspace.table(name)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_id = f"batch{batch_id}"
        if table.has_write(write_id):
            # Streaming state advances only when a batch is evaluated, so write replayed batches to the noop sink.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(transform_batch(batch_df), keys, write_id)

    run_available_now(
        workspace,
        {name: stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)},
    )
    return table.read()
