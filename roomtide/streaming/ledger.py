"""Event-time window aggregations that are emitted once, with late rows routed to a side table.

Spark drops rows behind the watermark without reporting which ones. To avoid losing them, deliveries first go
through a ``LoadJournal``, which assigns each row an effective load date. Both the windows and the side table use
that date to determine whether a row is late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from roomtide.sources.scratch import create_local_df
from roomtide.sources.workspace import Workspace
from roomtide.streaming.journal import LoadJournal
from roomtide.streaming.sinks import get_append_sink_path, run_available_now
from roomtide.validation import require_range


@dataclass(frozen=True, kw_only=True)
class Ledger:
    """A watermarked window aggregation (``closes``) over journal rows, with the names and schemas of its outputs.

    ``state_columns`` is the schema of five micro-batch metrics: batch ID, watermark, input rows, state rows
    retained and state rows evicted. ``tidy`` preprocesses each delivery before it is written to the journal.
    """

    name: str
    intake: str
    late_table: str
    state_report: str
    journal_columns: str
    columns: str
    state_columns: str
    is_late: Callable[[], Column]
    closes: Callable[[DataFrame], DataFrame]
    tidy: Callable[[DataFrame], DataFrame] = lambda df: df

    def update(
        self, workspace: Workspace, stream_df: DataFrame, days_per_batch: int
    ) -> None:
        """Ingest a stream with ``loaded_at``, then finalize windows period by period. Resumes after an interruption."""
        require_range("days_per_batch", days_per_batch, 1, 100_000)
        journal = LoadJournal(
            workspace.spark, f"{workspace.stream_folder(self.intake)}/journal"
        )

        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            delivery_id = f"delivery{batch_id}"
            journal_df = journal.file(self.tidy(batch_df), delivery_id, days_per_batch)
            workspace.table(self.late_table).append(
                journal_df.filter(self.is_late()), delivery_id
            )

        run_available_now(
            workspace, {self.intake: stream_df.writeStream.foreachBatch(ingest_batch)}
        )
        report = workspace.report(self.state_report)
        processed_periods = {version.write_id for version in report.versions()}
        for period in journal.periods():
            if period.name not in processed_periods:
                report.append(
                    self._read_period(workspace, period.file_pattern).coalesce(1),
                    period.name,
                )

    def closed(self, workspace: Workspace) -> DataFrame:
        """Return all finalized windows."""
        if not workspace.report(self.state_report).exists():
            return create_local_df(workspace.spark, [], self.columns)
        return workspace.spark.read.schema(self.columns).parquet(
            get_append_sink_path(workspace, self.name)
        )

    def late(self, workspace: Workspace) -> DataFrame:
        """Return the journal rows that arrived after their window closed."""
        table = workspace.table(self.late_table)
        return (
            table.read()
            if table.exists()
            else create_local_df(workspace.spark, [], self.journal_columns)
        )

    def state(self, workspace: Workspace) -> DataFrame:
        """Return the metrics of all micro-batches processed so far."""
        report = workspace.report(self.state_report)
        return (
            report.read()
            if report.exists()
            else create_local_df(workspace.spark, [], self.state_columns)
        )

    def _read_period(self, workspace: Workspace, file_pattern: str) -> DataFrame:
        """Run the stream on a period's files and return batch metrics. The checkpoint tracks files already read."""
        windows_df = self.closes(
            workspace.spark.readStream.schema(self.journal_columns).parquet(
                file_pattern
            )
        )
        writer = windows_df.writeStream.outputMode("append").option(
            "path", get_append_sink_path(workspace, self.name)
        )
        (query,) = run_available_now(workspace, {self.name: writer.format("parquet")})
        batch_metrics = [
            (
                progress.batchId,
                progress.eventTime["watermark"],
                progress.numInputRows,
                sum(state.numRowsTotal for state in progress.stateOperators),
                sum(state.numRowsRemoved for state in progress.stateOperators),
            )
            for progress in query.recentProgress
            if progress.stateOperators
        ]
        return create_local_df(workspace.spark, batch_metrics, self.state_columns)
