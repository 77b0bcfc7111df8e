"""Streaming aggregation of booking-site events into daily totals and visits, each emitted exactly once.

Lateness is measured against the maximum event time read so far. An event is late if earlier deliveries had already
advanced that maximum more than ``ALLOWED_LATENESS_DAYS`` days past the event's own UTC day. The watermark delay is
one day longer, so the watermark never passes an event that is still accepted. Spark emits the windows behind the
watermark and evicts their state, along with the corresponding deduplication state.

Events with a null timestamp are dropped, and rows are deduplicated on all declared columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    session_window,
    struct,
    when,
    window,
)

from roomtide.functions.dates import utc_date
from roomtide.functions.numeric import fill_null
from roomtide.operators.grouping import sum_by_key
from roomtide.sources.schemas import EVENTS
from roomtide.sources.workspace import Workspace
from roomtide.streaming.ledger import Ledger
from roomtide.validation import require_range

__all__ = ["stream_site_activity", "stream_site_visits", "site_activity_state"]

ALLOWED_LATENESS_DAYS = 1
VISIT_GAP_MINUTES = 30
DAYS_PER_BATCH = 28
PURCHASE, UNKNOWN_TYPE = "purchase", "unknown"


def _is_late() -> Column:
    return datediff("read_on", utc_date(col("ts"))) > ALLOWED_LATENESS_DAYS


def _filter_and_deduplicate(journal_df: DataFrame) -> DataFrame:
    """Drop late events from the journal stream, apply the watermark and deduplicate."""
    on_time_df = journal_df.filter(~_is_late()).select(*EVENTS.names)
    return on_time_df.withWatermark(
        "ts", f"{ALLOWED_LATENESS_DAYS + 1} days"
    ).dropDuplicates()


def _count_and_sum_aggregates(count_alias: str, sum_alias: str) -> list[Column]:
    return [
        count("*").alias(count_alias),
        fill_null(F.sum("value"), 0.0).alias(sum_alias),
    ]


def daily_totals(events: DataFrame) -> DataFrame:
    """Return the event count and total value per event type in tumbling windows of one UTC day."""
    totals_df = events.groupBy(window("ts", "1 day"), "event_type").agg(
        *_count_and_sum_aggregates("n_events", "total_value")
    )
    return totals_df.select(
        utc_date(col("window.start")).alias("ds"),
        "event_type",
        "n_events",
        "total_value",
    )


def visits(events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Sessionize each user's events into visits, with the first and last event types and purchase totals.

    A visit ends after more than ``gap_minutes`` of inactivity, and always at midnight UTC. The daily cutoff keeps
    a continuously active bot from holding state indefinitely or skewing a single task. Events with a null user id
    are excluded, and timestamp ties are broken by event id and then by event type.
    """
    require_range("gap_minutes", gap_minutes, 1, 1440)
    sort_key = struct("ts", "event_id", "event_type")
    is_purchase = col("event_type") == PURCHASE
    user_events_df = events.filter(col("user_id").isNotNull()).withColumn(
        "ds", utc_date(col("ts"))
    )
    return (
        user_events_df.groupBy(
            "user_id", "ds", session_window("ts", f"{gap_minutes} minutes")
        )
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("n_events"),
            F.min(sort_key)["event_type"].alias("first_type"),
            F.max(sort_key)["event_type"].alias("last_type"),
            count_if(is_purchase).alias("n_purchases"),
            fill_null(F.sum(when(is_purchase, col("value"))), 0.0).alias(
                "purchase_value"
            ),
        )
        .drop("session_window")
    )


def _build_ledger(
    name: str, aggregate_fn: Callable[[DataFrame], DataFrame], output_schema: str
) -> Ledger:
    return Ledger(
        name=name,
        intake=f"{name}_intake",
        late_table=f"late_{name}",
        state_report=f"{name}_state",
        journal_columns="event_id bigint, ts timestamp, user_id bigint, event_type string, value double, read_on date",
        columns=output_schema,
        state_columns="batch_id bigint, watermark string, rows_read bigint, rows_held bigint, rows_evicted bigint",
        is_late=_is_late,
        closes=lambda journal_df: aggregate_fn(_filter_and_deduplicate(journal_df)),
        # Streaming deduplication shuffles every copy of an event to one task; batch deduplicates map-side first.
        tidy=lambda batch_df: batch_df.distinct(),
    )


ACTIVITY_LEDGER = _build_ledger(
    "site_activity",
    daily_totals,
    "ds date, event_type string, n_events bigint, total_value double",
)
VISITS_LEDGER = _build_ledger(
    "site_visits",
    visits,
    """
    user_id bigint, ds date, started_at timestamp, ended_at timestamp, n_events bigint, first_type string,
    last_type string, n_purchases bigint, purchase_value double
    """,
)


def _read_events(workspace: Workspace) -> DataFrame:
    events_df = workspace.input_stream("events").dropna(subset="ts")
    return events_df.fillna({"event_type": UNKNOWN_TYPE}).withColumn(
        "loaded_at", col("ts")
    )


def stream_site_activity(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Emit each day's event totals once the watermark passes that day, and return them with late-event totals.

    Each micro-batch covers ``days_per_batch`` days of events; this does not affect the results. A duplicate that
    arrives after the allowed lateness counts as late, since its deduplication state may already have been evicted.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    ACTIVITY_LEDGER.update(workspace, _read_events(workspace), days_per_batch)
    late_df = (
        ACTIVITY_LEDGER.late(workspace)
        .select(*EVENTS.names)
        .distinct()
        .withColumn("ds", utc_date(col("ts")))
    )
    late_totals_df = late_df.groupBy("ds", "event_type").agg(
        *_count_and_sum_aggregates("late_events", "late_value")
    )
    combined_df = ACTIVITY_LEDGER.closed(workspace).unionByName(
        late_totals_df, allowMissingColumns=True
    )
    return sum_by_key(combined_df.fillna(0), "ds", "event_type")


def stream_site_visits(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Sessionize each user's events into visits, and emit a visit once no on-time event can be added to it.

    Late events do not affect visits and are stored in the ``late_site_visits`` table. Only events with a user id
    advance the maximum event time.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    VISITS_LEDGER.update(
        workspace, _read_events(workspace).dropna(subset="user_id"), days_per_batch
    )
    return VISITS_LEDGER.closed(workspace)


def site_activity_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Emit the finalized daily totals, and return the number of state rows held and evicted per micro-batch."""
    workspace = Workspace(spark, data_dir, store_dir)
    ACTIVITY_LEDGER.update(workspace, _read_events(workspace), days_per_batch)
    return ACTIVITY_LEDGER.state(workspace)
