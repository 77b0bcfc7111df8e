"""Business day close: final daily totals are emitted once, and late bookings are tracked separately.

An arrival day closes at midnight UTC, a fixed number of days after it starts. The watermark follows the latest
load time seen so far. Each booking opens a session window that runs from its load date until its arrival day
closes. All windows for a hotel and day share the same end, so they merge into one, which Spark emits and evicts
from state when the watermark reaches that end. A late booking opens no window but still advances the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    datediff,
    greatest,
    lit,
    make_interval,
    session_window,
    timestamp_seconds,
    unix_date,
)

from roomtide.functions.numeric import fill_null
from roomtide.sources.workspace import Workspace
from roomtide.streaming.ledger import Ledger

__all__ = ["stream_day_close", "day_close_state"]

LEDGER = "day_ledger"
LATE_TABLE = "late_bookings"
STATE_REPORT = "day_close_state"
CLOSES_AFTER_DAYS = 2
DAYS_PER_BATCH = 730

_INTAKE_NAME = "day_close_intake"
_SECONDS_PER_DAY = 86_400
_JOURNAL_SCHEMA = """
    booking_id bigint, hotel_id bigint, ds date, is_canceled int, revenue double, loaded_at timestamp, read_on date
"""
_LEDGER_SCHEMA = "hotel_id bigint, ds date, total_bookings bigint, cancellations bigint, revenue double"
_STATE_SCHEMA = "batch_id bigint, clock string, rows_read bigint, open_days bigint, closed_days bigint"


def _days_until_close() -> Column:
    """Return the number of days until a booking's arrival day closes, or 0 if the booking is late."""
    return greatest(datediff("ds", "read_on") + CLOSES_AFTER_DAYS, lit(0))


def closed_days(journal: DataFrame) -> DataFrame:
    """Aggregate on-time bookings in the journal stream by hotel and day, emitting each total once the day closes."""
    # Days close at midnight, so daily granularity is enough and allows partial aggregation before the shuffle.
    event_time = timestamp_seconds(unix_date("read_on").cast("long") * _SECONDS_PER_DAY)
    # Use hours because day length in the session time zone can vary with daylight saving time.
    gap_duration = make_interval(hours=_days_until_close() * 24)
    return (
        journal.withColumn("clock", event_time)
        .withWatermark("clock", "0 seconds")
        .groupBy("hotel_id", "ds", session_window("clock", gap_duration))
        .agg(
            count("*").alias("total_bookings"),
            F.sum("is_canceled").alias("cancellations"),
            fill_null(F.sum("revenue"), 0.0).alias("revenue"),
        )
        .drop("session_window")
    )


_DAILY_LEDGER = Ledger(
    name=LEDGER,
    intake=_INTAKE_NAME,
    late_table=LATE_TABLE,
    state_report=STATE_REPORT,
    journal_columns=_JOURNAL_SCHEMA,
    columns=_LEDGER_SCHEMA,
    state_columns=_STATE_SCHEMA,
    is_late=lambda: _days_until_close() == 0,
    closes=closed_days,
)


def _close_daily_windows(workspace: Workspace, days_per_batch: int) -> None:
    bookings_df = (
        workspace.input_stream("bookings")
        .withColumnRenamed("arrival_date", "ds")
        .dropna(subset="ds")
    )
    projected_df = bookings_df.select(
        "booking_id", "hotel_id", "ds", "is_canceled", "revenue", "loaded_at"
    )
    _DAILY_LEDGER.update(workspace, projected_df, days_per_batch)


def stream_day_close(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Append each hotel's daily totals to the ledger at close, and return them joined with late booking totals.

    Each micro-batch covers ``days_per_batch`` days of load time; this setting does not affect the results.
    Bookings without an arrival date are ignored. A booking delivered after its day has closed is late regardless
    of its ``loaded_at``, so ledger rows are immutable and no booking is lost.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    _close_daily_windows(workspace, days_per_batch)
    ledger_df = _DAILY_LEDGER.closed(workspace)
    late_df = _DAILY_LEDGER.late(workspace)
    late_totals_df = late_df.groupBy("hotel_id", "ds").agg(
        count("*").alias("late_bookings"), F.sum("revenue").alias("late_revenue")
    )
    return ledger_df.join(late_totals_df, ["hotel_id", "ds"], "full").fillna(0)


def day_close_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Close the days that are due and return the number of hotel-days each micro-batch closed and left open."""
    workspace = Workspace(spark, data_dir, store_dir)
    _close_daily_windows(workspace, days_per_batch)
    return _DAILY_LEDGER.state(workspace)
