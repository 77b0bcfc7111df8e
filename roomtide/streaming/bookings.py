"""Streaming jobs that incrementally update booking tables and cancellation risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, lit, struct

from roomtide.functions.dates import utc_date
from roomtide.functions.numeric import fill_null
from roomtide.operators import features, feed, risk
from roomtide.plans.cancellations import stored_classifier
from roomtide.sources.workspace import Workspace
from roomtide.streaming.repeats import deduplicate_by_key
from roomtide.streaming.sinks import append_streams, upsert_stream

__all__ = [
    "stream_daily_bookings",
    "stream_feed_ingest",
    "stream_latest_risk",
    "stream_request_scoring",
]

# A booking is normally loaded the morning after its arrival date.
LATE_AFTER_DAYS = 1


def stream_daily_bookings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Incrementally update daily booking totals per hotel, including late bookings."""
    workspace = Workspace(spark, data_dir, store_dir)
    bookings_df = workspace.input_stream("bookings", files_per_batch).filter(
        col("arrival_date").isNotNull()
    )
    totals_df = bookings_df.groupBy("hotel_id", col("arrival_date").alias("ds")).agg(
        count("*").alias("total_bookings"),
        F.sum("is_canceled").alias("cancellations"),
        (F.sum("is_canceled") / count("*")).alias("cancellation_rate"),
        fill_null(F.sum("revenue"), 0.0).alias("revenue"),
        avg("adr").alias("avg_adr"),
        count_if(
            datediff(utc_date(col("loaded_at")), "arrival_date") > LATE_AFTER_DAYS
        ).alias("late_bookings"),
    )
    return upsert_stream(
        workspace, "live_daily_bookings", totals_df, ["hotel_id", "ds"]
    )


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Append each feed line exactly once to the typed table or the quarantine table, and return counts by outcome."""
    workspace = Workspace(spark, data_dir, store_dir)
    lines_df = workspace.input_stream("booking_feed", files_per_batch)
    accepted_df = feed.accepted_lines(lines_df)
    rejected_df = feed.rejected_lines(lines_df)
    tables = append_streams(
        workspace, feed_accepted=accepted_df, feed_quarantine=rejected_df
    )
    return feed.count_outcomes(feed.union_line_outcomes(*tables))


def stream_latest_risk(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Upsert each booking's latest cancellation risk, handling duplicate and out-of-order scores."""
    workspace = Workspace(spark, data_dir, store_dir)
    scores_df = deduplicate_by_key(
        risk.filter_valid_scores(workspace.input_stream("score_log", files_per_batch)),
        "score_id",
    )
    latest_risk_df = (
        scores_df.groupBy("booking_id")
        .agg(
            F.max(struct("scored_at", "score_id", "cancel_prob")).alias("latest"),
            count("*").alias("n_scores"),
            F.max("cancel_prob").alias("peak_prob"),
        )
        .select(
            "booking_id",
            "latest.score_id",
            "latest.scored_at",
            "latest.cancel_prob",
            "n_scores",
            "peak_prob",
        )
        .withColumn(
            "risk_level",
            risk.risk_level(col("cancel_prob"), lit(risk.DEFAULT_THRESHOLD)),
        )
    )
    return upsert_stream(workspace, "live_risk", latest_risk_df, ["booking_id"])


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Deduplicate incoming booking requests and score them with the stored classifier."""
    workspace = Workspace(spark, data_dir, store_dir)
    raw_requests_df = workspace.input_stream("booking_requests", files_per_batch)
    requests_df = features.complete_requests(
        deduplicate_by_key(raw_requests_df, "request_id")
    )
    scored_df = risk.with_risk(stored_classifier(workspace).score(requests_df))
    (result_df,) = append_streams(
        workspace,
        request_scores=scored_df.select(
            "request_id",
            "hotel_id",
            "n_defaulted",
            "cancel_prob",
            "threshold",
            "risk_level",
        ),
    )
    return result_df
