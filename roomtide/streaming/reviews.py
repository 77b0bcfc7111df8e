"""Streaming jobs for guest reviews and their model replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    struct,
    unix_micros,
    when,
)

from roomtide.functions.dates import utc_date, week_start
from roomtide.functions.numeric import lookup, fill_null
from roomtide.operators import sentiment
from roomtide.operators.model_replies import HTTP_OK, LABELS
from roomtide.sources.scratch import materialize
from roomtide.sources.workspace import Workspace
from roomtide.streaming.repeats import deduplicate_by_key
from roomtide.streaming.sinks import append_streams, get_append_sink_path, upsert_stream

__all__ = ["stream_review_sentiment", "stream_review_reply_match"]

# Engine name for each task whose replies can be matched to a review, in priority order.
ENGINE_BY_TASK = {"sentiment": "hosted", "llm": "llm"}
FALLBACK_ENGINE = "lexicon"
MAX_WAIT_SECONDS = 3600

_MICROS_PER_SECOND = 1_000_000
# The event log is partitioned into periods of this length, which must exceed MAX_WAIT_SECONDS.
_PERIOD_SECONDS = 7 * 86_400


def stream_review_sentiment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Incrementally update weekly lexicon-based sentiment per hotel from deduplicated reviews."""
    workspace = Workspace(spark, data_dir, store_dir)
    table_name = "live_review_sentiment"
    keys = ["hotel_id", "week_start"]
    lexicon_df = workspace.input("lexicon")

    def compute_running_totals(batch_df: DataFrame) -> DataFrame:
        batch_totals_df = (
            sentiment.lexicon_scores(batch_df, ["review_id", *keys], lexicon_df)
            .groupBy(*keys)
            .agg(
                count("*").alias("n_reviews"),
                *(
                    count_if(col("label") == label).alias(f"n_{label.lower()}")
                    for label in reversed(LABELS)
                ),
                F.sum("polarity").alias("sum_polarity"),
            )
        )
        if not workspace.has_table(table_name):
            return batch_totals_df
        metric_cols = batch_totals_df.drop(*keys).columns
        previous_df = (
            workspace.table(table_name)
            .read()
            .select(*keys, struct(*metric_cols).alias("earlier"))
        )
        updated_cols = {
            column: col(column) + fill_null(f"earlier.{column}", 0)
            for column in metric_cols
        }
        return (
            batch_totals_df.join(previous_df, keys, "left")
            .withColumns(updated_cols)
            .drop("earlier")
        )

    raw_reviews_df = workspace.input_stream("reviews", files_per_batch)
    week = week_start(utc_date(col("received_at")))
    reviews_df = raw_reviews_df.select(
        "review_id", "hotel_id", week.alias("week_start"), "text"
    )
    weekly_df = upsert_stream(
        workspace,
        table_name,
        deduplicate_by_key(reviews_df, "review_id"),
        keys,
        compute_running_totals,
    )
    return weekly_df.withColumn(
        "avg_polarity", col("sum_polarity") / col("n_reviews")
    ).drop("sum_polarity")


def _time_bucket(epoch_micros: Column) -> Column:
    return floor(epoch_micros / (_PERIOD_SECONDS * _MICROS_PER_SECOND))


def _union_review_events(reviews_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Union reviews and valid replies into one narrow event stream. Review events have a null ``task``."""
    event_time = unix_micros("received_at").alias("at")
    valid_df = replies_df.filter(
        col("task").isin(*ENGINE_BY_TASK) & (col("http_status") == HTTP_OK)
    ).dropna(subset="review_id")
    reply_events_df = valid_df.select("review_id", "task", "reply_id", event_time)
    events_df = reviews_df.select("review_id", "hotel_id", event_time).unionByName(
        reply_events_df, allowMissingColumns=True
    )
    return events_df.withColumn("period", _time_bucket(col("at")))


def _get_affected_events(event_log_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the reviews whose match this batch could change, plus all replies that could be on time for them."""
    candidate_period = explode(
        array(
            _time_bucket(col("at") - MAX_WAIT_SECONDS * _MICROS_PER_SECOND),
            _time_bucket(col("at")),
        )
    )
    review_periods = {
        period for (period,) in batch_df.select(candidate_period).distinct().collect()
    }
    pruned_df = event_log_df.filter(
        col("period").isin(review_periods | {period + 1 for period in review_periods})
    )
    candidates_df = pruned_df.filter(
        col("task").isNotNull() | col("period").isin(review_periods)
    )
    return candidates_df.join(
        batch_df.select("review_id").distinct(), "review_id", "left_semi"
    )


def _select_best_matches(events_df: DataFrame) -> DataFrame:
    is_review = col("task").isNull()
    reviews_df = (
        events_df.filter(is_review)
        .select("review_id", "hotel_id", col("at").alias("asked_at"))
        .distinct()
    )
    replies_df = events_df.filter(~is_review).select(
        "review_id", "task", "reply_id", "at"
    )
    wait_micros = col("at") - col("asked_at")
    priority = lookup(
        col("task"), {task: rank for rank, task in enumerate(ENGINE_BY_TASK)}
    )
    candidate = struct(
        priority,
        "reply_id",
        floor(wait_micros / _MICROS_PER_SECOND).alias("wait_seconds"),
        "task",
    )
    # Materialize the reviews so Spark can split skewed join partitions when one review has many replies.
    best_matches_df = (
        materialize(reviews_df)
        .join(replies_df, "review_id", "left")
        .groupBy("review_id", "hotel_id")
        .agg(
            F.min(
                when(
                    wait_micros.between(0, MAX_WAIT_SECONDS * _MICROS_PER_SECOND),
                    candidate,
                )
            ).alias("best")
        )
    )
    engine = lookup(col("best.task"), ENGINE_BY_TASK, FALLBACK_ENGINE).alias("engine")
    return best_matches_df.select(
        "review_id", "hotel_id", engine, "best.reply_id", "best.wait_seconds"
    )


def stream_review_reply_match(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Match each review to the best reply received within the next hour, falling back to the lexicon engine.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict its state. Instead, both
    are appended to an event log partitioned by week. Each micro-batch recomputes matches only for the affected
    reviews and reads only the partitions around its events.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    reviews_df, replies_df = (
        workspace.input_stream(name, files_per_batch)
        for name in ("reviews", "model_replies")
    )
    (event_log_df,) = append_streams(
        workspace, "period", review_events=_union_review_events(reviews_df, replies_df)
    )
    if not event_log_df.inputFiles():
        return _select_best_matches(event_log_df)
    event_log_path = get_append_sink_path(workspace, "review_events")

    def recompute_matches(batch_df: DataFrame) -> DataFrame:
        return _select_best_matches(
            _get_affected_events(
                batch_df.sparkSession.read.schema(event_log_df.schema).parquet(
                    event_log_path
                ),
                batch_df,
            )
        )

    event_stream_df = spark.readStream.schema(event_log_df.schema).parquet(
        event_log_path
    )
    return upsert_stream(
        workspace,
        "live_review_matches",
        event_stream_df,
        ["review_id"],
        recompute_matches,
    )
