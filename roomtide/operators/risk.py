"""Derive risk levels, actions and revenue at risk from served cancellation scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from roomtide.functions.dates import week_start
from roomtide.functions.numeric import TOLERANCE, above, case_when, lookup, fill_null
from roomtide.operators.classifier_metrics import threshold_sweep
from roomtide.operators.cleaning import is_invalid_rate
from roomtide.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5
# A shuffle join on only a few model versions would be heavily skewed. Above this count, it distributes well.
MAX_BROADCAST_VERSIONS = 100_000

# HIGH risk starts this margin above a model's threshold. The HIGH and MODERATE cutoffs each have a floor.
HIGH_MARGIN = 0.20
HIGH_FLOOR = 0.55
MODERATE_FLOOR = 0.30
ACTION_BY_RISK_LEVEL = {
    "HIGH": "deposit_or_overbook",
    "MODERATE": "confirmation_call",
    "LOW": "none",
}
RED_ABOVE, AMBER_ABOVE = 0.60, 0.35


def risk_level(
    probability: Column, threshold: Column, tolerance: float = 0.0
) -> Column:
    high_cutoff = greatest(threshold + HIGH_MARGIN, lit(HIGH_FLOOR))
    moderate_cutoff = greatest(threshold, lit(MODERATE_FLOOR))
    levels = [
        (probability > high_cutoff + tolerance, "HIGH"),
        (probability > moderate_cutoff + tolerance, "MODERATE"),
    ]
    return case_when(levels, "LOW")


def with_risk(scored_df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add ``risk_level`` and ``action`` to rows with a ``cancel_prob`` and their model's ``threshold``."""
    risk_df = scored_df.withColumn(
        "risk_level", risk_level(col("cancel_prob"), col("threshold"), tolerance)
    )
    return risk_df.withColumn("action", lookup(col("risk_level"), ACTION_BY_RISK_LEVEL))


def filter_valid_scores(score_log_df: DataFrame) -> DataFrame:
    return score_log_df.filter(col("cancel_prob").between(0, 1))


def get_latest_scores(scores_df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces frequently scored bookings before the shuffle."""
    other_columns = [
        name
        for name in scores_df.columns
        if name not in (*keys, "scored_at", "score_id")
    ]
    latest_df = scores_df.groupBy(*keys).agg(
        F.max(struct("scored_at", "score_id", *other_columns)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*")


def join_scores_to_outcomes(
    score_log_df: DataFrame, bookings_df: DataFrame
) -> DataFrame:
    """Join the latest valid score per booking and model version to the booking's outcome and stay details."""
    stays_df = bookings_df.select(
        "booking_id", "hotel_id", "is_canceled", "arrival_date", "adr", "total_stay"
    )
    return get_latest_scores(
        filter_valid_scores(score_log_df), "booking_id", "model_version"
    ).join(stays_df, "booking_id")


def risk_bands(outcomes_df: DataFrame) -> DataFrame:
    """Classify each booking's risk from its latest score, using the best threshold for that score's model version."""
    best_df = threshold_sweep(outcomes_df, ["model_version"]).filter("is_best")
    thresholds_df = materialize(
        best_df.select("model_version", (col("threshold_pct") / 100).alias("threshold"))
    )
    if thresholds_df.count() <= MAX_BROADCAST_VERSIONS:
        thresholds_df = broadcast(thresholds_df)
    probability = col("cancel_prob")
    band = case_when(
        [
            (above(probability, RED_ABOVE), "red"),
            (above(probability, AMBER_ABOVE), "amber"),
        ],
        "green",
    )
    risk_df = with_risk(
        get_latest_scores(outcomes_df, "booking_id").join(
            thresholds_df, "model_version"
        ),
        TOLERANCE,
    )
    return risk_df.withColumn("display_band", band)


def revenue_at_risk(risk_df: DataFrame) -> DataFrame:
    """Aggregate expected and actual cancellations and lost revenue by hotel, arrival week and risk level."""
    adr = col("adr")
    is_canceled = col("is_canceled") == 1
    booking_value = fill_null(when(~is_invalid_rate(adr), adr * col("total_stay")), 0.0)
    return (
        risk_df.filter(col("arrival_date").isNotNull())
        .groupBy(
            "hotel_id",
            week_start(col("arrival_date")).alias("week_start"),
            "risk_level",
        )
        .agg(
            count("*").alias("n_bookings"),
            F.sum(booking_value).alias("booked_value"),
            F.sum("cancel_prob").alias("expected_cancels"),
            F.sum(booking_value * col("cancel_prob")).alias("expected_loss"),
            count_if(is_canceled).alias("actual_cancels"),
            F.sum(when(is_canceled, booking_value).otherwise(0.0)).alias("actual_loss"),
        )
    )
