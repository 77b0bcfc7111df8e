"""Reports on each hotel's channel mix, guest mix and cancellation patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.operators import business_mix
from roomtide.sources.workspace import Workspace

__all__ = [
    "channel_mix",
    "channel_mix_summary",
    "no_show_heatmap",
    "no_show_matrix",
    "guest_mix_countries",
    "guest_mix_segments",
]


def channel_mix(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    lookback_days: int = 180,
) -> DataFrame:
    """Rank each hotel's sales channels by revenue net of commission."""
    return business_mix.channel_mix(
        Workspace(spark, data_dir, store_dir).bookings(), lookback_days
    )


def channel_mix_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    lookback_days: int = 180,
) -> DataFrame:
    """Compute each hotel's total commission cost and blended take rate."""
    return business_mix.commission_totals(
        channel_mix(spark, data_dir, store_dir, lookback_days=lookback_days)
    )


def no_show_heatmap(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    lookback_days: int = 365,
) -> DataFrame:
    """Compute each hotel's cancellation rate by arrival weekday and month."""
    return business_mix.cancellation_heatmap(
        Workspace(spark, data_dir, store_dir).bookings(), lookback_days
    )


def no_show_matrix(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    lookback_days: int = 365,
) -> DataFrame:
    """Pivot the cancellation heatmap to one column per month for display."""
    return business_mix.heatmap_matrix(
        no_show_heatmap(spark, data_dir, store_dir, lookback_days=lookback_days)
    )


def guest_mix_countries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    lookback_days: int = 365,
    top_n: int = 10,
) -> DataFrame:
    """List each hotel's ``top_n`` most valuable guest countries."""
    return business_mix.top_countries(
        Workspace(spark, data_dir, store_dir).bookings(), lookback_days, top_n
    )


def guest_mix_segments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    lookback_days: int = 365,
) -> DataFrame:
    """Aggregate each hotel's bookings by market segment and report its share of repeat guests."""
    return business_mix.segment_mix(
        Workspace(spark, data_dir, store_dir).bookings(), lookback_days
    )
