"""External signals per market: weather, events, competitor rates and economic indicators."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    dayofyear,
    first,
    last,
    lit,
    min_by,
)

from roomtide.functions.dates import explode_date_range
from roomtide.operators.grouping import top_n_per_group

SIGNALS = (
    "temperature_c",
    "precipitation_mm",
    "local_events",
    "holiday_flag",
    "competitor_adr",
    "cpi_yoy",
    "consumer_confidence",
    "search_trend",
)


def deduplicate_readings(readings_df: DataFrame) -> DataFrame:
    """Keep the earliest loaded row per market and day, since later revisions were not known at the time."""
    return readings_df.groupBy("market_id", "ds").agg(
        *(min_by(name, "loaded_at").alias(name) for name in SIGNALS)
    )


def build_signal_calendar(
    readings_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build a complete daily series per market, forward-filling gaps and then backfilling any that remain."""
    date_spine_df = (
        readings_df.select("market_id")
        .distinct()
        .withColumn("ds", explode_date_range(start_date, end_date))
    )
    observed_df = deduplicate_readings(
        readings_df.filter(col("ds").between(start_date, end_date))
    ).withColumn("seen", lit(True))

    market_window = Window.partitionBy("market_id").orderBy("ds")
    running_window = market_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Only leading gaps remain after the forward fill, so the series' first non-null value serves as the backfill.
    # A frame from the current row to the end would be recomputed for every row.
    full_window = market_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return date_spine_df.join(observed_df, ["market_id", "ds"], "left").select(
        "market_id",
        "ds",
        col("seen").isNotNull().alias("observed"),
        dayofyear("ds").alias("day_of_year"),
        *(
            coalesce(
                last(name, True).over(running_window),
                first(name, True).over(full_window),
            ).alias(name)
            for name in SIGNALS
        ),
    )


def with_market_id(df: DataFrame, hotels_df: DataFrame) -> DataFrame:
    return df.join(hotels_df.select("hotel_id", "market_id"), "hotel_id", "left")


def with_signals(daily_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Left join the signal columns on ``market_id`` and ``ds``; they are null for unmatched rows."""
    return daily_df.join(calendar_df, ["market_id", "ds"], "left").select(
        *daily_df.columns, *SIGNALS
    )


def compute_market_outlook(
    readings_df: DataFrame, today: date, n_days: int
) -> DataFrame:
    """Compute each market's share of event days and mean competitor rate over its next ``n_days`` reported days."""
    upcoming_df = deduplicate_readings(readings_df.filter(col("ds") >= today))
    return (
        top_n_per_group(upcoming_df, ["market_id"], ["ds"], n_days)
        .groupBy("market_id")
        .agg(
            avg("local_events").alias("event_share"),
            avg("competitor_adr").alias("competitor_adr"),
        )
    )
