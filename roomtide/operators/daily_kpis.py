"""Build the gap-free daily KPI table used by forecasts, pricing and briefings.

Bookings are first reduced to two additive summaries: totals per hotel and day, and counts per hotel and
rate. Both benefit from map-side aggregation, so even a hotel with a third of all bookings causes no
downstream skew. Summaries from separate loads can be unioned, which lets an incremental refresh avoid
rescanning historical bookings.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    month,
    sequence,
    struct,
    weekday,
    when,
    year,
)
from pyspark.sql.types import DoubleType

from roomtide.defaults import HISTORY_END, HISTORY_START
from roomtide.functions.numeric import (
    any_of,
    clip,
    fill_null,
    positive_or_default,
    safe_divide,
)
from roomtide.operators.quantiles import grouped_quantiles

KEYS = ("hotel_id", "ds")
REQUIRED_COLUMNS = (
    "hotel_id",
    "arrival_date",
    "is_canceled",
    "revenue",
    "adr",
    "lead_time",
    "total_stay",
    "total_of_special_requests",
)
DEFAULT_CAPACITY = 120

# Maps each daily mean column to its source booking column.
_MEAN_COLUMNS = {
    "avg_adr": "adr",
    "avg_lead_time": "lead_time",
    "avg_stay": "total_stay",
    "avg_special_req": "total_of_special_requests",
}
# Relative tolerance for change detection; smaller differences come from floating-point summation order.
_FLOAT_TOLERANCE = 1e-12


def capacity_or_default() -> Column:
    return positive_or_default(col("capacity"), DEFAULT_CAPACITY)


def filter_by_arrival_date(
    bookings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    return bookings.filter(col("arrival_date").between(first_day, last_day))


def aggregate_daily_totals(bookings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute counts, sums and any extra aggregates per hotel and arrival date."""
    return bookings.groupBy("hotel_id", col("arrival_date").alias("ds")).agg(
        count("*").alias("total_bookings"),
        F.sum("is_canceled").alias("cancellations"),
        fill_null(F.sum("revenue"), 0.0).alias("revenue"),
        count_if(col("adr").isNull()).alias("n_without_adr"),
        *(
            fill_null(F.sum(name), 0).alias(f"sum_{name}")
            for name in _MEAN_COLUMNS.values()
        ),
        *extra_aggs,
    )


def rate_counts(bookings: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count bookings by hotel, non-null rate and any extra grouping keys."""
    non_null_df = bookings.filter(col("adr").isNotNull())
    return non_null_df.groupBy("hotel_id", col("adr").alias("value"), *extra_keys).agg(
        count("*").alias("n")
    )


def _compute_booked_day_kpis(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute KPIs for days with bookings, imputing null rates with the hotel's median rate."""
    n_bookings = col("total_bookings")
    medians = grouped_quantiles(rates, ["hotel_id"], {"median_adr": 0.5})
    imputed_df = totals.join(medians, "hotel_id", "left").withColumn(
        "sum_adr", col("sum_adr") + col("n_without_adr") * col("median_adr")
    )
    return imputed_df.select(
        *KEYS,
        "total_bookings",
        "cancellations",
        "revenue",
        *(
            (col(f"sum_{name}") / n_bookings).alias(mean)
            for mean, name in _MEAN_COLUMNS.items()
        ),
        (col("n_without_adr") / n_bookings).alias("missing_rate"),
    )


def _fill_empty_days(booked_days: DataFrame, last_day: date) -> DataFrame:
    """Fill date gaps by exploding each booked day over the empty days after it, avoiding a calendar table join.

    Empty days have zero totals. Their means are linearly interpolated to the next booked day, or forward-filled
    after the last one.
    """
    hotel_window = Window.partitionBy("hotel_id").orderBy("ds")
    next_booked_day = fill_null(
        lead("ds").over(hotel_window), last_day + timedelta(days=1)
    )
    spans = booked_days.select(
        "*",
        datediff(next_booked_day, "ds").alias("span"),
        *(
            fill_null(lead(mean).over(hotel_window) - col(mean), 0.0).alias(
                f"step_{mean}"
            )
            for mean in _MEAN_COLUMNS
        ),
    )
    offset = col("offset")
    zero_fill_cols = [
        name for name in booked_days.columns if name not in (*KEYS, *_MEAN_COLUMNS)
    ]
    return (
        spans.withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
        .withColumns(
            {
                "ds": date_add("ds", offset),
                **{
                    name: when(offset == 0, col(name)).otherwise(0)
                    for name in zero_fill_cols
                },
                **{
                    mean: col(mean) + col(f"step_{mean}") * offset / col("span")
                    for mean in _MEAN_COLUMNS
                },
            }
        )
        .select(*booked_days.columns)
    )


def from_summaries(
    totals: DataFrame, rates: DataFrame, hotels: DataFrame, last_day: date
) -> DataFrame:
    """Build the KPI table from ``aggregate_daily_totals`` and ``rate_counts`` of arrivals through ``last_day``."""
    daily_df = _fill_empty_days(_compute_booked_day_kpis(totals, rates), last_day)
    n_fulfilled = col("total_bookings") - col("cancellations")
    occupancy = clip(n_fulfilled / capacity_or_default(), 0.0, 1.0)
    return daily_df.join(
        hotels.select("hotel_id", "capacity"), "hotel_id", "left"
    ).select(
        *daily_df.columns,
        n_fulfilled.alias("fulfilled_bookings"),
        occupancy.alias("occupancy_rate"),
        safe_divide(col("cancellations"), col("total_bookings")).alias(
            "cancellation_rate"
        ),
        (col("avg_adr") * occupancy).alias("revpar"),
        weekday("ds").alias("day_of_week"),
        month("ds").alias("month"),
        year("ds").alias("year"),
        (weekday("ds") >= 5).cast("int").alias("is_weekend"),
    )


def from_bookings(
    bookings: DataFrame,
    hotels: DataFrame,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Build one KPI row per hotel and day, from the hotel's first arrival in the period through ``last_day``."""
    filtered_df = filter_by_arrival_date(bookings, first_day, last_day)
    return from_summaries(
        aggregate_daily_totals(filtered_df), rate_counts(filtered_df), hotels, last_day
    )


def get_changed_rows(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the current KPI rows that are new or changed relative to the stored table."""

    def has_changed(name: str) -> Column:
        new, old = col(name), col("stored")[name]
        if isinstance(current.schema[name].dataType, DoubleType):
            return coalesce(
                F.abs(new - old) > _FLOAT_TOLERANCE * F.abs(old), ~new.eqNullSafe(old)
            )
        return ~new.eqNullSafe(old)

    value_cols = [name for name in current.columns if name not in KEYS]
    joined_df = current.join(
        stored.select(*KEYS, struct(*value_cols).alias("stored")), list(KEYS), "left"
    )
    return joined_df.filter(any_of(has_changed(name) for name in value_cols)).drop(
        "stored"
    )


def with_booking_growth(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add each KPI row's change in bookings since a previous snapshot, and flag rows that are new."""
    previous_counts = previous.select(
        *KEYS, col("total_bookings").alias("earlier_bookings")
    )
    return current.join(previous_counts, list(KEYS), "left").select(
        *current.columns,
        (col("total_bookings") - fill_null("earlier_bookings", 0)).alias(
            "added_bookings"
        ),
        col("earlier_bookings").isNull().alias("is_new"),
    )
