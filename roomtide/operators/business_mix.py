"""Recent booking metrics per hotel by channel, country, market segment and arrival day.

The lookback window is relative to each hotel's latest arrival. Window start dates are broadcast when the hotel
count is small enough; otherwise, bookings are pre-aggregated by day before the join. Neither path shuffles raw
booking rows by hotel, so a very large hotel does not become a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    date_from_unix_date,
    date_sub,
    lit,
    map_from_entries,
    month,
    posexplode,
    row_number,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from roomtide.functions.dates import DAY_NAMES, MONTH_NAMES
from roomtide.functions.numeric import to_cents, lookup, fill_null, safe_divide
from roomtide.operators.grouping import sum_by_key, top_n_per_group
from roomtide.sources.scratch import materialize
from roomtide.validation import require_range

MAX_BROADCAST_HOTELS = 1_000_000
AGENCY_CHANNEL = "TA/TO"

# Commission rate and display name for each distribution channel.
COMMISSION_RATES = {AGENCY_CHANNEL: 0.18, "Direct": 0.0, "Corporate": 0.05, "GDS": 0.10}
OTHER_COMMISSION_RATE = 0.12
CHANNEL_LABELS = {
    AGENCY_CHANNEL: "Online Travel Agency (OTA)",
    "Direct": "Direct (website / phone)",
    "Corporate": "Corporate accounts",
    "GDS": "Travel agent (GDS)",
    "Undefined": "Other",
}


def _recent_totals(
    bookings: DataFrame, lookback_days: int, **dimensions: Column
) -> DataFrame:
    """Aggregate bookings by hotel and the given dimensions over the lookback window.

    ``n_all`` and ``n_canceled`` are computed over all bookings; other metrics include only fulfilled bookings.
    """
    is_fulfilled = col("is_canceled") == 0
    measures = {
        "n_all": lit(1),
        "n_canceled": col("is_canceled"),
        "n_bookings": is_fulfilled.cast("int"),
        "n_repeat": when(is_fulfilled, col("is_repeated_guest")),
        "revenue": fill_null(when(is_fulfilled, col("revenue")), 0.0),
        "sum_adr": when(is_fulfilled, col("adr")),
        "n_adr": (is_fulfilled & col("adr").isNotNull()).cast("int"),
    }
    df = bookings.withColumns(dimensions | measures).select(
        "hotel_id", "arrival_date", *dimensions, *measures
    )

    start_date = date_sub(F.max("arrival_date"), lookback_days).alias("start")
    start_dates = materialize(bookings.groupBy("hotel_id").agg(start_date))
    n_hotels, min_start_day = start_dates.agg(
        count("*"), unix_date(F.min("start"))
    ).first()
    df = df.filter(col("arrival_date") >= date_from_unix_date(lit(min_start_day)))
    if n_hotels <= MAX_BROADCAST_HOTELS:
        joined_df = df.join(broadcast(start_dates), "hotel_id")
    else:
        joined_df = sum_by_key(df, "hotel_id", "arrival_date", *dimensions).join(
            start_dates, "hotel_id"
        )
    recent_df = joined_df.filter(col("arrival_date") >= col("start")).drop(
        "arrival_date", "start"
    )
    return sum_by_key(recent_df, "hotel_id", *dimensions).withColumn(
        "avg_adr", try_divide("sum_adr", "n_adr")
    )


def _order_by_amount_desc(amount_col: str, name: str) -> list[Column]:
    return [to_cents(col(amount_col)).desc(), col(name)]


def _hotel_total(name: str) -> Column:
    return F.sum(name).over(Window.partitionBy("hotel_id"))


def _hotel_rank(order: list[Column]) -> Column:
    return row_number().over(Window.partitionBy("hotel_id").orderBy(*order))


def channel_mix(bookings: DataFrame, lookback_days: int = 180) -> DataFrame:
    """Rank each hotel's channels by revenue net of commission, excluding channels with only cancellations."""
    require_range("lookback_days", lookback_days, 30, 730)
    channel = col("channel")
    gross_revenue = col("revenue")
    commission_rate = lookup(channel, COMMISSION_RATES, OTHER_COMMISSION_RATE)
    return (
        _recent_totals(bookings, lookback_days, channel=col("distribution_channel"))
        .filter(channel.isNotNull() & (col("n_bookings") > 0))
        .select(
            "hotel_id",
            "channel",
            lookup(channel, CHANNEL_LABELS, channel).alias("label"),
            "n_bookings",
            gross_revenue.alias("gross_revenue"),
            commission_rate.alias("commission_rate"),
            (gross_revenue * commission_rate).alias("commission_cost"),
            (gross_revenue - gross_revenue * commission_rate).alias("net_revenue"),
            "avg_adr",
            (col("n_canceled") / col("n_all")).alias("cancellation_rate"),
        )
        .withColumn(
            "rank_no", _hotel_rank(_order_by_amount_desc("net_revenue", "channel"))
        )
    )


def commission_totals(channels: DataFrame) -> DataFrame:
    """Aggregate ``channel_mix`` output per hotel, with commission as an amount and as a share of gross revenue."""
    return channels.groupBy("hotel_id").agg(
        F.sum("n_bookings").alias("total_bookings"),
        F.sum("gross_revenue").alias("total_gross_revenue"),
        F.sum("commission_cost").alias("total_commission"),
        F.sum("net_revenue").alias("total_net_revenue"),
        safe_divide(F.sum("commission_cost"), F.sum("gross_revenue")).alias(
            "blended_take_rate"
        ),
    )


def top_countries(
    bookings: DataFrame, lookback_days: int = 365, top_n: int = 10
) -> DataFrame:
    """Return each hotel's top guest countries by revenue."""
    require_range("lookback_days", lookback_days, 30, 2000)
    require_range("top_n", top_n, 1, 1000)
    country_totals = _recent_totals(bookings, lookback_days, country=col("country"))
    valid_df = country_totals.filter(
        col("country").isNotNull() & (col("n_bookings") > 0)
    )
    revenue_df = valid_df.select("hotel_id", "country", "n_bookings", "revenue")
    return top_n_per_group(
        revenue_df, ["hotel_id"], _order_by_amount_desc("revenue", "country"), top_n
    )


def segment_mix(bookings: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Rank each hotel's market segments by revenue and add the hotel's overall share of repeat guests."""
    require_range("lookback_days", lookback_days, 30, 2000)
    return (
        _recent_totals(bookings, lookback_days, market_segment=col("market_segment"))
        .filter(col("n_bookings") > 0)
        .withColumn(
            "repeat_share", _hotel_total("n_repeat") / _hotel_total("n_bookings")
        )
        .filter(col("market_segment").isNotNull())
        .withColumn(
            "rank_no", _hotel_rank(_order_by_amount_desc("revenue", "market_segment"))
        )
        .select(
            "hotel_id",
            "market_segment",
            "n_bookings",
            "revenue",
            "avg_adr",
            "rank_no",
            "repeat_share",
        )
    )


def cancellation_heatmap(bookings: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Compute each hotel's cancellation rate for all 7 x 12 arrival weekday and month cells; empty cells get 0."""
    require_range("lookback_days", lookback_days, 60, 2000)
    cell_no = weekday("arrival_date") * len(MONTH_NAMES) + month("arrival_date") - 1
    # Collect each hotel's cells into a single map, which is bounded at 84 entries.
    cell_maps = (
        _recent_totals(bookings, lookback_days, cell_no=cell_no)
        .groupBy("hotel_id")
        .agg(
            map_from_entries(
                collect_list(struct("cell_no", struct("n_all", "n_canceled")))
            ).alias("cells"),
            (F.sum("n_canceled") / F.sum("n_all")).alias("overall_rate"),
        )
    )
    cell = col("cells")[col("day_no") * len(MONTH_NAMES) + col("month_no")]
    return (
        cell_maps.select(
            "*", posexplode(lit(list(DAY_NAMES))).alias("day_no", "day_name")
        )
        .select("*", posexplode(lit(list(MONTH_NAMES))).alias("month_no", "month_name"))
        .select(
            "hotel_id",
            "day_name",
            "month_name",
            fill_null(cell["n_all"], 0).alias("n_bookings"),
            safe_divide(cell["n_canceled"], cell["n_all"]).alias("cancel_rate"),
            "overall_rate",
        )
    )


def heatmap_matrix(heatmap: DataFrame) -> DataFrame:
    """Pivot ``cancellation_heatmap`` output for display: one row per hotel and weekday, one column per month."""
    pivoted_df = (
        heatmap.groupBy("hotel_id", "day_name")
        .pivot("month_name", list(MONTH_NAMES))
        .max("cancel_rate")
    )
    return pivoted_df.toDF(*(name.lower() for name in pivoted_df.columns))
