"""Build each hotel manager's morning briefing: headline KPIs, alerts and recommended actions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    date_format,
    format_string,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from roomtide.functions.numeric import above, below, lookup
from roomtide.functions.reshape import make_struct
from roomtide.operators import kpi_reports
from roomtide.operators.issued_forecasts import get_upcoming_days

# Alerts and actions always use the last week, regardless of the period covered by the headline KPIs.
DAYS_PER_WEEK = 7
OUTLOOK_DAYS = 30

# Alert thresholds. Factors are relative to the week before last (cancellations) or the last week (demand).
HIGH_CANCEL_RATE = 0.35
RISING_CANCEL_RATE = 0.20
RISING_CANCEL_FACTOR = 1.3
LOW_OCCUPANCY, STRONG_OCCUPANCY = 0.50, 0.85
SPIKE_OCCUPANCY, SPIKE_FACTOR = 0.80, 1.2

# Maps each action, in priority order, to the (metric, comparator, threshold) that triggers it.
ACTION_RULES = {
    "review_deposits": ("cancel_rate", above, 0.30),
    "flash_discount": ("occupancy", below, 0.55),
    "raise_rates": ("occupancy", above, 0.80),
    "book_direct": ("ota_share", above, 0.55),
}
SPARE_ACTION, ACTION_COUNT = "guest_experience", 3


def _with_outlook(
    period_kpis: DataFrame, occupancy_forecast: DataFrame, today: date
) -> DataFrame:
    """Add an ``outlook`` array of each hotel's upcoming daily forecasts, empty if the hotel has no forecast."""
    upcoming_df = get_upcoming_days(
        occupancy_forecast, today + timedelta(days=1), OUTLOOK_DAYS
    )
    outlook_df = upcoming_df.groupBy("hotel_id").agg(
        sort_array(
            collect_list(struct("ds", "yhat", "yhat_lower", "yhat_upper"))
        ).alias("outlook")
    )
    return period_kpis.join(outlook_df, "hotel_id", "left").withColumn(
        "outlook", coalesce("outlook", array())
    )


def _build_alerts() -> Column:
    cancel_rate = col("cancel_rate")
    occupancy = col("occupancy")
    outlook = col("outlook")
    peak_occupancy = array_max(outlook["yhat"])
    peak_date = get(
        outlook["ds"], array_position(outlook["yhat"], peak_occupancy).cast("int") - 1
    )

    def make_alert(
        name: str, level: str, observed: Column | None = None, day: Column | None = None
    ) -> Column:
        details = {
            "observed": lit(observed).cast("double"),
            "peak_date": lit(day).cast("date"),
        }
        return make_struct(alert=name, level=level, **details)

    is_rising = above(cancel_rate, RISING_CANCEL_RATE) & above(
        cancel_rate, RISING_CANCEL_FACTOR * col("previous_cancel_rate")
    )
    is_spike = (
        (size(outlook) == OUTLOOK_DAYS)
        & above(peak_occupancy, SPIKE_OCCUPANCY)
        & above(peak_occupancy, SPIKE_FACTOR * occupancy)
    )
    triggered_alerts = array_compact(
        array(
            when(
                above(cancel_rate, HIGH_CANCEL_RATE),
                make_alert("high_cancellation", "warning", cancel_rate),
            ).when(is_rising, make_alert("cancellations_rising", "info", cancel_rate)),
            when(
                below(occupancy, LOW_OCCUPANCY),
                make_alert("low_occupancy", "warning", occupancy),
            ).when(
                above(occupancy, STRONG_OCCUPANCY),
                make_alert("strong_occupancy", "good", occupancy),
            ),
            when(
                is_spike, make_alert("demand_spike", "good", peak_occupancy, peak_date)
            ),
        )
    )
    return when(size(triggered_alerts) > 0, triggered_alerts).otherwise(
        array(make_alert("stable", "info"))
    )


def _build_actions() -> Column:
    triggered_actions = [
        when(compare(col(metric), threshold), action)
        for action, (metric, compare, threshold) in ACTION_RULES.items()
    ]
    return F.slice(
        array_compact(array(*triggered_actions, *[lit(SPARE_ACTION)] * ACTION_COUNT)),
        1,
        ACTION_COUNT,
    )


def _summarise_last_week(kpis: DataFrame, standings: DataFrame) -> DataFrame:
    return kpi_reports.recent_periods(kpis, DAYS_PER_WEEK).join(
        standings, "hotel_id", "left"
    )


def alerts(kpis: DataFrame, occupancy_forecast: DataFrame, today: date) -> DataFrame:
    """Return one row per cancellation, occupancy or forecast demand alert, or ``stable`` for a hotel with none."""
    last_week_df = _with_outlook(
        kpi_reports.recent_periods(kpis, DAYS_PER_WEEK), occupancy_forecast, today
    )
    return last_week_df.select("hotel_id", inline(_build_alerts()))


def actions(kpis: DataFrame, standings: DataFrame) -> DataFrame:
    """Return exactly three recommended actions per hotel."""
    exploded_df = _summarise_last_week(kpis, standings).select(
        "*", posexplode(_build_actions()).alias("place", "action")
    )
    return exploded_df.select(
        "hotel_id", (col("place") + 1).alias("action_no"), "action", "ota_share"
    )


def morning_briefing(
    kpis: DataFrame,
    standings: DataFrame,
    occupancy_forecast: DataFrame,
    today: date,
    period_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Return the full briefing as one row per hotel."""
    last_week_df = _with_outlook(
        _summarise_last_week(kpis, standings), occupancy_forecast, today
    )
    briefing_df = last_week_df.withColumns(
        {"alerts": _build_alerts()["alert"], "actions": _build_actions()}
    )
    if period_days != DAYS_PER_WEEK:
        recommendations_df = briefing_df.select(
            "hotel_id", "outlook", "alerts", "actions", "grade"
        )
        briefing_df = kpi_reports.recent_periods(kpis, period_days).join(
            recommendations_df, "hotel_id"
        )
    return briefing_df.select(
        "hotel_id",
        lit(today).alias("as_of"),
        *kpi_reports.TREND_KPIS,
        "revenue",
        "n_bookings",
        *(
            kpi_reports.direction(kpi).alias(f"{kpi}_trend")
            for kpi in kpi_reports.TREND_KPIS
        ),
        F.slice("outlook", 1, DAYS_PER_WEEK).alias("outlook"),
        "alerts",
        "actions",
        "grade",
    )


def build_messages(
    kpis: DataFrame, standings: DataFrame, occupancy_forecast: DataFrame, today: date
) -> DataFrame:
    """Format each hotel's alerts and actions as numbered messages for its manager."""
    observed_pct = col("observed") * 100
    messages_by_topic = {
        "high_cancellation": format_string(
            "Guests cancelled %.0f%% of last week's bookings.", observed_pct
        ),
        "cancellations_rising": format_string(
            "Cancellations rose from %.0f%% to %.0f%% in a week.",
            col("previous_cancel_rate") * 100,
            observed_pct,
        ),
        "low_occupancy": format_string(
            "Only %.0f%% of rooms were taken last week.", observed_pct
        ),
        "strong_occupancy": format_string(
            "A strong %.0f%% of rooms were taken last week.", observed_pct
        ),
        "demand_spike": format_string(
            "Occupancy should peak at %.0f%% on %s.",
            observed_pct,
            date_format("peak_date", "EEE dd MMM"),
        ),
        "stable": "Nothing stood out last week.",
        "review_deposits": "Ask for firmer deposits on agency bookings.",
        "flash_discount": "Offer past guests a one-week discount.",
        "raise_rates": "Ask 10% to 15% more for the rooms that are left.",
        "book_direct": format_string(
            "Agencies bring %.0f%% of bookings; reward guests who book direct.",
            col("ota_share") * 100,
        ),
        SPARE_ACTION: "Use the day for guests and for answering their reviews.",
    }
    action_items = transform(
        array_distinct(_build_actions()),
        lambda name: make_struct(
            alert=name, level="action", observed=None, peak_date=None
        ),
    )
    return (
        _with_outlook(_summarise_last_week(kpis, standings), occupancy_forecast, today)
        .select(
            "*",
            posexplode(concat(_build_alerts(), action_items)).alias("place", "item"),
        )
        .select("*", "item.*")
        .select(
            "hotel_id",
            (col("place") + 1).alias("line_no"),
            col("alert").alias("topic"),
            "level",
            lookup(col("alert"), messages_by_topic).alias("message"),
        )
    )
