"""Reports on the daily KPI table. It has one row per hotel and day, so per-hotel window partitions stay small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    trunc,
    when,
)

from roomtide.functions.dates import is_holiday
from roomtide.functions.numeric import (
    TOLERANCE,
    above,
    at_least,
    at_most,
    below,
    case_when,
)
from roomtide.functions.reshape import explode_cases
from roomtide.operators.grouping import top_n_per_group
from roomtide.validation import require_range

# Maps each KPI in the trend reports to its column in the daily table.
TREND_KPIS = {
    "occupancy": "occupancy_rate",
    "adr": "avg_adr",
    "revpar": "revpar",
    "cancel_rate": "cancellation_rate",
}
FLAT_TREND_THRESHOLD_PCT = 2

# Per status column: (source column, comparison function, green threshold, amber threshold).
STATUS_THRESHOLDS = {
    "occupancy_status": ("avg_occupancy", at_least, 0.70, 0.50),
    "adr_status": ("avg_adr", at_least, 100, 70),
    "cancel_status": ("avg_cancel_rate", at_most, 0.20, 0.35),
}


def _get_latest_days(kpis: DataFrame, days: int) -> DataFrame:
    return top_n_per_group(kpis, ["hotel_id"], [desc("ds")], days)


def summarise(kpis: DataFrame, days: int = 30) -> DataFrame:
    """Aggregate each hotel's latest ``days`` into one row, with red/amber/green statuses."""
    require_range("days", days, 1, 365)
    summary = (
        _get_latest_days(kpis, days)
        .groupBy("hotel_id")
        .agg(
            F.min("ds").alias("period_start"),
            F.max("ds").alias("period_end"),
            *(avg(column).alias(f"avg_{kpi}") for kpi, column in TREND_KPIS.items()),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    statuses = {}
    for name, (column, meets, green, amber) in STATUS_THRESHOLDS.items():
        value = col(column)
        rules = [
            (meets(value, green), "green"),
            (meets(value, amber), "amber"),
            (value.isNotNull(), "red"),
        ]
        statuses[name] = case_when(rules)
    return summary.withColumns(statuses)


def recent_periods(kpis: DataFrame, days: int = 7) -> DataFrame:
    """Return each hotel's current-period totals and the mean of each trend KPI in the current and previous periods.

    If a hotel has less than two full periods of history, its previous means equal its current means.
    """
    require_range("period_days", days, 1, 30)
    is_current = col("rank_no") <= days
    means = []
    for kpi, column in TREND_KPIS.items():
        current = avg(when(is_current, col(column)))
        previous = avg(when(~is_current, col(column)))
        previous = when(count("*") == 2 * days, previous).otherwise(current)
        means += [current.alias(kpi), previous.alias(f"previous_{kpi}")]
    return (
        _get_latest_days(kpis, 2 * days)
        .groupBy("hotel_id")
        .agg(
            *means,
            F.sum(when(is_current, col("revenue"))).alias("revenue"),
            F.sum(when(is_current, col("total_bookings"))).alias("n_bookings"),
        )
    )


def change_pct(kpi: str) -> Column:
    """Return a KPI's percentage change between the two ``recent_periods``, or 0 if the previous is null or near zero."""
    current = col(kpi)
    previous = col(f"previous_{kpi}")
    return when(
        F.abs(previous) > TOLERANCE, 100 * (current - previous) / F.abs(previous)
    ).otherwise(0.0)


def direction(kpi: str) -> Column:
    change = change_pct(kpi)
    return case_when(
        [
            (above(change, FLAT_TREND_THRESHOLD_PCT), "up"),
            (below(change, -FLAT_TREND_THRESHOLD_PCT), "down"),
        ],
        "flat",
    )


def period_trends(kpis: DataFrame, days: int = 7) -> DataFrame:
    """Compare the current period with the previous one, returning one row per hotel and trend KPI."""
    trends = {
        kpi: {
            "current_value": col(kpi),
            "previous_value": col(f"previous_{kpi}"),
            "delta_pct": change_pct(kpi),
            "direction": direction(kpi),
        }
        for kpi in TREND_KPIS
    }
    return recent_periods(kpis, days).select("hotel_id", explode_cases("kpi", trends))


def revenue_trend(
    kpis: DataFrame, lookback_days: int = 180, rolling_days: int = 7
) -> DataFrame:
    """Return recent daily revenue and occupancy with rolling means, which only use rows within the lookback period."""
    require_range("lookback_days", lookback_days, 30, 2000)
    require_range("rolling_days", rolling_days, 1, 30)
    rolling_window = (
        Window.partitionBy("hotel_id")
        .orderBy(desc("ds"))
        .rowsBetween(Window.currentRow, rolling_days - 1)
    )
    return _get_latest_days(kpis, lookback_days + 1).select(
        "hotel_id",
        "ds",
        "revenue",
        avg("revenue").over(rolling_window).alias("revenue_smooth"),
        "occupancy_rate",
        avg("occupancy_rate").over(rolling_window).alias("occupancy_smooth"),
    )


def holiday_demand(kpis: DataFrame) -> DataFrame:
    """Return average occupancy, ADR and revenue per hotel and year, split into public holidays and other days."""
    return kpis.groupBy(
        "hotel_id", "year", is_holiday(col("ds")).alias("is_holiday")
    ).agg(
        count("*").alias("n_days"),
        avg("occupancy_rate").alias("avg_occupancy"),
        avg("avg_adr").alias("avg_adr"),
        avg("revenue").alias("avg_revenue"),
    )


def compare_monthly_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two KPI tables by hotel and month, and count the days on which their bookings differ."""
    kpi_columns = {
        "bookings": "total_bookings",
        "revenue": "revenue",
        "occupancy": "occupancy_rate",
        "adr": "avg_adr",
    }
    sides = {"before": before, "after": after}
    old, new = (
        kpis.select(
            "hotel_id",
            "ds",
            *(
                col(column).alias(f"{name}_{side}")
                for name, column in kpi_columns.items()
            ),
        )
        for side, kpis in sides.items()
    )
    sum_cols = [f"{name}_{side}" for name in ("bookings", "revenue") for side in sides]
    avg_cols = [f"{name}_{side}" for name in ("occupancy", "adr") for side in sides]
    by_month = old.join(new, ["hotel_id", "ds"], "full").groupBy(
        "hotel_id", trunc("ds", "month").alias("month_start")
    )
    return by_month.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in sum_cols),
        *(avg(name).alias(name) for name in avg_cols),
        count_if(~col("bookings_before").eqNullSafe(col("bookings_after")))
        .cast("int")
        .alias("days_changed"),
    )
