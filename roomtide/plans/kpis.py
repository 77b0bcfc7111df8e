"""Jobs that build, refresh and report on the daily KPI table.

Reports end on ``last_day``, which defaults to the stored table's last day.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roomtide.defaults import HISTORY_END, HISTORY_START
from roomtide.operators import daily_kpis, kpi_reports, standings
from roomtide.plans import kpi_store
from roomtide.plans.kpi_store import read_kpis
from roomtide.sources.workspace import Workspace

__all__ = [
    "daily_kpis_build",
    "daily_kpis_refresh",
    "kpi_summary",
    "period_trends",
    "revenue_trend",
    "holiday_demand",
]


def daily_kpis_build(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Aggregate all bookings into the gap-free daily KPI table and write it to the store.

    If ``store_dir`` is set, hotel standings are also persisted so that briefings can avoid scanning bookings.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    coverage = kpi_store.compute_coverage(workspace, first_day, last_day)
    bookings = workspace.bookings_arriving(
        first_day, last_day, daily_kpis.REQUIRED_COLUMNS
    )
    if store_dir:
        kpi_store.write_standings(
            workspace, standings.aggregate_daily_facts(workspace.bookings()), coverage
        )
    kpi_store.overwrite_kpis(workspace, bookings, coverage)
    return kpi_store.read_stored_kpis(workspace)


def daily_kpis_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: datetime = datetime(2024, 12, 1, tzinfo=timezone.utc),
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Refresh the stored KPI table with new and late-arriving bookings, and report the booking growth per day.

    A missing table is first initialised from the bookings loaded before ``since``. The first refresh scans
    all booking files, as does any refresh after a file was rewritten; otherwise only new files are read.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    bookings = workspace.bookings(daily_kpis.REQUIRED_COLUMNS)
    if kpi_store.read_stored_coverage(workspace) is None:
        is_initial_load = (
            col("loaded_at") < since if "loaded_at" in bookings.columns else lit(False)
        )
        coverage = kpi_store.compute_coverage(
            workspace, HISTORY_START, last_day, bookings="some"
        )
        kpi_store.overwrite_kpis(workspace, bookings.filter(is_initial_load), coverage)
    previous_kpis = kpi_store.read_stored_kpis(workspace)
    kpi_store.update_kpis(workspace, last_day)
    refreshed_kpis = kpi_store.read_stored_kpis(workspace).select(
        *daily_kpis.KEYS,
        "total_bookings",
        "cancellations",
        "revenue",
        "avg_adr",
        "occupancy_rate",
        "revpar",
    )
    return daily_kpis.with_booking_growth(refreshed_kpis, previous_kpis)


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Summarise each hotel's KPIs over the last ``days`` days, with traffic-light statuses."""
    return kpi_reports.summarise(
        read_kpis(Workspace(spark, data_dir, store_dir), last_day, days), days
    )


def period_trends(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    period_days: int = 7,
    last_day: date | None = None,
) -> DataFrame:
    """Compare four KPIs between each hotel's latest period and the previous one."""
    kpis = read_kpis(Workspace(spark, data_dir, store_dir), last_day, 2 * period_days)
    return kpi_reports.period_trends(kpis, period_days)


def revenue_trend(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    lookback_days: int = 180,
    rolling_days: int = 7,
    last_day: date | None = None,
) -> DataFrame:
    """Return each hotel's recent daily revenue and occupancy with rolling averages."""
    kpis = read_kpis(Workspace(spark, data_dir, store_dir), last_day, lookback_days + 1)
    return kpi_reports.revenue_trend(kpis, lookback_days, rolling_days)


def holiday_demand(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    last_day: date | None = None,
) -> DataFrame:
    """Compare each hotel's demand on public holidays with non-holidays."""
    return kpi_reports.holiday_demand(
        read_kpis(Workspace(spark, data_dir, store_dir), last_day)
    )
