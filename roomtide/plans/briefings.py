"""Morning briefing jobs for hotel managers, covering the period through yesterday.

If no forecast is available, the briefing has no outlook.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from roomtide.defaults import TODAY
from roomtide.operators import briefing
from roomtide.plans.forecasts import read_current_forecasts
from roomtide.plans.kpi_store import read_kpis, read_kpis_and_standings
from roomtide.sources.workspace import Workspace

__all__ = [
    "briefing_alerts",
    "briefing_actions",
    "briefing_messages",
    "morning_briefing",
]


def _read_briefing_inputs(
    workspace: Workspace, today: date, period_days: int = briefing.DAYS_PER_WEEK
) -> tuple[DataFrame, DataFrame]:
    return read_kpis_and_standings(
        workspace, today - timedelta(1), 2 * max(period_days, briefing.DAYS_PER_WEEK)
    )


def _read_occupancy_forecast(workspace: Workspace) -> DataFrame:
    return read_current_forecasts(workspace, ["occupancy"])


def briefing_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: date = TODAY,
) -> DataFrame:
    """Generate each hotel's alerts on cancellations, occupancy and forecast demand."""
    workspace = Workspace(spark, data_dir, store_dir)
    kpis = read_kpis(workspace, today - timedelta(1), 2 * briefing.DAYS_PER_WEEK)
    return briefing.alerts(kpis, _read_occupancy_forecast(workspace), today)


def briefing_actions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: date = TODAY,
) -> DataFrame:
    """Recommend three actions for the day to each hotel manager."""
    return briefing.actions(
        *_read_briefing_inputs(Workspace(spark, data_dir, store_dir), today)
    )


def briefing_messages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: date = TODAY,
) -> DataFrame:
    """Render each hotel's alerts and actions as text messages for its manager."""
    workspace = Workspace(spark, data_dir, store_dir)
    return briefing.build_messages(
        *_read_briefing_inputs(workspace, today),
        _read_occupancy_forecast(workspace),
        today,
    )


def morning_briefing(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: date = TODAY,
    period_days: int = 7,
) -> DataFrame:
    """Build the full briefings and write them as one JSON record per hotel."""
    workspace = Workspace(spark, data_dir, store_dir)
    briefings = briefing.morning_briefing(
        *_read_briefing_inputs(workspace, today, period_days),
        _read_occupancy_forecast(workspace),
        today,
        period_days,
    )
    return workspace.report("morning_briefing").replace(briefings)
