"""Nightly rate recommendations per hotel."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from roomtide.defaults import HISTORY_START, TODAY, TRAIN_CUTOFF
from roomtide.operators import forecast_model, forecasting, pricing, series, signals
from roomtide.plans.forecasts import read_current_forecasts
from roomtide.plans.kpi_store import read_kpi_history
from roomtide.sources.scratch import materialize
from roomtide.sources.workspace import Workspace
from roomtide.validation import require_range

__all__ = [
    "demand_index",
    "price_recommendation",
    "room_tier_prices",
    "forecast_to_price",
]


def _compute_demand_index(
    workspace: Workspace, today: date, horizon_days: int
) -> DataFrame:
    kpis_df = read_kpi_history(workspace, today - timedelta(1))
    return pricing.demand_index(
        read_current_forecasts(workspace, ["occupancy"]), kpis_df, today, horizon_days
    )


def _recommend_rates(
    workspace: Workspace, demand_df: DataFrame, today: date, horizon_days: int
) -> DataFrame:
    return pricing.recommend_rates(
        demand_df,
        workspace.input("hotels"),
        workspace.input("external_regs"),
        today,
        horizon_days,
    )


def demand_index(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: date = TODAY,
    horizon_days: int = 30,
) -> DataFrame:
    """Compare each hotel's forecast occupancy over the horizon with the same months in previous years."""
    return _compute_demand_index(
        Workspace(spark, data_dir, store_dir), today, horizon_days
    )


def price_recommendation(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: date = TODAY,
    horizon_days: int = 30,
) -> DataFrame:
    """Recommend each hotel's nightly rate from forecast demand, local events and competitor rates."""
    workspace = Workspace(spark, data_dir, store_dir)
    return _recommend_rates(
        workspace,
        _compute_demand_index(workspace, today, horizon_days),
        today,
        horizon_days,
    ).select(
        "hotel_id",
        "demand_index",
        "current_adr",
        "recommended_adr",
        "price_change_pct",
        "revpar_uplift",
        "strategy",
    )


def room_tier_prices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: date = TODAY,
    horizon_days: int = 30,
) -> DataFrame:
    """Derive prices for six room tiers from each hotel's recommended rate, with a human-readable explanation."""
    workspace = Workspace(spark, data_dir, store_dir)
    rates_df = _recommend_rates(
        workspace,
        _compute_demand_index(workspace, today, horizon_days),
        today,
        horizon_days,
    )
    return pricing.tier_prices(rates_df, today, horizon_days)


def forecast_to_price(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: date = TODAY,
    horizon_days: int = 30,
    cutoff: date = TRAIN_CUTOFF,
) -> DataFrame:
    """Run pricing end to end: fit an occupancy model on booking history, save its forecast and recommend rates."""
    require_range("horizon_days", horizon_days, *pricing.HORIZON_RANGE)
    if cutoff >= today:
        raise ValueError(f"cutoff must lie before today, got {cutoff} and {today}")
    workspace = Workspace(spark, data_dir, store_dir)
    hotels_df = workspace.input("hotels")
    end_date = today + timedelta(days=horizon_days - 1)
    history_df = read_kpi_history(workspace, today - timedelta(1))
    kpis_df = materialize(
        history_df.select("hotel_id", "ds", "month", "year", "occupancy_rate")
    )
    calendar_df = materialize(
        signals.build_signal_calendar(
            workspace.input("external_regs"), HISTORY_START, end_date
        )
    )

    models = forecast_model.fit(
        series.build_actuals_with_signals(
            kpis_df, hotels_df, calendar_df, ["occupancy"]
        ),
        [cutoff],
    )
    predictions_df = forecasting.forecast(
        models, hotels_df, calendar_df, (end_date - cutoff).days
    )
    forecast_df = workspace.table("pricing_forecast").replace(predictions_df)
    return _recommend_rates(
        workspace,
        pricing.demand_index(forecast_df, kpis_df, today, horizon_days),
        today,
        horizon_days,
    ).select(
        "hotel_id",
        "forecast_occupancy",
        "historical_occupancy",
        "demand_index",
        "current_adr",
        "recommended_adr",
        "strategy",
    )
