"""Jobs that train, explain and backtest the per-hotel demand forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roomtide.defaults import FORECAST_DAYS, HISTORY_START, TRAIN_CUTOFF
from roomtide.operators import (
    forecast_model,
    forecasting,
    issued_forecasts,
    series,
    signals,
)
from roomtide.plans.forecast_store import (
    ERROR_TABLE,
    FORECAST_TABLE,
    MODEL_TABLE,
    finish_run,
    has_forecast_run,
    served,
    read_served_forecasts,
)
from roomtide.plans.kpi_store import read_kpi_history
from roomtide.session import batching_by_rows
from roomtide.sources.scratch import materialize
from roomtide.sources.workspace import Workspace
from roomtide.validation import require_range

__all__ = [
    "regressor_calendar",
    "forecast_frame",
    "forecast_train",
    "forecast_components",
    "forecast_backtest",
    "ablation_study",
    "ablation_summary",
    "ablation_readings",
]

ABLATION_TABLE = "ablation_results"

CALENDAR_END = TRAIN_CUTOFF + timedelta(days=FORECAST_DAYS)
BACKTEST_CUTOFFS = (
    date(2023, 12, 31),
    date(2024, 3, 31),
    date(2024, 6, 30),
    date(2024, 9, 30),
)
ABLATION_CUTOFF = date(2023, 12, 31)


def load_signal_calendar(
    workspace: Workspace, cutoff: date, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    last_day = max(cutoff + timedelta(days=horizon_days), CALENDAR_END)
    return signals.build_signal_calendar(
        workspace.input("external_regs"), HISTORY_START, last_day
    )


def load_series_history(
    workspace: Workspace,
    calendar: DataFrame,
    cutoff: date,
    metrics: Sequence[str] = series.METRICS,
) -> DataFrame:
    """Return the daily actuals of every series, before and after the cutoff, joined to their external signals."""
    return series.build_actuals_with_signals(
        read_kpi_history(workspace, cutoff),
        workspace.input("hotels"),
        calendar,
        metrics,
    )


def fit_models(
    workspace: Workspace,
    kpis: DataFrame,
    calendar: DataFrame,
    run_id: str,
    cutoff: date,
    horizon_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Fit one model per series in ``kpis`` and return them in the model table's schema."""
    fitted = forecast_model.fit(
        series.build_actuals_with_signals(kpis, workspace.input("hotels"), calendar),
        [cutoff],
    )
    return fitted.withColumns(
        {"run_id": lit(run_id), "horizon_days": lit(horizon_days)}
    )


def train_forecasts(
    workspace: Workspace,
    run_id: str,
    cutoff: date = TRAIN_CUTOFF,
    horizon_days: int = FORECAST_DAYS,
    kpis: DataFrame | None = None,
) -> DataFrame:
    """Fit all series, write the models, forecasts and holdout errors under ``run_id``, and return the forecasts."""
    require_range("horizon_days", horizon_days, 1, 3650)
    kpis = read_kpi_history(workspace, cutoff) if kpis is None else kpis
    calendar = materialize(load_signal_calendar(workspace, cutoff, horizon_days))
    fitted = fit_models(workspace, kpis, calendar, run_id, cutoff, horizon_days)
    with batching_by_rows(workspace.spark):
        models = workspace.table(MODEL_TABLE).replace(fitted, run_id)
    predictions = forecasting.forecast(
        models, workspace.input("hotels"), calendar, horizon_days
    )
    forecasts = workspace.table(FORECAST_TABLE).replace(predictions, run_id)
    workspace.table(ERROR_TABLE).replace(forecasting.holdout_errors(forecasts), run_id)
    finish_run(workspace, run_id, "requested")
    return forecasts


def read_current_forecasts(workspace: Workspace, metrics: Sequence[str]) -> DataFrame:
    """Read the served forecasts from the store, falling back to the latest runs in the forecast log."""
    if has_forecast_run(workspace):
        return (
            read_served_forecasts(workspace)
            .filter(col("metric").isin(*metrics))
            .drop("y")
        )
    return issued_forecasts.get_latest_runs(
        workspace.optional_input("forecast_log"), metrics
    )


def regressor_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = HISTORY_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Fill gaps in the external signals to produce one complete daily series per market."""
    return signals.build_signal_calendar(
        Workspace(spark, data_dir).input("external_regs"), first_day, last_day
    )


def forecast_frame(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: date = TRAIN_CUTOFF,
) -> DataFrame:
    """Build the forecasting input: positive daily targets and scaled signals, with a time-based train/test split."""
    workspace = Workspace(spark, data_dir, store_dir)
    return series.split_and_scale_series(
        load_series_history(workspace, load_signal_calendar(workspace, cutoff), cutoff),
        cutoff,
    )


def forecast_train(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: date = TRAIN_CUTOFF,
    horizon_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Train occupancy, ADR and revenue models for every hotel, and forecast with a 90% prediction interval."""
    return train_forecasts(
        Workspace(spark, data_dir, store_dir), uuid4().hex, cutoff, horizon_days
    )


def forecast_components(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Decompose each served model into trend, yearly and weekly seasonality. Trains first if no run exists."""
    workspace = Workspace(spark, data_dir, store_dir)
    if not has_forecast_run(workspace):
        train_forecasts(workspace, uuid4().hex)
    return forecasting.decompose_forecast(
        served(workspace, MODEL_TABLE), col("horizon_days")
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
    horizon_days: int = 90,
) -> DataFrame:
    """Backtest the forecast model at several historical cutoffs against a mean baseline."""
    require_range("horizon_days", horizon_days, 1, 365)
    workspace = Workspace(spark, data_dir, store_dir)
    history = load_series_history(
        workspace, load_signal_calendar(workspace, max(cutoffs)), max(cutoffs)
    )
    return forecasting.backtest(history, cutoffs, horizon_days)


def ablation_study(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    metrics: Sequence[str] = ("occupancy", "adr"),
    cutoff: date = ABLATION_CUTOFF,
) -> DataFrame:
    """Measure each external signal's effect on forecast accuracy. Results are upserted by metric."""
    workspace = Workspace(spark, data_dir, store_dir)
    results_table = workspace.table(ABLATION_TABLE)
    history = load_series_history(
        workspace, load_signal_calendar(workspace, cutoff), cutoff, metrics
    )
    results_table.upsert(forecasting.ablate_signals(history, cutoff), ["metric"])
    return results_table.read().filter(col("metric").isin(*metrics))


def _read_ablation_results(workspace: Workspace) -> DataFrame:
    if not workspace.has_table(ABLATION_TABLE):
        ablation_study(workspace.spark, workspace.data_dir, workspace.store_dir)
    return workspace.table(ABLATION_TABLE).read()


def ablation_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate the stored ablation results across hotels, with a text summary. Runs the study if needed."""
    return forecasting.summarise_ablation(
        _read_ablation_results(Workspace(spark, data_dir, store_dir))
    )


def ablation_readings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Describe each signal's effect on each hotel's forecast in one sentence. Runs the study if needed."""
    return forecasting.interpret_ablation(
        _read_ablation_results(Workspace(spark, data_dir, store_dir))
    )
