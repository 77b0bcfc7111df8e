"""Supplementary forecasting jobs: cold-start forecasts, interval calibration and trend changepoint detection."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from roomtide.defaults import FORECAST_DAYS, TRAIN_CUTOFF
from roomtide.operators import forecasting, intervals, pooled_forecast, trend_changes
from roomtide.operators.forecast_model import TREND_FLEXIBILITY, explode_holdout_days
from roomtide.operators.series import SERIES_KEYS
from roomtide.plans.forecast_store import (
    CALIBRATION_TABLE,
    FORECAST_TABLE,
    MODEL_TABLE,
    has_forecast_run,
    served,
    get_served_run_id,
)
from roomtide.plans.forecasts import (
    load_signal_calendar,
    load_series_history,
    train_forecasts,
)
from roomtide.sources.scratch import materialize
from roomtide.sources.workspace import Workspace
from roomtide.validation import require_range

__all__ = [
    "forecast_young_hotels",
    "forecast_interval_calibration",
    "forecast_trend_changes",
]

POOLED_MODELS = "pooled_models"
POOLED_LEVELS = "pooled_levels"
POOLED_FORECASTS = "young_hotel_forecasts"
SIGNAL_REPORT = "pooled_signal_weights"
COVERAGE_REPORT = "interval_coverage"
TREND_MODELS = "trend_models"
TREND_ERRORS = "trend_model_errors"


def forecast_young_hotels(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: date = TRAIN_CUTOFF,
    horizon_days: int = FORECAST_DAYS,
    below_rows: int = pooled_forecast.COLD_START_ROW_THRESHOLD,
) -> DataFrame:
    """Forecast cold-start series (under a year of history, or none) with a model pooled across all hotels."""
    require_range("horizon_days", horizon_days, 1, 3650)
    workspace = Workspace(spark, data_dir, store_dir)
    run_id = uuid4().hex
    hotels = workspace.input("hotels")
    calendar = materialize(load_signal_calendar(workspace, cutoff, horizon_days))
    series = materialize(load_series_history(workspace, calendar, cutoff))
    fitted = pooled_forecast.fit(
        series, hotels, pooled_forecast.DesignSpec.of(calendar, cutoff)
    )
    model = pooled_forecast.PooledModel(
        workspace.table(POOLED_MODELS).replace(
            fitted.effects.withColumn("run_id", lit(run_id)), run_id
        ),
        workspace.table(POOLED_LEVELS).replace(fitted.levels, run_id),
    )
    workspace.report(SIGNAL_REPORT).replace(
        pooled_forecast.signal_weights(model.effects), run_id
    )
    cold_start_models = materialize(
        pooled_forecast.build_cold_start_models(
            model, series, hotels, cutoff, below_rows
        )
    )
    forecasts = forecasting.forecast(cold_start_models, hotels, calendar, horizon_days)
    forecasts_with_counts = forecasts.join(
        cold_start_models.select(*SERIES_KEYS, "n_train"), SERIES_KEYS
    )
    return workspace.table(POOLED_FORECASTS).replace(
        forecasts_with_counts.select(*SERIES_KEYS, "ds", "n_train", "y", "yhat"), run_id
    )


def forecast_interval_calibration(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    n_cutoffs: int = 8,
    days_apart: int = 61,
) -> DataFrame:
    """Calibrate prediction intervals that widen with the horizon for the served forecasts, and report their coverage.

    Calibration backtests at ``n_cutoffs`` earlier cutoffs, using only days in every served model's training period.
    The intervals are then served with that run's forecasts, including in briefings. If the store has no forecast
    run, one is trained first.
    """
    require_range("n_cutoffs", n_cutoffs, 2, 100)
    require_range("days_apart", days_apart, 1, 365)
    workspace = Workspace(spark, data_dir, store_dir)
    if not has_forecast_run(workspace):
        train_forecasts(workspace, uuid4().hex)
    run_id = get_served_run_id(workspace)
    models = served(workspace, MODEL_TABLE)
    last_day, horizon_days = models.agg(F.min("cutoff"), F.max("horizon_days")).first()
    last_day = last_day or TRAIN_CUTOFF
    horizon_days = horizon_days or FORECAST_DAYS
    cutoffs = intervals.backtest_cutoffs(last_day, n_cutoffs, days_apart)
    series = load_series_history(
        workspace, load_signal_calendar(workspace, last_day), last_day
    )
    fitted_calibration = intervals.calibrate(
        intervals.backtest_errors(series, cutoffs, last_day, horizon_days)
    )
    lineage_cols = {"run_id": lit(run_id), "cutoffs": lit(cutoffs)}
    calibration = workspace.table(CALIBRATION_TABLE).replace(
        fitted_calibration.withColumns(lineage_cols), run_id
    )
    calibrated_forecasts = intervals.with_calibrated_bounds(
        served(workspace, FORECAST_TABLE), models, calibration
    )
    report = workspace.report(COVERAGE_REPORT).replace(
        intervals.coverage(calibrated_forecasts), run_id
    )
    return calibrated_forecasts.join(
        broadcast(report), intervals.CALIBRATION_KEYS
    ).select(*calibrated_forecasts.columns, "n_held_out", "coverage")


def forecast_trend_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: date = TRAIN_CUTOFF,
    occupancy_flexibility: float = TREND_FLEXIBILITY["occupancy"],
    adr_flexibility: float = TREND_FLEXIBILITY["adr"],
    revenue_flexibility: float = TREND_FLEXIBILITY["revenue"],
) -> DataFrame:
    """Detect sparse changepoints in each hotel's trends, and return the linear segments between them."""
    workspace = Workspace(spark, data_dir, store_dir)
    run_id = uuid4().hex
    flexibility = {
        "occupancy": occupancy_flexibility,
        "adr": adr_flexibility,
        "revenue": revenue_flexibility,
    }
    fitted = trend_changes.fit(
        load_series_history(workspace, load_signal_calendar(workspace, cutoff), cutoff),
        cutoff,
        flexibility,
    )
    models = workspace.table(TREND_MODELS).replace(
        fitted.withColumn("run_id", lit(run_id)), run_id
    )
    errors = forecasting.holdout_errors(
        models.select(*SERIES_KEYS, explode_holdout_days())
    )
    workspace.table(TREND_ERRORS).replace(errors, run_id)
    return trend_changes.extract_trend_segments(models)
