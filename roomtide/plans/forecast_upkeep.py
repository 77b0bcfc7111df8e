"""Forecast maintenance jobs: serving, drift monitoring and retraining on drift."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add

from roomtide.defaults import DRIFT_HOLDOUT_DAYS, FORECAST_DAYS, TRAIN_CUTOFF
from roomtide.operators import (
    daily_kpis,
    forecast_monitoring,
    forecasting,
    issued_forecasts,
    quality,
)
from roomtide.operators.series import METRICS, SERIES_KEYS, unpivot_actuals
from roomtide.plans.forecast_store import (
    ERROR_TABLE,
    FORECAST_TABLE,
    MODEL_TABLE,
    finish_run,
    has_forecast_run,
    served,
)
from roomtide.plans.forecasts import (
    load_signal_calendar,
    read_current_forecasts,
    fit_models,
    train_forecasts,
)
from roomtide.plans.kpi_store import get_kpi_date_range, read_kpis
from roomtide.sources.scratch import materialize
from roomtide.sources.workspace import Workspace
from roomtide.validation import require_range

__all__ = [
    "forecast_serve",
    "forecast_model_health",
    "forecast_drift_on_new_actuals",
    "forecast_retrain_on_drift",
]

log = logging.getLogger(__name__)

INITIAL_LOAD_CUTOFF = datetime(2024, 10, 1, tzinfo=timezone.utc)
REFIT_CUTOFF = date(2024, 9, 30)


def _train_if_absent(
    workspace: Workspace, loaded_before: datetime | None = None
) -> None:
    """Train an initial run if none exists, using all bookings or only those loaded before ``loaded_before``."""
    if has_forecast_run(workspace):
        return
    kpis = None
    if loaded_before:
        initial_bookings = workspace.bookings().filter(col("loaded_at") < loaded_before)
        kpis = daily_kpis.from_bookings(
            initial_bookings, workspace.input("hotels")
        ).filter(col("ds") < loaded_before.date())
    train_forecasts(workspace, uuid4().hex, kpis=kpis)


def _check_forecast_health(
    workspace: Workspace, kpis: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the served forecasts joined to current actuals, and the per-series health written to the JSON report."""
    rescored = materialize(
        forecasting.join_actuals(
            served(workspace, FORECAST_TABLE), unpivot_actuals(kpis)
        )
    )
    health = forecast_monitoring.model_health(
        served(workspace, MODEL_TABLE),
        served(workspace, ERROR_TABLE),
        forecasting.holdout_errors(rescored),
    )
    return rescored, workspace.report("forecast_model_health").replace(health)


def forecast_serve(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    metrics: Sequence[str] = METRICS,
    horizon_days: int = 90,
) -> DataFrame:
    """Return each stored forecast for the days after its last actual, along with its holdout error.

    If a forecast is shorter than ``horizon_days``, the available days are returned and a warning is logged.
    Calibrated intervals are used once ``forecast_interval_calibration`` has run on the served forecasts.
    """
    require_range("horizon_days", horizon_days, 1, 365)
    workspace = Workspace(spark, data_dir, store_dir)
    actuals = unpivot_actuals(read_kpis(workspace), metrics)
    _train_if_absent(workspace)
    (earliest_end,) = (
        served(workspace, MODEL_TABLE)
        .agg(F.min(date_add("cutoff", "horizon_days")))
        .first()
    )
    if earliest_end and earliest_end < get_kpi_date_range(workspace)[1] + timedelta(
        horizon_days
    ):
        log.warning(
            "Some stored forecasts end on %s; train a longer horizon to serve %d days",
            earliest_end,
            horizon_days,
        )
    forecasts = read_current_forecasts(workspace, metrics)
    errors = served(workspace, ERROR_TABLE)
    return issued_forecasts.with_holdout_errors(
        actuals, forecasts, errors, horizon_days
    )


def forecast_model_health(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    last_day: date | None = None,
) -> DataFrame:
    """Evaluate each stored forecast against all available actuals and report drift. Existing runs are not modified."""
    workspace = Workspace(spark, data_dir, store_dir)
    _train_if_absent(workspace)
    return _check_forecast_health(workspace, read_kpis(workspace, last_day))[1]


def forecast_drift_on_new_actuals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Rescore the stored forecasts after new and late-arriving bookings, and return them with their drift metrics.

    If no run exists, one is first trained on the bookings loaded before ``since``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    _train_if_absent(workspace, since)
    rescored, health = _check_forecast_health(workspace, read_kpis(workspace))
    period_scores = forecast_monitoring.period_scores(
        rescored, TRAIN_CUTOFF, get_kpi_date_range(workspace)[1]
    ).drop("n_test", "mape")
    return health.drop("cutoff", "reason").join(period_scores, SERIES_KEYS)


def _refit_series(workspace: Workspace, kpis: DataFrame, cutoff: date) -> None:
    """Write a new run that refits the series in ``kpis`` and copies all other series unchanged."""
    run_id = uuid4().hex
    calendar = materialize(load_signal_calendar(workspace, cutoff))
    models = materialize(fit_models(workspace, kpis, calendar, run_id, cutoff))
    if models.isEmpty():
        return
    forecasts = materialize(
        forecasting.forecast(models, workspace.input("hotels"), calendar, FORECAST_DAYS)
    )
    updates_by_table = {
        MODEL_TABLE: models,
        FORECAST_TABLE: forecasts,
        ERROR_TABLE: forecasting.holdout_errors(forecasts),
    }
    for table, updates in updates_by_table.items():
        unchanged = served(workspace, table).join(
            models.select(*SERIES_KEYS), SERIES_KEYS, "left_anti"
        )
        workspace.table(table).replace(unchanged.unionByName(updates), run_id)
    errors = forecasting.holdout_errors(forecasts, ["metric"]).collect()
    finish_run(
        workspace, run_id, "drift", errors={row.metric: row.mape for row in errors}
    )


def _resolve_refit_cutoff(
    drifted_models: DataFrame, wanted: date, last_day: date
) -> date:
    """Return the requested cutoff, advancing it where possible if a drifted model is already trained through it."""
    (latest_cutoff,) = drifted_models.agg(F.max("cutoff")).first()
    if latest_cutoff is None or latest_cutoff < wanted:
        return wanted
    return max(latest_cutoff, last_day - timedelta(DRIFT_HOLDOUT_DAYS))


def forecast_retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: datetime = INITIAL_LOAD_CUTOFF,
    cutoff: date = REFIT_CUTOFF,
) -> DataFrame:
    """Retrain the hotels with forecast drift using a later cutoff, and compare the errors before and after.

    Hotels that fail the quality gate or show no drift keep their forecasts. If a drifted model is already
    trained through ``cutoff``, the cutoff advances to four weeks before the last KPI date. If no run
    exists, one is first trained on the bookings loaded before ``since``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    _train_if_absent(workspace, since)
    kpis, (_, last_day) = materialize(read_kpis(workspace)), get_kpi_date_range(
        workspace
    )
    previous_forecasts, health = _check_forecast_health(workspace, kpis)
    quality_gate = quality.hotel_gate(workspace.bookings(), workspace.input("hotels"))
    decisions = materialize(forecast_monitoring.refit_decisions(health, quality_gate))
    to_refit = decisions.filter("decision = 'train'")
    cutoff = _resolve_refit_cutoff(
        served(workspace, MODEL_TABLE).join(to_refit, "hotel_id", "left_semi"),
        cutoff,
        last_day,
    )
    _refit_series(workspace, kpis.join(to_refit, "hotel_id", "left_semi"), cutoff)

    current_forecasts = forecasting.join_actuals(
        served(workspace, FORECAST_TABLE), unpivot_actuals(kpis)
    )
    scores_before, scores_after = (
        forecast_monitoring.period_scores(df, cutoff, last_day)
        for df in (previous_forecasts, current_forecasts)
    )
    return (
        decisions.join(
            served(workspace, MODEL_TABLE).select(*SERIES_KEYS, "cutoff"), SERIES_KEYS
        )
        .join(
            scores_before.select(
                *SERIES_KEYS, "n_test", col("mape").alias("mape_before")
            ),
            SERIES_KEYS,
            "left",
        )
        .join(
            scores_after.select(
                *SERIES_KEYS, col("mape").alias("mape_after"), "stored_yhat"
            ),
            SERIES_KEYS,
            "left",
        )
    )
