"""Monitoring jobs for served forecasts and cancellation scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roomtide.operators import (
    classifier_metrics,
    forecast_monitoring,
    issued_forecasts,
    risk,
)
from roomtide.operators.series import METRICS, unpivot_actuals
from roomtide.plans.data_quality import hotel_quality_gate
from roomtide.plans.forecasts import read_current_forecasts
from roomtide.plans.kpi_store import read_kpis
from roomtide.sources.scratch import materialize
from roomtide.sources.workspace import Workspace

__all__ = [
    "forecast_outlook",
    "forecast_accuracy",
    "forecast_paired_test",
    "drift_check",
    "retrain_decision",
    "threshold_sweep",
    "roc_auc",
    "classification_report",
    "risk_bands",
    "revenue_at_risk",
]


def forecast_outlook(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    metrics: Sequence[str] = METRICS,
    horizon_days: int = 90,
) -> DataFrame:
    """Return each hotel's upcoming daily forecasts together with its last 30 days of actuals."""
    workspace = Workspace(spark, data_dir, store_dir)
    actuals_df = unpivot_actuals(read_kpis(workspace), metrics)
    return issued_forecasts.outlook(
        actuals_df, read_current_forecasts(workspace, metrics), horizon_days
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Evaluate every issued forecast run against actuals."""
    workspace = Workspace(spark, data_dir, store_dir)
    return forecast_monitoring.run_accuracy(
        workspace.input("forecast_log"), read_kpis(workspace)
    )


def forecast_paired_test(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Test whether the error of each hotel's latest forecast run differs significantly from the previous run's."""
    workspace = Workspace(spark, data_dir, store_dir)
    return forecast_monitoring.compare_last_runs(
        workspace.input("forecast_log"), read_kpis(workspace)
    )


def drift_check(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flag forecasts whose error increased by more than 20% and write a JSON drift report. Does not retrain."""
    drift_df = forecast_monitoring.drift(forecast_accuracy(spark, data_dir, store_dir))
    report = Workspace(spark, data_dir, store_dir).report("forecast_drift")
    return report.replace(forecast_monitoring.with_drift_reason(drift_df)).drop(
        "reason"
    )


def retrain_decision(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Decide for each hotel whether retraining is required, can be skipped or is blocked by the quality gate."""
    drift_df = forecast_monitoring.drift(forecast_accuracy(spark, data_dir, store_dir))
    return forecast_monitoring.retrain_decisions(
        hotel_quality_gate(spark, data_dir, store_dir), drift_df
    )


def _load_scored_cases(workspace: Workspace) -> DataFrame:
    return risk.join_scores_to_outcomes(
        workspace.input("score_log"), workspace.bookings()
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the decision threshold with the best F1 for each served model version."""
    return classifier_metrics.threshold_sweep(
        _load_scored_cases(Workspace(spark, data_dir, store_dir)), ["model_version"]
    )


def roc_auc(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the ROC AUC of cancellation scores per served model version and hotel."""
    return classifier_metrics.roc_auc(
        _load_scored_cases(Workspace(spark, data_dir, store_dir)),
        ["model_version", "hotel_id"],
    )


def classification_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the confusion matrix, precision, recall and F1 of each served model version at its best threshold."""
    best_thresholds_df = threshold_sweep(spark, data_dir, store_dir).filter("is_best")
    return classifier_metrics.class_report(best_thresholds_df, ["model_version"])


def _load_risk_bands(workspace: Workspace) -> DataFrame:
    # Materialize the scored bookings because they are used twice: to tune the thresholds and to apply them.
    return risk.risk_bands(materialize(_load_scored_cases(workspace)))


def risk_bands(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign a risk level and an action to each scored booking based on its latest score."""
    return _load_risk_bands(Workspace(spark, data_dir, store_dir)).select(
        "booking_id",
        "hotel_id",
        "model_version",
        "cancel_prob",
        "threshold",
        "risk_level",
        "action",
        "display_band",
    )


def revenue_at_risk(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare expected and actual booking revenue lost to cancellations."""
    return risk.revenue_at_risk(_load_risk_bands(Workspace(spark, data_dir, store_dir)))
