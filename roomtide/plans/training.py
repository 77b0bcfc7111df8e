"""Training entry point: run the quality gate and drift check, train both models and register the run."""

from __future__ import annotations

import json
import logging
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roomtide.concurrency import run_concurrently
from roomtide.defaults import DRIFT_HOLDOUT_DAYS, FORECAST_DAYS, TRAIN_CUTOFF
from roomtide.functions.numeric import lookup
from roomtide.operators import (
    cancellation,
    forecast_model,
    forecast_monitoring,
    forecasting,
    quality,
    series,
)
from roomtide.operators.daily_kpis import KEYS
from roomtide.operators.signals import SIGNALS
from roomtide.plans.cancellations import EVALUATION_REPORT, train_classifier
from roomtide.plans.data_quality import QUALITY_REPORT, publish_quality_report
from roomtide.plans.forecast_store import FORECAST_TABLE, served
from roomtide.plans.forecasts import train_forecasts
from roomtide.plans.joint_runs import REGISTRY_NAME, new_run_id
from roomtide.plans.kpi_store import (
    Coverage,
    get_kpi_date_range,
    compute_coverage,
    read_kpis,
)
from roomtide.sources import files
from roomtide.sources.scratch import create_local_df
from roomtide.sources.workspace import Workspace

__all__ = ["train_models", "training_run"]

log = logging.getLogger(__name__)

ACTUALS_TABLE = "training_actuals"
BASELINE_METRICS = (
    *(f"{metric}_mape" for metric in series.METRICS),
    "cancellation_auc",
    "cancellation_accuracy",
)
_OUTCOME_SCHEMA = (
    "status string, grade string, total_rows bigint, history_rows bigint, "
    + ", ".join(f"{name} double" for name in BASELINE_METRICS)
)


def read_registry(workspace: Workspace) -> tuple[dict, list[dict]]:
    """Return the baseline metrics and completed runs, oldest first. Both are empty before the first run."""
    registry = workspace.model(REGISTRY_NAME)
    if not registry.exists():
        return {}, []
    version_dir = registry.current()
    baseline, history = (
        files.read_text(workspace.spark, f"{version_dir}/{name}.json")
        for name in ("baseline", "history")
    )
    return json.loads(baseline), json.loads(history)


def _read_quality_report(workspace: Workspace) -> Row:
    report = workspace.report(QUALITY_REPORT)
    if not report.exists():
        raise FileNotFoundError(
            f"training needs a quality report in {report.path}; run quality_report first"
        )
    return report.read(quality.REPORT_SCHEMA).first()


def _cache_training_kpis(workspace: Workspace, cutoff: date) -> DataFrame:
    """Return the daily KPIs for forecast training, cached in a table until bookings or capacities change."""
    start_date, end_date = get_kpi_date_range(workspace)
    table = workspace.table(ACTUALS_TABLE)
    coverage = compute_coverage(workspace, start_date, max(end_date, cutoff))
    if Coverage.of(table) == coverage:
        return table.read()
    kpis_df = read_kpis(workspace, coverage.last_day)
    return table.replace(
        kpis_df.select(*KEYS, *series.METRIC_COLUMNS.values()), str(coverage)
    )


def _read_current_kpis(workspace: Workspace) -> DataFrame:
    """Return the current daily KPIs, reusing the last training run's cache if it is still valid. Writes nothing."""
    table = workspace.table(ACTUALS_TABLE)
    if workspace.has_bookings() and Coverage.of(table) == compute_coverage(
        workspace, *get_kpi_date_range(workspace)
    ):
        return table.read()
    return read_kpis(workspace)


def _has_drifted(workspace: Workspace, baseline: dict) -> bool:
    """Return whether the stored forecasts' MAPE against all available actuals has drifted from the baseline."""
    forecasts_df = served(workspace, FORECAST_TABLE)
    (start_date,), (_, end_date) = forecasts_df.agg(
        F.min("ds")
    ).first(), get_kpi_date_range(workspace)
    actuals_df = series.unpivot_actuals(
        _read_current_kpis(workspace).filter(
            col("ds").between(lit(start_date), end_date)
        )
    )
    errors_df = forecasting.holdout_errors(
        forecasting.join_actuals(forecasts_df, actuals_df), ["metric"]
    )
    baseline_mape = lookup(
        col("metric"), {metric: baseline[f"{metric}_mape"] for metric in series.METRICS}
    ).cast("double")
    comparison_df = errors_df.withColumnRenamed("mape", "current_mape").withColumn(
        "baseline_mape", baseline_mape
    )
    drift_status_df = forecast_monitoring.with_drift_status(comparison_df)
    drifted_rows = (
        forecast_monitoring.with_drift_reason(drift_status_df)
        .filter(col("status") == "drift")
        .collect()
    )
    for row in drifted_rows:
        log.warning(row.reason)
    return bool(drifted_rows)


def _train_models(workspace: Workspace, run_id: str, cutoff: date) -> dict:
    """Train the forecast models and the classifier, and return their metrics, parameters and per-class results."""

    def train_and_evaluate_forecasts() -> list[Row]:
        forecasts_df = train_forecasts(
            workspace, run_id, cutoff, kpis=_cache_training_kpis(workspace, cutoff)
        )
        return forecasting.holdout_errors(forecasts_df, ["metric"]).collect()

    forecast_errors, _ = run_concurrently(
        workspace.spark,
        train_and_evaluate_forecasts,
        lambda: train_classifier(workspace, run_id),
    )
    class_metrics = [
        row.asDict() for row in workspace.report(EVALUATION_REPORT).read().collect()
    ]

    metrics = dict.fromkeys(BASELINE_METRICS) | {
        f"{row.metric}_mape": row.mape for row in forecast_errors
    }
    if class_metrics:
        metrics |= {
            "cancellation_auc": class_metrics[0]["auc"],
            "cancellation_accuracy": class_metrics[0]["accuracy"],
        }
    parameters = {
        "cutoff": cutoff,
        "horizon_days": FORECAST_DAYS,
        "signals": SIGNALS,
        "seasons": forecast_model.SEASONALITIES,
        "trend_flexibility": forecast_model.TREND_FLEXIBILITY,
        "trees": cancellation.TREE_SETTINGS,
    }
    return {
        "metrics": metrics,
        "parameters": parameters,
        "classes": {row.pop("row_name"): row for row in class_metrics},
    }


def _format_report_section(section: dict, indent: str = "") -> str:
    lines = []
    for name, value in section.items():
        if isinstance(value, dict):
            lines += [f"{indent}{name}", _format_report_section(value, indent + "  ")]
        else:
            lines.append(
                f"{indent}{name}: {round(value, 4) if isinstance(value, float) else value}"
            )
    return "\n".join(lines)


def _register_run(workspace: Workspace, report: dict, history: list[dict]) -> None:
    """Commit the report, new baseline and updated history as one registry version, which activates the run."""
    entry = {
        name: report[name] for name in ("run_id", "trained_at", "trigger", "metrics")
    }
    documents = {
        "report": report,
        "baseline": report["metrics"],
        "history": [*history, entry],
    }
    with workspace.model(REGISTRY_NAME).new_version(
        write_id=report["run_id"]
    ) as version_dir:
        for name, document in documents.items():
            files.write_text(
                workspace.spark,
                f"{version_dir}/{name}.json",
                json.dumps(document, indent=2, default=str),
            )
        files.write_text(
            workspace.spark,
            f"{version_dir}/report.txt",
            _format_report_section(report) + "\n",
        )


def train_models(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    *,
    force: bool = False,
    cutoff: date = TRAIN_CUTOFF,
) -> DataFrame:
    """Train the forecast and cancellation models if needed, and return the run status with the baseline metrics.

    A stored quality report below the minimum grade blocks training, even with ``force``. Otherwise training
    runs when forced, when there is no baseline, or when the stored forecasts have drifted. On drift, the
    cutoff is advanced so that the training data includes the drifted period.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    quality_report = _read_quality_report(workspace)
    baseline, history = read_registry(workspace)
    if quality_report.grade not in quality.passing_grades():
        status = "blocked"
    elif baseline and not force and not _has_drifted(workspace, baseline):
        status = "skipped"
    else:
        status, run_id = "trained", new_run_id()
        trigger = "forced" if force else "drift" if baseline else "no_baseline"
        if trigger == "drift":
            cutoff = max(
                cutoff, get_kpi_date_range(workspace)[1] - timedelta(DRIFT_HOLDOUT_DAYS)
            )
        report = {
            "run_id": run_id,
            "trained_at": datetime.now(timezone.utc).isoformat(timespec="seconds"),
            "trigger": trigger,
            **_train_models(workspace, run_id, cutoff),
            "data_quality": quality_report.asDict(),
        }
        _register_run(workspace, report, history)
        baseline, history = read_registry(workspace)
    outcome = (
        status,
        quality_report.grade,
        quality_report.total_rows,
        len(history),
        *map(baseline.get, BASELINE_METRICS),
    )
    return create_local_df(spark, [outcome], _OUTCOME_SCHEMA)


def training_run(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the quality report and train, then call training again to confirm that no retraining is needed."""
    workspace = Workspace(spark, data_dir, store_dir)
    publish_quality_report(workspace, workspace.bookings())
    first_run_df, second_run_df = (
        train_models(spark, data_dir, workspace.store_dir).select(
            lit(call_no).alias("call_no"), "*"
        )
        for call_no in (1, 2)
    )
    return first_run_df.union(second_run_df)
