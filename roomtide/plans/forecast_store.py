"""Storage for forecast runs. A run's three tables are served only once the run is committed to the history."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from roomtide.operators.intervals import with_calibrated_bounds
from roomtide.plans.joint_runs import list_active_versions
from roomtide.sources import files
from roomtide.sources.workspace import Workspace

MODEL_TABLE = "forecast_models"
FORECAST_TABLE = "forecasts"
ERROR_TABLE = "forecast_errors"
CALIBRATION_TABLE = "interval_calibration"
RUNS_MODEL_NAME = "forecast_runs"


def has_forecast_run(workspace: Workspace) -> bool:
    return workspace.has_table(FORECAST_TABLE) and bool(
        list_active_versions(workspace, RUNS_MODEL_NAME)
    )


def get_served_run_id(workspace: Workspace) -> str:
    return list_active_versions(workspace, RUNS_MODEL_NAME)[-1].write_id


def served(workspace: Workspace, table_name: str) -> DataFrame:
    """Read the models, forecasts or baseline errors of the latest committed run."""
    return workspace.table(table_name).read_as_written(get_served_run_id(workspace))


def read_served_forecasts(workspace: Workspace) -> DataFrame:
    """Read the served forecasts, with intervals by weekday and horizon if their run has been calibrated.

    A calibration applies only to the run it was computed for, so a newer run starts with its models' own intervals.
    """
    forecasts = served(workspace, FORECAST_TABLE)
    calibration_table = workspace.table(CALIBRATION_TABLE)
    if calibration_table.current_write_id() != get_served_run_id(workspace):
        return forecasts
    calibrated_forecasts = with_calibrated_bounds(
        forecasts, served(workspace, MODEL_TABLE), calibration_table.read()
    )
    return calibrated_forecasts.select(*forecasts.columns)


def history(workspace: Workspace) -> list[dict]:
    """Return the committed runs, oldest first."""
    versions = list_active_versions(workspace, RUNS_MODEL_NAME)
    return (
        json.loads(
            files.read_text(workspace.spark, f"{versions[-1].path}/history.json")
        )
        if versions
        else []
    )


def finish_run(
    workspace: Workspace, run_id: str, trigger: str, **metadata: object
) -> None:
    """Commit the run to the history, which starts serving the tables written under its run id."""
    now = datetime.now(timezone.utc).isoformat(timespec="seconds")
    entries = [
        *history(workspace),
        {"run_id": run_id, "trained_at": now, "trigger": trigger, **metadata},
    ]
    with workspace.model(RUNS_MODEL_NAME).new_version(write_id=run_id) as version_dir:
        files.write_text(
            workspace.spark,
            f"{version_dir}/history.json",
            json.dumps(entries, indent=2),
        )
