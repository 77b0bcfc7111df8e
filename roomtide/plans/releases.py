"""Release management for the cancellation model: the served version and its promotion history.

The classifier's directory contains both trained models and releases; its latest version determines which model is
served. Each release references the served model and includes the full history, so both are updated atomically.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from roomtide.plans.joint_runs import list_active_versions
from roomtide.sources import files
from roomtide.sources.store import Version
from roomtide.sources.workspace import Workspace

MODEL_NAME = "cancellation"
PROMOTED = "promoted"
REJECTED = "rejected"
ROLLED_BACK = "rolled_back"

_RELEASE_WRITE_ID = "release"


def _to_relative_path(model_dir: str) -> str:
    """Return the relative model path recorded in releases, which remains valid if the store is moved."""
    return "/".join(model_dir.split("/")[-2:])


def _read_release_history(workspace: Workspace, release: Version) -> list[dict]:
    return json.loads(files.read_text(workspace.spark, f"{release.path}/history.json"))


def _get_served_relative_path(workspace: Workspace) -> str | None:
    versions = list_active_versions(workspace, MODEL_NAME)
    if not versions:
        return None
    latest = versions[-1]
    return (
        _read_release_history(workspace, latest)[-1]["serves"]
        if latest.write_id == _RELEASE_WRITE_ID
        else _to_relative_path(latest.path)
    )


def get_served_model_path(workspace: Workspace) -> str | None:
    """Return the directory of the currently served model, or None if there is none."""
    served_path = _get_served_relative_path(workspace)
    return served_path and workspace.model(served_path).path


def history(workspace: Workspace) -> list[dict]:
    """Return all promotions, rejections and rollbacks, oldest first."""
    releases = [
        version
        for version in workspace.model(MODEL_NAME).versions()
        if version.write_id == _RELEASE_WRITE_ID
    ]
    return _read_release_history(workspace, releases[-1]) if releases else []


def _write_release(workspace: Workspace, serves: str | None, **details: object) -> None:
    now = datetime.now(timezone.utc).isoformat(timespec="seconds")
    entries = [
        *history(workspace),
        {
            **details,
            "decided_at": now,
            "replaced": _get_served_relative_path(workspace),
            "serves": serves,
        },
    ]
    with workspace.model(MODEL_NAME).new_version(
        write_id=_RELEASE_WRITE_ID
    ) as version_dir:
        files.write_text(
            workspace.spark,
            f"{version_dir}/history.json",
            json.dumps(entries, indent=2),
        )


def record_promotion_decision(
    workspace: Workspace, challenger_dir: str, promoted: bool, **details: object
) -> None:
    """Append the decision on a challenger model to the release history, and serve the challenger if promoted."""
    served_path = (
        _to_relative_path(challenger_dir)
        if promoted
        else _get_served_relative_path(workspace)
    )
    _write_release(
        workspace, served_path, **details, decision=PROMOTED if promoted else REJECTED
    )


def roll_back(workspace: Workspace) -> None:
    """Roll back the served model's promotion, restoring the model it replaced."""
    served_path = _get_served_relative_path(workspace)
    for entry in history(workspace):
        if entry["decision"] == PROMOTED and entry["serves"] == served_path:
            _write_release(
                workspace,
                entry["replaced"],
                run_id=entry["run_id"],
                decision=ROLLED_BACK,
            )
            return
    raise ValueError(
        "the served cancellation model was not promoted, so there is nothing to roll back"
    )
