"""Joint training runs, which retrain several models and publish them atomically.

Each model is saved as soon as it is trained, but becomes active only once its run is in the training registry.
A run that fails before registration leaves the served models unchanged.
"""

from __future__ import annotations

from uuid import uuid4

from roomtide.sources.store import Version
from roomtide.sources.workspace import Workspace

REGISTRY_NAME = "training_runs"
_RUN_ID_PREFIX = "joint"


def new_run_id() -> str:
    return f"{_RUN_ID_PREFIX}{uuid4().hex}"


def list_active_versions(workspace: Workspace, model_name: str) -> list[Version]:
    """List a model's committed versions, oldest first, excluding those from unregistered joint runs."""
    registered_ids = {
        version.write_id for version in workspace.model(REGISTRY_NAME).versions()
    }
    versions = workspace.model(model_name).versions()
    return [
        version
        for version in versions
        if version.write_id in registered_ids
        or not version.write_id.startswith(_RUN_ID_PREFIX)
    ]
