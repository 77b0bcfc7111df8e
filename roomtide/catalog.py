"""Discovery of the jobs exported by ``plans`` and ``streaming``."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from roomtide import plans, streaming

Job = Callable[..., DataFrame]


def get_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    modules = [
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in iter_modules(package.__path__)
    ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }
