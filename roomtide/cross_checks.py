"""Reference DuckDB queries, written independently of the Spark code, for validating job output.

The queries live in the ``sql`` directories next to the jobs and reference input tables by name. A ``$name``
placeholder is expanded to the query of that name as a subquery.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_PACKAGES = ("plans", "streaming")


def _load_sql_templates() -> dict[str, Template]:
    return {
        sql_file.name.removesuffix(".sql"): Template(
            sql_file.read_text(encoding="utf-8")
        )
        for package in _PACKAGES
        for sql_file in (files("roomtide") / package / "sql").iterdir()
    }


def cross_check_sql() -> dict[str, str]:
    """Return all reference queries keyed by name, with references to other queries inlined."""
    templates = _load_sql_templates()

    def expand(name: str) -> str:
        dependencies = [
            identifier
            for identifier in templates[name].get_identifiers()
            if identifier in templates
        ]
        return templates[name].safe_substitute(
            {dependency: f"(\n{expand(dependency)})" for dependency in dependencies}
        )

    return {name: expand(name) for name in templates}
