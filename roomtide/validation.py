"""Argument validation that fails fast, before any Spark job starts."""

from __future__ import annotations

from collections.abc import Collection, Iterable


def require_range(name: str, value: float, min_value: float, max_value: float) -> None:
    if not min_value <= value <= max_value:
        raise ValueError(f"{name} must lie in {min_value}..{max_value}, got {value}")


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, got {value!r}")


def require_columns(
    source: str, actual_columns: Collection[str], required_columns: Iterable[str]
) -> None:
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"{source} lacks the required columns: {', '.join(missing_columns)}"
        )
