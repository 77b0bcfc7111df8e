"""Helpers for building structs and array literals, and for exploding a row into a fixed set of labelled rows."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, inline, lit, struct


def make_struct(**fields: Any) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def array_literal(values: list, sql_type: str) -> Column:
    """Build an array of any length from a single literal. ``F.lit`` would create one expression per element."""
    return from_json(lit(json.dumps(values)), sql_type)


def explode_cases(label_col: str, cases: Mapping[Any, Mapping[str, Any]]) -> Column:
    """Generate one row per case, with the case name in ``label_col`` followed by its fields."""
    return inline(
        array(
            *(
                make_struct(**{label_col: name}, **fields)
                for name, fields in cases.items()
            )
        )
    )
