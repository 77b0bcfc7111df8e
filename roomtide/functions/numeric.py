"""Floating-point comparisons with tolerance, safe arithmetic and CASE WHEN helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    least,
    lit,
    log1p,
    rint,
    signum,
    try_divide,
    when,
    xxhash64,
)

# The last digits of a distributed sum depend on summation order. Values within this tolerance are treated
# as equal, so that business rules give the same result for any file layout.
TOLERANCE = 1e-9


def above(value: Column, limit: Column | float) -> Column:
    return value > limit + TOLERANCE


def below(value: Column, limit: Column | float) -> Column:
    return value < limit - TOLERANCE


def at_least(value: Column, limit: Column | float) -> Column:
    return value >= limit - TOLERANCE


def at_most(value: Column, limit: Column | float) -> Column:
    return value <= limit + TOLERANCE


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def fill_null(value: Column | str, default: Any) -> Column:
    """Replace nulls with a constant default."""
    return coalesce(value, lit(default))


def positive_or_default(value: Column, default: Column | float) -> Column:
    """Replace null, zero and negative values with ``default``."""
    return when(value > 0, value).otherwise(default)


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip the value to ``[low, high]``, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def safe_divide(numerator: Column, denominator: Column, default: float = 0.0) -> Column:
    """Divide two columns, returning ``default`` on division by zero or null input."""
    return fill_null(try_divide(numerator, denominator), default)


def to_cents(amount: Column) -> Column:
    """Convert a monetary amount to whole cents for ranking."""
    return rint(amount * 100)


def case_when(rules: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs. The first matching rule applies."""
    first, *rest = rules
    return reduce(lambda acc, rule: acc.when(*rule), rest, when(*first)).otherwise(
        otherwise
    )


def lookup(key: Column, mapping: Mapping[Any, Any], otherwise: Any = None) -> Column:
    """Look up ``key`` in a small constant mapping, avoiding a join."""
    return case_when(
        ((key == name, value) for name, value in mapping.items()), otherwise
    )


def magnitude_bucket(value: Column, resolution: int) -> Column:
    """Return a log-scale bucket index that is non-decreasing in the value.

    Buckets are ``1 / resolution`` wide near zero and widen in proportion to magnitude. They range-partition
    a column without sampling the data; all doubles fit in ``1420 * resolution`` buckets.
    """
    return floor(signum(value) * log1p(F.abs(value)) * resolution)


def seeded_hash(key: Column, seed: int) -> Column:
    """Return a deterministic, uniformly distributed 64-bit hash. Distinct integer keys never collide."""
    return xxhash64(lit(seed), key.cast("long"))


def seeded_uniform(key: Column, seed: int) -> Column:
    """Return ``seeded_hash`` scaled to the range 0 to 1."""
    return seeded_hash(key, seed) / 2.0**64 + 0.5
