"""Double-precision normal and Student's t distribution functions, which Spark SQL does not provide."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    cos,
    exp,
    floor,
    least,
    lit,
    sequence,
    signum,
    sin,
    sqrt,
    when,
)

from roomtide.functions.numeric import clip

# Rational approximation of the normal tail, highest power first (Hart, Computer Approximations, 1968).
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Beyond this many standard deviations, the tail probability underflows a double.
_TAIL_END = 40.0


def _evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        coefficients[1:],
        lit(coefficients[0]),
    )


def normal_cdf(z: Column) -> Column:
    """Return the standard normal CDF, with an absolute error below 1e-14."""
    x = least(F.abs(z), lit(_TAIL_END))
    tail = (
        exp(-x * x / 2)
        * _evaluate_polynomial(x, _TAIL_NUMERATOR)
        / _evaluate_polynomial(x, _TAIL_DENOMINATOR)
    )
    return 0.5 + signum(z) * (0.5 - tail)


def student_two_sided_p(t: Column, degrees: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic with integer degrees of freedom.

    For integer degrees of freedom, the distribution is a finite series in cos(atan(t / sqrt(degrees))) with
    ``degrees / 2`` terms (Abramowitz and Stegun, 26.7.3 and 26.7.4).
    """
    angle = atan(F.abs(t) / sqrt(degrees))
    cos_squared = degrees / (degrees + t * t)
    parity = degrees % 2
    series = aggregate(
        sequence(floor(degrees / 2), lit(1), lit(-1)),
        lit(0.0),
        lambda acc, k: 1 + acc * cos_squared * (2 * k - 1 + parity) / (2 * k + parity),
    )
    central_probability = (
        when(degrees == 1, angle * 2 / math.pi)
        .when(parity == 1, (angle + sin(angle) * cos(angle) * series) * 2 / math.pi)
        .otherwise(sin(angle) * series)
    )
    return when(t.isNotNull() & (degrees >= 1), clip(1 - central_probability, 0.0, 1.0))
