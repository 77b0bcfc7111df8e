"""Calibrate prediction intervals on backtest errors, by weekday and horizon.

A model's own interval only reflects days similar to its training data. Models fitted at earlier cutoffs provide
out-of-sample errors, normalised by that interval. These errors are pooled across hotels, and their quantiles give
the scale factor for each side of an interval (normalised split-conformal prediction).

Errors are counted in narrow histogram bins before sorting, so no task holds more than a few thousand rows per
calibration cell, regardless of the number of hotels.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    struct,
    weekday,
    when,
)

from roomtide.functions.numeric import clip, case_when, lookup
from roomtide.operators import forecast_model
from roomtide.operators.forecast_model import (
    METRIC_CAPS,
    INTERVAL_QUANTILES,
    MIN_NOISE,
    explode_holdout_days,
)
from roomtide.operators.series import METRICS, SERIES_KEYS
from roomtide.sources.scratch import materialize, create_local_df

CALIBRATION_KEYS = ["metric", "day_of_week", "horizon_band"]
# Inclusive upper bound of each horizon band, in days after the cutoff. The final band is open-ended.
HORIZON_BAND_ENDS = (30, 90, 180)
MIN_CELL_ERRORS = 100

# Models trained on less than a year of data have a different error distribution, so they are calibrated separately.
_MATURE_MODEL_ROWS = 365
# Sums over bookings have less relative noise on busier days: it scales with the forecast level to this power.
_NOISE_EXPONENTS = {"occupancy": -0.5, "revenue": -0.5}
_STEPS_PER_UNIT = 100
_MAX_STRETCH = 20.0
_MAX_LOG_REACH = 10.0
# Trend uncertainty accumulates with the horizon, so each band is wider than the previous one by at least this factor.
_MIN_GROWTH = 1.02
_MODEL_ATTRIBUTES = ("cutoff", "n_train", "train_mean", "lower_offset", "upper_offset")


def backtest_cutoffs(cutoff: date, count: int = 8, days_apart: int = 61) -> list[date]:
    """Return evenly spaced earlier cutoffs. The defaults go back far enough to cover each horizon in several seasons."""
    return [cutoff - timedelta(days_apart * step) for step in range(count, 0, -1)]


def _with_calibration_cell(forecasts: DataFrame) -> DataFrame:
    """Add each forecast row's calibration cell and its uncalibrated lower and upper interval widths in log y."""
    days_ahead = datediff("ds", "cutoff")
    bands = [
        (days_ahead <= end, band) for band, end in enumerate(HORIZON_BAND_ENDS, start=1)
    ]
    relative_level = clip(col("yhat") / col("train_mean"), 0.25, 4.0)
    noise_scale = F.pow(relative_level, lookup(col("metric"), _NOISE_EXPONENTS, 0.0))
    return forecasts.withColumns(
        {
            "seasoned": col("n_train") >= _MATURE_MODEL_ROWS,
            "day_of_week": weekday("ds"),
            "horizon_band": case_when(bands, len(HORIZON_BAND_ENDS) + 1),
            "reach_down": greatest(-col("lower_offset"), lit(MIN_NOISE)) * noise_scale,
            "reach_up": greatest("upper_offset", lit(MIN_NOISE)) * noise_scale,
        }
    )


def backtest_errors(
    series: DataFrame, cutoffs: Sequence[date], last_day: date, days: int
) -> DataFrame:
    """Return each backtest forecast's ``error``, normalised by its interval width. Ignores days after ``last_day``."""
    models = forecast_model.fit(series.filter(col("ds") <= last_day), cutoffs)
    holdout = models.select(
        "metric", *_MODEL_ATTRIBUTES, explode_holdout_days()
    ).filter(datediff("ds", "cutoff") <= days)
    log_residual = log(col("y") / col("yhat"))
    error = log_residual / when(log_residual < 0, col("reach_down")).otherwise(
        col("reach_up")
    )
    return _with_calibration_cell(holdout).select(
        "seasoned", *CALIBRATION_KEYS, error.alias("error")
    )


def _compute_scale_factors(
    counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """For each group with enough errors, return their count and the scale factors that leave 5% in each tail."""
    window, (low, high) = Window.partitionBy(*keys), INTERVAL_QUANTILES
    histogram = counts.groupBy(*keys, "step").agg(F.sum("count").alias("n"))
    cdf = histogram.withColumn(
        "share", F.sum("n").over(window.orderBy("step")) / F.sum("n").over(window)
    )
    lower, upper = (
        F.min(when(col("share") >= quantile, col("step"))) / _STEPS_PER_UNIT
        for quantile in (low, high)
    )
    factors = struct(
        F.sum("n").alias("n_errors"), (-lower).alias("down"), upper.alias("up")
    )
    return (
        cdf.groupBy(*keys)
        .agg(factors.alias(output_col))
        .filter(col(output_col)["n_errors"] >= MIN_CELL_ERRORS)
    )


def calibrate(errors: DataFrame) -> DataFrame:
    """Compute the scale factors ``stretch_down`` and ``stretch_up``, and their sample size, for every cell.

    A cell with too few errors falls back to errors pooled across weekdays, then to the models' own intervals.
    """
    error_bin = rint(
        clip(col("error"), -_MAX_STRETCH, _MAX_STRETCH) * _STEPS_PER_UNIT
    ).alias("step")
    cell_keys = ["seasoned", *CALIBRATION_KEYS]
    band_keys = ["seasoned", "metric", "horizon_band"]
    counts = materialize(errors.groupBy(*cell_keys, error_bin).count())
    grid = product(
        (False, True), METRICS, range(7), range(1, len(HORIZON_BAND_ENDS) + 2)
    )
    cells = create_local_df(
        errors.sparkSession,
        grid,
        "seasoned boolean, metric string, day_of_week int, horizon_band int",
    )
    default_factors = struct(
        lit(0).cast("long").alias("n_errors"),
        lit(1.0).alias("down"),
        lit(1.0).alias("up"),
    )
    factors = coalesce("own", "pooled", default_factors)
    horizon_window = Window.partitionBy("seasoned", "metric", "day_of_week").orderBy(
        "horizon_band"
    )
    growth = F.pow(_MIN_GROWTH, "horizon_band")

    def monotonic_factor(side: str) -> Column:
        return (
            F.max(greatest(factors[side], lit(0.0)) / growth).over(horizon_window)
            * growth
        ).alias(f"stretch_{side}")

    return (
        cells.join(_compute_scale_factors(counts, cell_keys, "own"), cell_keys, "left")
        .join(_compute_scale_factors(counts, band_keys, "pooled"), band_keys, "left")
        .select(
            *cell_keys,
            factors["n_errors"].alias("n_errors"),
            monotonic_factor("down"),
            monotonic_factor("up"),
        )
    )


def with_calibrated_bounds(
    forecasts: DataFrame, models: DataFrame, calibration: DataFrame
) -> DataFrame:
    """Add each forecast's weekday and horizon band, and replace its bounds with calibrated ones."""
    with_cells = _with_calibration_cell(
        forecasts.join(models.select(*SERIES_KEYS, *_MODEL_ATTRIBUTES), SERIES_KEYS)
    )
    scale_factors = broadcast(
        calibration.select("seasoned", *CALIBRATION_KEYS, "stretch_down", "stretch_up")
    )
    lower_ratio, upper_ratio = (
        exp(least(col(f"reach_{side}") * col(f"stretch_{side}"), lit(_MAX_LOG_REACH)))
        for side in ("down", "up")
    )
    return with_cells.join(scale_factors, ["seasoned", *CALIBRATION_KEYS]).select(
        *SERIES_KEYS,
        *("ds", "day_of_week", "horizon_band", "y", "yhat"),
        (col("yhat") / lower_ratio).alias("yhat_lower"),
        least(col("yhat") * upper_ratio, lookup(col("metric"), METRIC_CAPS)).alias(
            "yhat_upper"
        ),
    )


def coverage(forecasts: DataFrame) -> DataFrame:
    """Return, per cell, the number of days with an actual value and the fraction of those within their bounds."""
    is_covered = col("y").between(col("yhat_lower"), col("yhat_upper"))
    return forecasts.groupBy(*CALIBRATION_KEYS).agg(
        F.count("y").alias("n_held_out"), avg(is_covered.cast("int")).alias("coverage")
    )
