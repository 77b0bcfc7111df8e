"""The forecast model: log y = piecewise linear trend + seasonality + external signals.

Effects are additive on the log scale, so they are multiplicative in the metric's own unit. Each series is
fitted by ridge regression in the Spark task that processes its hotel. A series has one row per day, so its
size does not depend on the hotel's size. The fitted models form a regular table, from which any future day
can be forecast by joining in its signals.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import date
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    date_add,
    exp,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    unix_date,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.functions.numeric import sum_columns, lookup, fill_null
from roomtide.operators.series import SERIES_KEYS
from roomtide.operators.signals import SIGNALS

FULL_VARIANT = "all"
MIN_TRAIN_ROWS = 2
INTERVAL_QUANTILES = (0.05, 0.95)
DAYS_PER_YEAR = 365.25

# Per seasonality: (period in days, number of harmonics, prior scale of the first harmonic).
SEASONALITIES = {
    "yearly": (DAYS_PER_YEAR, 10, 0.15),
    "weekly": (7.0, 3, 0.15),
    "monthly": (30.5, 6, 0.02),
}
# Per-metric multiplier on the changepoint prior scale. Higher values allow larger trend changes.
TREND_FLEXIBILITY = {"occupancy": 0.15, "adr": 0.10, "revenue": 0.20}
# Upper bounds on the forecasts of these metrics.
METRIC_CAPS = {"occupancy": 1.0}

# Prior scales of the other effects on log y. They set the ridge penalties, which keep short series from overfitting.
_LEVEL_SIZE = 100.0
_SLOPE_SIZE = 0.05
_BEND_SIZE = 0.15
_SIGNAL_SIZE = 0.05
MIN_NOISE = 0.01
# One trend changepoint per quarter, except in the last 20% of the history, where too few days would follow it.
_DAYS_PER_BEND, BENDING_SHARE = 91, 0.8

# One sine and one cosine term per harmonic: (seasonality, radians per day, phase, prior scale).
_FOURIER_TERMS = [
    (season, 2 * math.pi * harmonic / period, phase, scale / harmonic)
    for season, (period, harmonics, scale) in SEASONALITIES.items()
    for harmonic in range(1, harmonics + 1)
    for phase in (0.0, math.pi / 2)
]
# Prior scales of the weights that precede the changepoints: signals, Fourier terms, level and slope.
BASE_PRIOR_SCALES = (
    *[_SIGNAL_SIZE] * len(SIGNALS),
    *(scale for *_, scale in _FOURIER_TERMS),
    _LEVEL_SIZE,
    _SLOPE_SIZE,
)

_MODEL_SCHEMA = """
    hotel_id bigint, metric string, cutoff date, variant string, signals array<string>, n_train bigint,
    train_mean double, last_day int, level double, slope double, wave_weights array<double>,
    signal_means array<double>, signal_weights array<double>, lower_offset double, upper_offset double,
    log_floor double, log_ceiling double, test_ds array<date>, test_y array<double>, test_yhat array<double>
"""


def estimate_noise_std(log_y: np.ndarray) -> float:
    """Estimate the standard deviation of a series' noise from its first differences."""
    return max(np.sqrt(np.mean(np.diff(log_y) ** 2) / 2), MIN_NOISE)


def waves(day: np.ndarray) -> np.ndarray:
    """Return the seasonal feature matrix, with one column per Fourier term."""
    _, frequencies, phases, _ = zip(*_FOURIER_TERMS)
    return np.sin(np.outer(day, frequencies) + phases)


class _FourierCache:
    """Cache of ``waves`` over a day range that grows on demand, shared by all series in a task."""

    def __init__(self):
        self.days, self.lines = range(0), None

    def of(self, day: np.ndarray) -> np.ndarray:
        first, last = int(day.min()), int(day.max())
        if first not in self.days or last not in self.days:
            bounds = first, last, *self.days[:1], *self.days[-1:]
            self.days = range(min(bounds), max(bounds) + 1)
            self.lines = waves(np.array(self.days))
        return self.lines.take(day - self.days.start, axis=0)


def standardise(
    signals: np.ndarray, n_train: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Standardise signals using training statistics, imputing the mean for NaNs. Return (values, means, stds)."""
    is_present = ~np.isnan(signals)
    means = np.nansum(signals[:n_train], axis=0) / np.maximum(
        is_present[:n_train].sum(axis=0), 1
    )
    centred = np.where(is_present, signals - means, 0)
    # A missing or constant signal carries no information; an infinite standard deviation gives it zero weight.
    stds = np.where(
        np.ptp(centred[:n_train], axis=0) > 1e-9, centred[:n_train].std(axis=0), np.inf
    )
    return centred / stds, means, stds


def _build_time_features(
    day: np.ndarray, last_day: int, flexibility: float, fourier_cache: _FourierCache
) -> tuple[np.ndarray, list[float]]:
    """Return the Fourier, level, slope and changepoint features, and the prior scale of each one's weight."""
    # Changepoint features are non-zero only before their knot, so the trend after training is just level and slope.
    knots = np.arange(
        day[0] + _DAYS_PER_BEND,
        day[0] + BENDING_SHARE * (last_day - day[0]),
        _DAYS_PER_BEND,
    )
    fourier_scales = [scale for *_, scale in _FOURIER_TERMS]
    terms = [
        fourier_cache.of(day),
        np.ones(len(day)),
        (day - last_day) / DAYS_PER_YEAR,
        np.maximum(knots - day[:, None], 0) / DAYS_PER_YEAR,
    ]
    return np.column_stack(terms), [
        *fourier_scales,
        _LEVEL_SIZE,
        _SLOPE_SIZE,
        *[_BEND_SIZE * flexibility] * len(knots),
    ]


def _fit_ridge(
    design: np.ndarray, normal_matrix: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the ridge regression and return its weights and leave-one-out residuals."""
    influence = design @ np.linalg.inv(normal_matrix)
    weights = target @ influence
    return weights, (target - design @ weights) / np.maximum(
        1 - (influence * design).sum(axis=1), 0.05
    )


def _fit_variants(
    rows: pa.Table,
    n: int,
    metric: str,
    variants: Mapping[str, Sequence[str]],
    fourier_cache: _FourierCache,
) -> Iterator[dict]:
    """Fit each variant on the first ``n`` of a series' sorted rows and predict the remaining rows."""
    day = rows["ds"].cast(pa.int32()).to_numpy()
    y = rows["y"].to_numpy()
    signals = np.column_stack([rows[name].to_numpy() for name in SIGNALS]).astype(float)
    standardised, means, stds = standardise(signals, n)
    time_features, scales = _build_time_features(
        day, day[n - 1], TREND_FLEXIBILITY[metric], fourier_cache
    )
    design = np.hstack([standardised, time_features])
    scales = np.array([_SIGNAL_SIZE] * len(SIGNALS) + scales)

    log_y = np.log(y[:n])
    normal_matrix = design[:n].T @ design[:n] + np.diag(
        (estimate_noise_std(log_y) / scales) ** 2
    )
    # Clip so that an outlier signal cannot push a forecast more than a factor of e outside the training range.
    log_floor = log_y.min() - 1
    log_ceiling = log_y.max() + 1

    for variant, variant_signals in variants.items():
        mask = np.ones(len(scales), dtype=bool)
        weights = np.zeros(len(scales))
        mask[: len(SIGNALS)] = np.isin(SIGNALS, variant_signals) & np.isfinite(stds)
        weights[mask], residuals = _fit_ridge(
            design[:n, mask], normal_matrix[np.ix_(mask, mask)], log_y - log_y.mean()
        )
        lower, upper = np.quantile(residuals, INTERVAL_QUANTILES)
        signal_weights, fourier_weights, (level, slope, *_) = np.split(
            weights, np.cumsum([len(SIGNALS), len(_FOURIER_TERMS)])
        )
        test_yhat = np.exp(
            np.clip(log_y.mean() + design[n:] @ weights, log_floor, log_ceiling)
        )
        yield {
            "variant": variant,
            "signals": list(compress(SIGNALS, mask)),
            "n_train": n,
            "train_mean": y[:n].mean(),
            "last_day": day[n - 1],
            "level": log_y.mean() + level,
            "slope": slope,
            "wave_weights": fourier_weights,
            "signal_means": means,
            "signal_weights": signal_weights / stds,
            "lower_offset": min(lower, 0.0),
            "upper_offset": max(upper, 0.0),
            "log_floor": log_floor,
            "log_ceiling": log_ceiling,
            "test_ds": day[n:].tolist(),
            "test_y": y[n:],
            "test_yhat": np.minimum(test_yhat, METRIC_CAPS.get(metric, np.inf)),
        }


def fit(
    series: DataFrame,
    cutoffs: Sequence[date],
    variants: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Fit one model per series, cutoff and variant, training only on rows up to and including the cutoff.

    ``variants`` maps names to signal sets; the default is a single variant with all signals. Signals are
    standardised on the training rows, so their scale does not matter and no holdout data leaks in. The rows
    after the cutoff are already in the same task, so each model also includes its predictions for them.
    """
    variants = variants or {FULL_VARIANT: SIGNALS}
    schema = StructType.fromDDL(_MODEL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    fourier_cache = _FourierCache()

    def fit_hotel(key: tuple, days: pa.Table) -> pa.Table:
        hotel_id = key[0].as_py()
        days = days.sort_by("ds")
        models = []
        for metric in sorted(days["metric"].unique().to_pylist()):
            rows = days.filter(pc.equal(days["metric"], metric))
            for cutoff in cutoffs:
                n_train = np.searchsorted(
                    rows["ds"].to_numpy(), np.datetime64(cutoff), side="right"
                )
                if n_train >= MIN_TRAIN_ROWS:
                    fitted = _fit_variants(
                        rows, n_train, metric, variants, fourier_cache
                    )
                    models += [
                        {
                            "hotel_id": hotel_id,
                            "metric": metric,
                            "cutoff": cutoff,
                            **model,
                        }
                        for model in fitted
                    ]
        return pa.Table.from_pylist(models, arrow_schema)

    # Group by hotel rather than by series: a single numeric key sorts fast, and each Python call adds overhead.
    return (
        series.select(*SERIES_KEYS, "ds", "y", *SIGNALS)
        .groupBy("hotel_id")
        .applyInArrow(fit_hotel, schema)
    )


def explode_holdout_days(**extra_arrays: Column) -> Column:
    """Explode a fitted model into one row per holdout day, with ``ds``, ``y``, ``yhat`` and any extra arrays."""
    arrays = {
        "ds": col("test_ds"),
        "y": col("test_y"),
        "yhat": col("test_yhat"),
        **extra_arrays,
    }
    return inline(arrays_zip(*(column.alias(name) for name, column in arrays.items())))


def log_trend() -> Column:
    """Return the log-scale trend at ``ds``. Requires the model columns and a date after the training period."""
    return (
        col("level")
        + col("slope") * (unix_date("ds") - col("last_day")) / DAYS_PER_YEAR
    )


def expand_seasonal_days(
    models: DataFrame, first_day: Column, days: Column | int, seasons: Collection[str]
) -> DataFrame:
    """Return one row per model and day ``ds`` from ``first_day``, with the total seasonal effect in ``log_season``."""
    term_mask = np.array([season in seasons for season, *_ in _FOURIER_TERMS])

    @arrow_udf("array<double>")
    def compute_seasonal_effects(
        weights: pa.Array, starts: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        term_weights = (
            weights.flatten().to_numpy().reshape(-1, len(term_mask)) * term_mask
        )
        starts = starts.to_numpy()
        lengths = lengths.to_numpy()
        offsets = np.arange(lengths.max(initial=0))
        effects = np.empty((len(starts), len(offsets)))
        for start in np.unique(starts):
            effects[starts == start] = (
                term_weights[starts == start] @ waves(start + offsets).T
            )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)), effects[offsets < lengths[:, None]]
        )

    seasonal_effects = compute_seasonal_effects(
        "wave_weights", unix_date(first_day), lit(days)
    )
    model_days = models.select(
        "*", posexplode(seasonal_effects).alias("offset", "log_season")
    )
    return model_days.withColumn("ds", date_add(first_day, "offset"))


def _log_signal_effect() -> Column:
    means = col("signal_means")
    weights = col("signal_weights")
    return sum_columns(
        fill_null((col(name) - means[i]) * weights[i], 0.0)
        for i, name in enumerate(SIGNALS)
    )


def predict(model_days: DataFrame) -> DataFrame:
    """Add ``yhat`` and its 90% interval to the output of ``expand_seasonal_days`` joined with daily signals."""
    raw_log_yhat = log_trend() + col("log_season") + _log_signal_effect()
    offsets = {
        "yhat": lit(0.0),
        "yhat_lower": col("lower_offset"),
        "yhat_upper": col("upper_offset"),
    }
    cap = lookup(col("metric"), METRIC_CAPS)
    return (
        model_days.withColumn(
            "log_yhat", least(greatest(raw_log_yhat, "log_floor"), "log_ceiling")
        )
        .withColumns(
            {
                name: least(exp(col("log_yhat") + offset), cap)
                for name, offset in offsets.items()
            }
        )
        .drop("log_yhat")
    )
