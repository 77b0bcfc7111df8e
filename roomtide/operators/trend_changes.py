"""Forecast models with sparse trend changepoints, and the linear segments between those changepoints.

Seasonality and signals are multiplicative as in ``forecast_model``, but the trend is piecewise linear in the
metric's own unit, and its slope changes carry an L1 penalty. Whereas ridge spreads one real change over many small
ones, the lasso sets most of them to exactly zero. The selected changepoints are refitted without that penalty to
avoid shrinkage bias, and are moved, merged or dropped where that improves the BIC.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import datediff, get, inline, lit, sequence, size, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.functions.reshape import make_struct
from roomtide.functions.sparse_fit import solve_lasso
from roomtide.operators import forecast_model
from roomtide.operators.forecast_model import (
    DAYS_PER_YEAR,
    MIN_NOISE,
    TREND_FLEXIBILITY,
    BASE_PRIOR_SCALES,
)
from roomtide.operators.series import SERIES_KEYS
from roomtide.operators.signals import SIGNALS
from roomtide.validation import require_range

MAX_CHANGEPOINTS = 25
# Residuals within a block of this size may be autocorrelated, which must not be mistaken for a trend change.
_BLOCK_SIZE_ROWS = 14
# log(y) is nonlinear in the trend coefficients, so the fit is iteratively relinearised (Gauss-Newton).
_N_REFITS = 3
# With at least this many rows, the slope is distinguishable from yearly seasonality. A ridge penalty on it
# would then only introduce spurious changepoints.
_FREE_SLOPE_ROWS = 500

_MODEL_SCHEMA = """
    hotel_id bigint, metric string, cutoff date, n_train bigint, train_mean double, corner_ds array<date>,
    corner_levels array<double>, last_day int, level double, slope double, wave_weights array<double>,
    signal_means array<double>, signal_weights array<double>, lower_offset double, upper_offset double,
    log_floor double, log_ceiling double, test_ds array<date>, test_y array<double>, test_yhat array<double>
"""


def _candidate_changepoints(epoch_days: np.ndarray) -> np.ndarray:
    """Return evenly spaced days from the first 80% of the training rows, at least one block apart."""
    last_index = int(forecast_model.BENDING_SHARE * len(epoch_days)) - 1
    return epoch_days[
        np.linspace(
            0, last_index, min(MAX_CHANGEPOINTS, last_index // _BLOCK_SIZE_ROWS) + 1
        )
        .round()
        .astype(int)[1:]
    ]


def _long_run_variance(residuals: np.ndarray) -> float:
    """Estimate the per-day long-run variance from rolling block sums, floored at the single-day variance."""
    block_sums = np.convolve(
        residuals, np.ones(min(_BLOCK_SIZE_ROWS, len(residuals))), "valid"
    )
    return max(
        np.mean(block_sums**2) / _BLOCK_SIZE_ROWS, np.mean(residuals**2), MIN_NOISE**2
    )


def _iter_alternative_changepoints(
    changepoints: list[int], n_candidates: int
) -> Iterator[list[int]]:
    """Yield variants with one changepoint dropped or moved between its neighbours, or two adjacent ones merged."""
    for index, n_replaced in product(range(len(changepoints)), (1, 2)):
        before = changepoints[:index]
        after = changepoints[index + n_replaced :]
        yield before + after
        for replacement in range(
            before[-1] + 1 if before else 0, after[0] if after else n_candidates
        ):
            yield [*before, replacement, *after]


def _select_changepoints(
    gram: np.ndarray, xty: np.ndarray, flexibility: float, n_rows: int
) -> list[int]:
    """Select changepoint indices by lasso, then refine them by local search on the BIC.

    ``gram`` and ``xty`` must be scaled by the noise variance, with all other terms partialled out.
    """

    def bic_gain(indices: list[int]) -> float:
        # The BIC penalty counts two parameters per changepoint: its location and its magnitude.
        gain = xty[indices] @ np.linalg.solve(
            gram[np.ix_(indices, indices)], xty[indices]
        )
        return gain - 2 * np.log(n_rows) * len(indices)

    changepoints = np.flatnonzero(
        solve_lasso(gram, xty, np.full(len(xty), 1 / flexibility))
    ).tolist()
    while (
        best := max(
            [changepoints, *_iter_alternative_changepoints(changepoints, len(xty))],
            key=bic_gain,
        )
    ) != changepoints:
        changepoints = best
    return changepoints


def _fit_coefficients(
    design: np.ndarray, target: np.ndarray, flexibility: float
) -> np.ndarray:
    """Fit the coefficients of a design matrix whose last columns are the changepoint terms."""
    n_fixed = len(BASE_PRIOR_SCALES)
    n_terms = design.shape[1]
    prior_scales = np.full(n_terms, max(BASE_PRIOR_SCALES))
    n_base_priors = n_fixed - (len(target) >= _FREE_SLOPE_ROWS)
    prior_scales[:n_base_priors] = BASE_PRIOR_SCALES[:n_base_priors]
    gram = design.T @ design + np.diag(
        (forecast_model.estimate_noise_std(target) / prior_scales) ** 2
    )
    xty = target @ design
    variance = _long_run_variance(target - design @ np.linalg.solve(gram, xty))
    projection = np.linalg.solve(gram[:n_fixed, :n_fixed], gram[:n_fixed, n_fixed:])
    residualiser = np.vstack([-projection, np.eye(n_terms - n_fixed)])
    changepoints = _select_changepoints(
        residualiser.T @ gram @ residualiser / variance,
        xty @ residualiser / variance,
        flexibility,
        len(target),
    )
    active_terms = [*range(n_fixed), *(n_fixed + index for index in changepoints)]
    coefs = np.zeros(n_terms)
    coefs[active_terms] = np.linalg.solve(
        gram[np.ix_(active_terms, active_terms)], xty[active_terms]
    )
    return coefs


def _fit_single_series(
    table: pa.Table, n_train: int, flexibility: float, cap: float
) -> dict:
    """Fit on the first ``n_train`` rows of a date-sorted series and predict the remaining holdout rows."""
    epoch_days = table["ds"].cast(pa.int32()).to_numpy()
    y = table["y"].to_numpy()
    first_day = epoch_days[0]
    last_day = epoch_days[n_train - 1]
    candidates = _candidate_changepoints(epoch_days[:n_train])
    log_y = np.log(y[:n_train])
    signals = np.column_stack([table[name].to_numpy() for name in SIGNALS]).astype(
        float
    )
    standardised, means, stds = forecast_model.standardise(signals, n_train)

    def build_trend_features(days: np.ndarray) -> np.ndarray:
        hinges = np.maximum(candidates - days[:, None], 0) / (last_day - first_day)
        return np.column_stack(
            [np.ones(len(days)), (days - last_day) / DAYS_PER_YEAR, hinges]
        )

    features = np.hstack([standardised, forecast_model.waves(epoch_days)])
    log_trend = np.full(n_train, log_y.mean())
    for _ in range(_N_REFITS):
        jacobian = (
            build_trend_features(epoch_days[:n_train])
            * np.exp(log_y.mean() - log_trend)[:, None]
        )
        coefs = _fit_coefficients(
            np.hstack([features[:n_train], jacobian]),
            log_y - log_trend + 1,
            flexibility,
        )
        feature_coefs, trend_coefs = np.split(coefs, [features.shape[1]])
        log_trend += jacobian @ trend_coefs - 1

    knots = np.array([first_day, *candidates[trend_coefs[2:] != 0], last_day])
    log_range = log_y.min() - 1, log_y.max() + 1
    knot_levels = np.clip(
        np.exp(log_y.mean()) * build_trend_features(knots) @ trend_coefs,
        *np.exp(log_range),
    )
    # Extrapolate at the final relative growth rate so that the trend can never become negative.
    level = np.log(knot_levels[-1])
    slope = trend_coefs[1] * np.exp(log_y.mean()) / knot_levels[-1]
    holdout_log_trend = (
        level + slope * (epoch_days[n_train:] - last_day) / DAYS_PER_YEAR
    )
    log_yhat = np.clip(
        np.append(log_trend, holdout_log_trend) + features @ feature_coefs, *log_range
    )
    lower, upper = np.quantile(
        log_y - log_yhat[:n_train], forecast_model.INTERVAL_QUANTILES
    )
    return {
        "n_train": n_train,
        "train_mean": y[:n_train].mean(),
        "corner_ds": knots.tolist(),
        "corner_levels": knot_levels,
        "last_day": last_day,
        "level": level,
        "slope": slope,
        "wave_weights": feature_coefs[len(SIGNALS) :],
        "signal_means": means,
        "signal_weights": feature_coefs[: len(SIGNALS)] / stds,
        "lower_offset": min(lower, 0.0),
        "upper_offset": max(upper, 0.0),
        "log_floor": log_range[0],
        "log_ceiling": log_range[1],
        "test_ds": epoch_days[n_train:].tolist(),
        "test_y": y[n_train:],
        "test_yhat": np.minimum(np.exp(log_yhat[n_train:]), cap),
    }


def fit(
    series: DataFrame,
    cutoff: date,
    flexibility: Mapping[str, float] = TREND_FLEXIBILITY,
) -> DataFrame:
    """Fit one model per series on its rows through the cutoff. The models also work with ``forecasting.forecast``.

    ``corner_ds`` lists the knots: the first training day, the changepoints and the last training day.
    ``corner_levels`` holds the trend at each knot with the signals at their means. A higher ``flexibility`` for a
    metric weakens its L1 penalty, allowing more changepoints.
    """
    for metric, metric_flexibility in flexibility.items():
        require_range(f"the flexibility of {metric}", metric_flexibility, 1e-9, 100)
    schema = StructType.fromDDL(_MODEL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_series(key: tuple, table: pa.Table) -> pa.Table:
        hotel_id, metric = (scalar.as_py() for scalar in key)
        table = table.sort_by("ds")
        n_train = np.searchsorted(
            table["ds"].to_numpy(), np.datetime64(cutoff), side="right"
        )
        if n_train < forecast_model.MIN_TRAIN_ROWS:
            return arrow_schema.empty_table()
        model = _fit_single_series(
            table,
            n_train,
            flexibility[metric],
            forecast_model.METRIC_CAPS.get(metric, np.inf),
        )
        return pa.Table.from_pylist(
            [{"hotel_id": hotel_id, "metric": metric, "cutoff": cutoff, **model}],
            arrow_schema,
        )

    return (
        series.select(*SERIES_KEYS, "ds", "y", *SIGNALS)
        .groupBy(*SERIES_KEYS)
        .applyInArrow(fit_series, schema)
    )


def extract_trend_segments(models: DataFrame) -> DataFrame:
    """Return one row per segment between adjacent knots, with its daily slope and the change from the previous one."""

    def knot_date(index: Column) -> Column:
        return get("corner_ds", index)

    def knot_level(index: Column) -> Column:
        return get("corner_levels", index)

    def segment_slope(end_index: Column) -> Column:
        return (knot_level(end_index) - knot_level(end_index - 1)) / datediff(
            knot_date(end_index), knot_date(end_index - 1)
        )

    def build_segment(end_index: Column) -> Column:
        return make_struct(
            segment_no=end_index,
            start_ds=knot_date(end_index - 1),
            end_ds=knot_date(end_index),
            start_level=knot_level(end_index - 1),
            end_level=knot_level(end_index),
            daily_slope=segment_slope(end_index),
            slope_change=segment_slope(end_index) - segment_slope(end_index - 1),
        )

    return models.select(
        *SERIES_KEYS,
        inline(transform(sequence(lit(1), size("corner_ds") - 1), build_segment)),
    )
