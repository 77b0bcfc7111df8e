"""Fit one pooled forecast model per metric across all hotels, for those with less than a year of history.

log y = per-hotel level + piecewise linear trend + seasonality + external signals. Everything but the level is shared,
though each common hotel type may deviate from the shared seasonality and slope. The fit is an elastic net: signals,
changepoints and per-type deviations carry an L1 penalty, so uninformative terms get a weight of exactly 0.

Each task demeans its series, which removes the levels, and emits only sufficient statistics (cross products).
Spark sums these, so the size of the final linear system does not depend on the number of hotels.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    date_sub,
    desc,
    element_at,
    inline,
    lit,
    log,
    pmod,
    stddev_pop,
    struct,
    unix_date,
    when,
    xxhash64,
    zip_with,
)

from roomtide.functions.numeric import fill_null
from roomtide.functions.sparse_fit import solve_lasso
from roomtide.operators.forecast_model import (
    DAYS_PER_YEAR,
    MIN_NOISE,
    BASE_PRIOR_SCALES,
    waves,
)
from roomtide.operators.grouping import repartition_by_key
from roomtide.operators.series import SERIES_KEYS
from roomtide.operators.signals import SIGNALS
from roomtide.sources.scratch import materialize

COLD_START_ROW_THRESHOLD = 365
# The most common hotel types get their own seasonality. All other types and unknown hotels share one extra type.
MAX_HOTEL_TYPES = 8
OTHER_HOTEL_TYPE = "other"

_EPOCH = date(1970, 1, 1)
# Candidate trend changepoints are quarterly, from six months to five years before the cutoff.
_CHANGEPOINT_AGES = 91 * np.arange(2, 21)
_BEND_SIZE, _SLOPE_SIZE = 1.0, 0.2
_PRIOR_SCALES = np.array(
    [*BASE_PRIOR_SCALES[:-2], _SLOPE_SIZE, *[_BEND_SIZE] * len(_CHANGEPOINT_AGES)]
)
_SLOPE_INDEX = len(BASE_PRIOR_SCALES) - 2
_SEASONS_AND_SLOPE_SLICE = slice(len(SIGNALS), _SLOPE_INDEX + 1)

# A term is selected only if its loss gradient exceeds this many standard errors. Residuals are correlated across
# hotels over time, so the standard error is estimated across folds of 14-day blocks rather than across rows.
_MIN_STANDARD_ERRORS = 3.5
_N_FOLDS = 16
_DAYS_PER_SPELL = 14
_HOTELS_PER_TASK = 64
# Weight of the peer-level prior, in equivalent days of the hotel's own data.
_PEER_PRIOR_DAYS = 1.0

_MODEL_SCHEMA = (
    "metric string, kind string, weights array<double>, shared_weights array<double>"
)
_SUFFICIENT_STATS_SCHEMA = "metric string, kind string, fold bigint, hotel_id bigint, n bigint, values array<double>"


class DesignSpec(NamedTuple):
    """Parameters for building the design matrix: standardised signals, Fourier terms, slope and changepoints."""

    cutoff: date
    signal_means: list[float]
    signal_spreads: list[float]

    @classmethod
    def of(cls, calendar: DataFrame, cutoff: date) -> DesignSpec:
        means, stddevs = (
            calendar.filter(col("ds") <= cutoff)
            .agg(
                *(
                    array(*(fill_null(agg_fn(name), 0.0) for name in SIGNALS))
                    for agg_fn in (avg, stddev_pop)
                )
            )
            .first()
        )
        return cls(
            cutoff, means, [stddev if stddev > 1e-9 else np.inf for stddev in stddevs]
        )

    def design(self, rows: pa.Table, epoch_days: np.ndarray) -> np.ndarray:
        signals = np.column_stack([rows[name].to_numpy() for name in SIGNALS]).astype(
            float
        )
        age = (self.cutoff - _EPOCH).days - epoch_days[:, None]
        standardised = np.nan_to_num(
            (signals - self.signal_means) / self.signal_spreads
        )
        trend = (
            np.hstack([-age, np.maximum(age - _CHANGEPOINT_AGES, 0)]) / DAYS_PER_YEAR
        )
        return np.hstack([standardised, waves(epoch_days), trend])


class PooledModel(NamedTuple):
    """``effects`` has one row per metric and hotel type; ``levels`` has one per series with training rows."""

    effects: DataFrame
    levels: DataFrame


def _compute_sufficient_stats(spec: DesignSpec, rows: pa.Table) -> pa.Table:
    """Compute per-series means and per-fold centred cross products for a batch of one metric and hotel type."""
    rows = rows.sort_by([("hotel_id", "ascending"), ("ds", "ascending")])
    epoch_days = rows["ds"].cast(pa.int32()).to_numpy()
    xy = np.column_stack([spec.design(rows, epoch_days), np.log(rows["y"].to_numpy())])
    hotel_ids, offsets, counts = np.unique(
        rows["hotel_id"].to_numpy(), return_index=True, return_counts=True
    )
    means = np.add.reduceat(xy, offsets) / counts[:, None]
    xy -= means.repeat(counts, axis=0)
    folds = [
        xy[epoch_days // _DAYS_PER_SPELL % _N_FOLDS == fold] for fold in range(_N_FOLDS)
    ]
    return pa.table(
        {
            **{
                name: pa.repeat(rows[name][0], _N_FOLDS + len(hotel_ids))
                for name in ("metric", "kind")
            },
            "fold": [*range(_N_FOLDS), *[None] * len(hotel_ids)],
            "hotel_id": [*[None] * _N_FOLDS, *hotel_ids.tolist()],
            "n": [*map(len, folds), *counts.tolist()],
            "values": [*((fold.T @ fold).ravel() for fold in folds), *means],
        }
    )


def _solve_weights(hotel_types: list[str], sums: pa.Table) -> pa.Table:
    """Solve for one metric's weights per hotel type, given the cross products for each type and fold."""
    n_features = len(_PRIOR_SCALES)
    shared_basis = np.eye(n_features)
    deviation_basis = shared_basis[:, _SEASONS_AND_SLOPE_SLICE]
    # A hotel type's weights are the shared weights plus its own deviations.
    projections = {
        kind: np.hstack(
            [
                shared_basis,
                *(deviation_basis * (kind == other) for other in hotel_types),
            ]
        )
        for kind in [*hotel_types, OTHER_HOTEL_TYPE]
    }
    scales = np.concatenate(
        [_PRIOR_SCALES, *[_PRIOR_SCALES[_SEASONS_AND_SLOPE_SLICE]] * len(hotel_types)]
    )

    fold_xtx = np.zeros((_N_FOLDS, len(scales), len(scales)))
    fold_xty = np.zeros((_N_FOLDS, len(scales)))
    yty = 0.0
    gram_matrices = (
        pc.list_flatten(sums["values"])
        .to_numpy()
        .reshape(-1, n_features + 1, n_features + 1)
    )
    for kind, fold, gram in zip(
        sums["kind"].to_pylist(), sums["fold"].to_pylist(), gram_matrices
    ):
        fold_xtx[fold] += projections[kind].T @ gram[:-1, :-1] @ projections[kind]
        fold_xty[fold] += gram[-1, :-1] @ projections[kind]
        yty += gram[-1, -1]
    xtx = fold_xtx.sum(axis=0)
    xty = fold_xty.sum(axis=0)
    n_rows = pc.sum(sums["n"]).as_py()

    pilot_weights = np.linalg.solve(
        xtx + np.diag(max(yty / n_rows, MIN_NOISE**2) / scales**2), xty
    )
    variance = max(
        (yty - 2 * pilot_weights @ xty + pilot_weights @ xtx @ pilot_weights) / n_rows,
        MIN_NOISE**2,
    )
    gradient_variances = np.maximum(
        ((fold_xty - fold_xtx @ pilot_weights) ** 2).sum(axis=0),
        variance * np.diag(xtx),
    )
    penalties = _MIN_STANDARD_ERRORS * np.sqrt(gradient_variances)
    penalties[_SEASONS_AND_SLOPE_SLICE] = 0.0
    xtx += np.diag(variance / scales**2)
    # Refit the selected terms with only the ridge penalty to avoid the lasso's shrinkage bias.
    selected = (penalties == 0) | (solve_lasso(xtx, xty, penalties) != 0)
    weights = np.zeros(len(scales))
    weights[selected] = np.linalg.solve(xtx[np.ix_(selected, selected)], xty[selected])
    return pa.table(
        {
            "metric": pa.repeat(sums["metric"][0], len(projections)),
            "kind": list(projections),
            "weights": [projection @ weights for projection in projections.values()],
            "shared_weights": [weights[:n_features]] * len(projections),
        }
    )


def _most_common_hotel_types(hotels: DataFrame) -> list[str]:
    counts = hotels.filter(col("hotel") != OTHER_HOTEL_TYPE).groupBy("hotel").count()
    return sorted(
        row.hotel
        for row in counts.orderBy(desc("count"), "hotel").take(MAX_HOTEL_TYPES)
    )


def _with_hotel_attributes(
    df: DataFrame, hotels: DataFrame, hotel_types: list[str]
) -> DataFrame:
    """Add ``kind`` (the hotel type), ``market_id`` and ``log_size`` (the part of the level explained by capacity)."""
    hotel_type = when(col("hotel").isin(hotel_types), col("hotel")).otherwise(
        OTHER_HOTEL_TYPE
    )
    log_size = when(col("metric") != "revenue", 0.0).when(
        col("capacity") > 0, log("capacity")
    )
    joined = df.join(
        hotels.select("hotel_id", "hotel", "market_id", "capacity"), "hotel_id", "left"
    )
    return joined.select(
        *df.columns, hotel_type.alias("kind"), "market_id", log_size.alias("log_size")
    )


def fit(series: DataFrame, hotels: DataFrame, spec: DesignSpec) -> PooledModel:
    """Fit the pooled model on all rows up to and including the cutoff. Metrics with no such rows get no model."""
    hotel_types = _most_common_hotel_types(hotels)
    training = _with_hotel_attributes(
        series.filter(col("ds") <= spec.cutoff), hotels, hotel_types
    )
    n_buckets = series.select("hotel_id").distinct().count() // _HOTELS_PER_TASK + 1
    bucket = pmod(xxhash64("hotel_id"), n_buckets).alias("party")
    sufficient_stats = materialize(
        repartition_by_key(
            training.select(*SERIES_KEYS, "kind", "ds", "y", *SIGNALS, bucket),
            "metric",
            "kind",
            "party",
        )
        .groupBy("metric", "kind", "party")
        .applyInArrow(
            lambda rows: _compute_sufficient_stats(spec, rows), _SUFFICIENT_STATS_SCHEMA
        )
    )
    fitted_weights = materialize(
        sufficient_stats.filter(col("fold").isNotNull())
        .groupBy("metric", "kind", "fold")
        .agg(
            F.sum("n").alias("n"),
            vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("values"),
        )
        .groupBy("metric")
        .applyInArrow(lambda rows: _solve_weights(hotel_types, rows), _MODEL_SCHEMA)
    )
    contributions = zip_with(
        "weights",
        F.slice("values", 1, len(_PRIOR_SCALES)),
        lambda weight, mean: weight * mean,
    )
    level = element_at("values", -1) - aggregate(
        contributions, lit(0.0), lambda acc, x: acc + x
    )
    levels = sufficient_stats.filter(col("fold").isNull()).join(
        fitted_weights, ["metric", "kind"]
    )
    return PooledModel(
        _unpack_effects(fitted_weights, spec),
        levels.select(*SERIES_KEYS, "n", level.alias("own_level")),
    )


def _unpack_effects(fitted_weights: DataFrame, spec: DesignSpec) -> DataFrame:
    def unscale_weight(weight: Column, stddev: Column) -> Column:
        return weight / stddev

    def make_changepoint(weight: Column, age: Column) -> Column:
        return struct(
            date_sub(lit(spec.cutoff), age).alias("ds"), weight.alias("slope_change")
        )

    changepoints = zip_with(
        F.slice("shared_weights", _SLOPE_INDEX + 2, len(_CHANGEPOINT_AGES)),
        lit(_CHANGEPOINT_AGES.tolist()),
        make_changepoint,
    )
    return fitted_weights.select(
        "metric",
        "kind",
        lit(spec.cutoff).alias("cutoff"),
        lit(spec.signal_means).alias("signal_means"),
        zip_with(
            F.slice("weights", 1, len(SIGNALS)),
            lit(spec.signal_spreads),
            unscale_weight,
        ).alias("signal_weights"),
        F.slice("weights", len(SIGNALS) + 1, _SLOPE_INDEX - len(SIGNALS)).alias(
            "wave_weights"
        ),
        col("weights")[_SLOPE_INDEX].alias("slope"),
        F.filter(
            changepoints, lambda changepoint: changepoint["slope_change"] != 0
        ).alias("bends"),
    )


def signal_weights(effects: DataFrame) -> DataFrame:
    """Return the change in log y per unit of each signal, with one row per metric and signal."""
    named_weights = arrays_zip(
        lit(list(SIGNALS)).alias("signal"), col("signal_weights").alias("weight")
    )
    return effects.filter(col("kind") == OTHER_HOTEL_TYPE).select(
        "metric", inline(named_weights)
    )


def _with_peer_level(cold_start: DataFrame, levels: DataFrame) -> DataFrame:
    """Add the capacity-adjusted mean level of peers, matched by type and market, then type, then metric alone."""
    peer_group_keys = {
        "in_market": ["metric", "kind", "market_id"],
        "in_kind": ["metric", "kind"],
        "in_group": ["metric"],
    }
    for name, keys in peer_group_keys.items():
        peers = levels.groupBy(*keys).agg(
            avg(col("own_level") - col("log_size")).alias(name)
        )
        cold_start = cold_start.join(peers, keys, "left")
    unadjusted_levels = levels.groupBy("metric").agg(avg("own_level").alias("any_size"))
    peer_level = coalesce(coalesce(*peer_group_keys) + col("log_size"), "any_size")
    return cold_start.join(unadjusted_levels, "metric").withColumn(
        "peer_level", peer_level
    )


def build_cold_start_models(
    model: PooledModel,
    series: DataFrame,
    hotels: DataFrame,
    cutoff: date,
    row_threshold: int = COLD_START_ROW_THRESHOLD,
) -> DataFrame:
    """Build a model for ``forecasting.forecast`` for each series with fewer than ``row_threshold`` training rows.

    Each series' level is shrunk towards its peer level. A series with no training rows uses the peer level.
    """
    hotel_types = _most_common_hotel_types(hotels)
    is_holdout = col("ds") > cutoff
    cold_start = (
        series.join(
            model.levels.filter(col("n") >= row_threshold), SERIES_KEYS, "left_anti"
        )
        .groupBy(*SERIES_KEYS)
        .agg(collect_list(when(is_holdout, struct("ds", "y"))).alias("later"))
        .join(model.levels, SERIES_KEYS, "left")
        .fillna({"n": 0, "own_level": 0.0})
    )
    with_peers = _with_peer_level(
        _with_hotel_attributes(cold_start, hotels, hotel_types),
        _with_hotel_attributes(model.levels, hotels, hotel_types),
    )
    level = (col("n") * col("own_level") + _PEER_PRIOR_DAYS * col("peer_level")) / (
        col("n") + _PEER_PRIOR_DAYS
    )
    return with_peers.join(model.effects, ["metric", "kind"]).select(
        *SERIES_KEYS,
        col("n").alias("n_train"),
        "cutoff",
        unix_date("cutoff").alias("last_day"),
        level.alias("level"),
        *("slope", "wave_weights", "signal_means", "signal_weights"),
        *(lit(0.0).alias(name) for name in ("lower_offset", "upper_offset")),
        # Bound forecasts to within a factor of about 20 (e^3) of the level to guard against outlier signals.
        (level - 3).alias("log_floor"),
        (level + 3).alias("log_ceiling"),
        col("later.ds").alias("test_ds"),
        col("later.y").alias("test_y"),
    )
