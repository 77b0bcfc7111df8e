"""An interpretable logistic regression baseline for cancellations, fitted to its exact optimum.

Newton's method converges in about six passes over the data, whereas MLlib's L-BFGS needs well over a hundred and
stops short of the optimum. The Hessian only stores co-occurring features, so it scales to any number of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, count_if, exp, lit

from roomtide.concurrency import run_concurrently
from roomtide.functions.numeric import sum_columns
from roomtide.functions.reshape import array_literal
from roomtide.operators import features
from roomtide.operators.grouping import ensure_parallelism
from roomtide.sources.scratch import materialize

# The loss is the mean log loss plus this multiple of the squared weights; the intercept is not regularised.
L2_PENALTY = 0.005

MAX_PASSES = 100
_CONVERGENCE_TOLERANCE = 1e-5
_SLICE_ROWS = 1024
_ROWS_PER_FILE = 500_000
_GRADIENT_ROW_INDEX = -1


@dataclass(frozen=True)
class LinearModel:
    scaling: dict[str, tuple[float, float]]
    indicators: list[str]
    weights: np.ndarray
    intercept: float

    def named_weights(self) -> list[tuple[str, float]]:
        return [
            ("intercept", self.intercept),
            *zip([*features.NUMERIC, *self.indicators], self.weights.tolist()),
        ]

    def encode(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return the contribution of each of ``features.ENCODED_COLUMNS`` to each row's log-odds."""
        means = {name: mean for name, (mean, _) in self.scaling.items()}
        encoded = features.coded(
            batch, features.categories_by_column(self.indicators), means
        )
        source_indices = np.array(
            [col_idx for col_idx, _ in features.feature_sources(self.indicators)]
        )
        for col_idx, name in enumerate(features.ENCODED_COLUMNS):
            if name in features.NUMERIC:
                mean, stddev = self.scaling.get(name, (0.0, 1.0))
                encoded[col_idx] = (
                    (encoded[col_idx] - mean) / stddev * self.weights[col_idx]
                )
            else:
                encoded[col_idx] = np.append(
                    self.weights[source_indices == col_idx], 0.0
                )[encoded[col_idx].astype(int)]
        return encoded

    def log_odds(self, encoded: np.ndarray) -> np.ndarray:
        return encoded.sum(axis=0) + self.intercept

    def score(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` and the predicted ``cancel_prob`` for each row."""
        if not self.weights.any():
            return df.select(
                *passthrough_cols,
                lit(1 / (1 + math.exp(-self.intercept))).alias("cancel_prob"),
            )
        numeric_weights, indicator_weights = (
            part.tolist() for part in np.split(self.weights, [len(features.NUMERIC)])
        )
        weight_lookup = array_literal(indicator_weights, "array<double>")
        numeric_term = sum_columns(
            col(name) * weight
            for name, weight in zip(features.NUMERIC, numeric_weights)
        )
        log_odds = aggregate(
            "matched",
            numeric_term + self.intercept,
            lambda acc, idx: acc + weight_lookup[idx],
        )
        probability = (1 / (1 + exp(-log_odds))).alias("cancel_prob")
        return _build_design_matrix(df, self.scaling, self.indicators).select(
            *passthrough_cols, probability
        )


def _build_design_matrix(
    df: DataFrame, scaling: dict[str, tuple[float, float]], indicators: list[str]
) -> DataFrame:
    standardised = {
        name: (col(name) - mean) / stddev for name, (mean, stddev) in scaling.items()
    }
    return features.with_feature_vectors(df.withColumns(standardised), indicators)


class _SparseMatrix(NamedTuple):
    line: np.ndarray
    place: np.ndarray
    value: np.ndarray

    def solve(self, ridge: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        """Solve (matrix + diag(ridge)) x = rhs for x with the conjugate gradient method."""
        solution = np.zeros(len(rhs))
        residual = rhs
        direction = rhs
        while (squared_error := residual @ residual) > 1e-22 * (rhs @ rhs):
            matvec = (
                np.bincount(self.line, self.value * direction[self.place], len(rhs))
                + ridge * direction
            )
            step_size = squared_error / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            direction = residual + (residual @ residual) / squared_error * direction
        return solution


def _compute_gradient_and_hessian(
    batch: pa.RecordBatch, theta: np.ndarray
) -> pa.RecordBatch:
    """Compute the non-zero gradient and Hessian entries of a small batch, using only the features present in it."""
    matched = batch["matched"]
    n_numeric = len(features.NUMERIC)
    active_indicators, local_indices = np.unique(
        matched.flatten().to_numpy(), return_inverse=True
    )
    x = np.zeros((n_numeric + len(active_indicators) + 1, len(batch)))
    x[:n_numeric], x[-1] = [batch[name].to_numpy() for name in features.NUMERIC], 1.0
    x[
        n_numeric + local_indices,
        np.repeat(np.arange(len(batch)), matched.value_lengths().to_numpy()),
    ] = 1.0
    global_cols = np.concatenate(
        [np.arange(n_numeric), n_numeric + active_indicators, [len(theta) - 1]]
    )

    probability = (1 + np.tanh(theta[global_cols] @ x / 2)) / 2
    sums = np.vstack(
        [
            (x * probability * (1 - probability)) @ x.T,
            x @ (probability - batch["label"].to_numpy()),
        ]
    )
    row_idx, col_idx = np.nonzero(sums)
    global_rows = np.append(global_cols, _GRADIENT_ROW_INDEX)
    return pa.record_batch(
        {
            "line": global_rows[row_idx],
            "place": global_cols[col_idx],
            "value": sums[row_idx, col_idx],
        }
    )


def _loss_derivatives(
    design: DataFrame, theta: np.ndarray
) -> tuple[np.ndarray, _SparseMatrix]:
    """Compute the summed log loss's gradient and Hessian in one pass. The last entry of ``theta`` is the intercept."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _compute_gradient_and_hessian(batch.slice(start, _SLICE_ROWS), theta)
                for start in range(0, len(batch), _SLICE_ROWS)
            )

    partial_sums = design.mapInArrow(
        compute_partial_sums, "line bigint, place bigint, value double"
    )
    row_idx, col_idx, values = (
        column.to_numpy()
        for column in partial_sums.groupBy("line", "place").sum("value").toArrow()
    )
    is_gradient = row_idx == _GRADIENT_ROW_INDEX
    hessian = _SparseMatrix(
        row_idx[~is_gradient], col_idx[~is_gradient], values[~is_gradient]
    )
    return np.bincount(col_idx[is_gradient], values[is_gradient], len(theta)), hessian


def _minimise_newton(
    design: DataFrame, theta: np.ndarray, n_rows: int, max_passes: int
) -> np.ndarray:
    """Run Newton's method from ``theta``, halving each step while it increases the gradient norm."""
    ridge = np.append(np.full(len(theta) - 1, 2 * L2_PENALTY * n_rows), 0.0)
    step = np.zeros(len(theta))
    gradient_norm = math.inf
    # Files are assigned to tasks by size, whereas a cache would keep one partition per core however large it grows.
    train_df = materialize(
        design.select("label", "matched", *features.NUMERIC), _ROWS_PER_FILE
    )
    for _ in range(max_passes):
        gradient, hessian = _loss_derivatives(train_df, theta + step)
        gradient = gradient + ridge * (theta + step)
        if np.linalg.norm(gradient) > gradient_norm:
            step /= 2
            continue
        theta = theta + step
        gradient_norm = np.linalg.norm(gradient)
        step = -hessian.solve(ridge, gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return theta + step
    raise RuntimeError(f"the linear model did not converge in {max_passes} passes")


def fit(bookings: DataFrame, max_passes: int = MAX_PASSES) -> LinearModel:
    """Fit the model on all cleaned bookings, with standardised numeric features and one-hot encoded categories.

    If only one class is present, the model predicts it with certainty. With no bookings, it predicts 0.5.
    """
    is_cancelled = col("is_canceled") == 1
    (n_cancelled, n_not_cancelled), scaling_rows, indicators = run_concurrently(
        bookings.sparkSession,
        bookings.agg(count_if(is_cancelled), count_if(~is_cancelled)).first,
        features.fit_scaling(bookings).collect,
        lambda: features.indicator_names(bookings),
    )
    scaling = {row.feature: (row.mean, row.deviation) for row in scaling_rows}
    zero_weights = np.zeros(len(features.NUMERIC) + len(indicators))
    if not (n_cancelled and n_not_cancelled):
        return LinearModel(
            scaling,
            indicators,
            zero_weights,
            math.inf if n_cancelled else -math.inf if n_not_cancelled else 0.0,
        )

    design = _build_design_matrix(
        ensure_parallelism(bookings), scaling, indicators
    ).withColumn("label", is_cancelled.cast("double"))
    theta = _minimise_newton(
        design,
        np.append(zero_weights, math.log(n_cancelled / n_not_cancelled)),
        n_cancelled + n_not_cancelled,
        max_passes,
    )
    return LinearModel(scaling, indicators, theta[:-1], float(theta[-1]))
