"""Lasso (L1-penalised least squares) solver that uses cross products pre-aggregated by Spark or within a task."""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-9


def solve_lasso(gram: np.ndarray, xty: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the w that minimises ``w @ gram @ w / 2 - xty @ w + penalties @ abs(w)``. Inactive weights are exactly 0.

    ``gram`` must be positive definite, which a ridge term on its diagonal ensures. This is an active-set method:
    features enter one at a time and leave when their weight crosses zero (Osborne, Presnell and Turlach, 2000).
    Unlike coordinate descent, it stays fast and exact for nearly collinear features, such as adjacent trend changepoints.
    """
    weights = np.zeros(len(xty))
    signs = np.zeros(len(xty))
    active = penalties == 0
    for _ in range(50 * len(xty)):
        candidate = np.zeros(len(xty))
        candidate[active] = np.linalg.solve(
            gram[np.ix_(active, active)], (xty - penalties * signs)[active]
        )
        zero_crossings = np.flatnonzero(candidate * signs < 0)
        if len(zero_crossings):
            step_sizes = weights[zero_crossings] / (weights - candidate)[zero_crossings]
            leaving_idx = zero_crossings[step_sizes.argmin()]
            weights += step_sizes.min() * (candidate - weights)
            weights[leaving_idx], signs[leaving_idx], active[leaving_idx] = (
                0.0,
                0.0,
                False,
            )
            continue
        weights = candidate
        neg_gradient = xty - gram @ candidate
        kkt_violations = np.where(
            active, 0.0, np.abs(neg_gradient) - penalties
        ) / np.sqrt(np.diag(gram))
        entering_idx = kkt_violations.argmax()
        if kkt_violations[entering_idx] <= _TOLERANCE:
            break
        signs[entering_idx], active[entering_idx] = (
            np.sign(neg_gradient[entering_idx]),
            True,
        )
    return weights
