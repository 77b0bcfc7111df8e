"""Guest preference model learned from service usage.

The usage matrix is very tall but only ten columns wide. Everything fitted here is derived from its column
sums and its 10 x 10 Gram matrix, which a single aggregation computes for any number of bookings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    get,
    inline,
    pmod,
    rint,
    size,
    sort_array,
    transform,
    when,
)

from roomtide.functions.numeric import TOLERANCE, sum_columns, clip, fill_null
from roomtide.functions.reshape import make_struct
from roomtide.operators.services import SERVICES
from roomtide.sources.scratch import create_local_df

N_FACTORS = 8
_FACTOR_SCHEMA = """
    component int, service string, loading double, singular_value double, explained_variance_ratio double
"""
# Keeps the covariance matrix invertible when a service is never used or is collinear with another.
_IMPUTATION_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class PreferenceModel:
    """The usage matrix, its SVD factor table, and the loadings as an array with one row per service."""

    usage: DataFrame
    factors: DataFrame
    loadings: np.ndarray

    @classmethod
    def fit_into(cls, postings: DataFrame, path: str) -> PreferenceModel:
        """Build the usage matrix and its factors, and write both to a new directory."""
        usage_matrix = build_usage_matrix(postings)
        usage_matrix.write.parquet(f"{path}/usage")
        usage = postings.sparkSession.read.schema(usage_matrix.schema).parquet(
            f"{path}/usage"
        )
        factors = compute_truncated_svd(usage)
        factors.coalesce(1).write.parquet(f"{path}/factors")
        return cls(
            usage,
            _read_factors(postings.sparkSession, path),
            _collect_loadings(factors),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PreferenceModel:
        """Load a saved model, reading it eagerly so that corrupt files fail here rather than in a later job."""
        usage = spark.read.parquet(f"{path}/usage")
        factors = _read_factors(spark, path)
        usage.count()
        return cls(usage, factors, _collect_loadings(factors))

    def projections(self, *extra_cols: Column) -> DataFrame:
        """Project each booking into the latent space as ``vector``, with any extra columns derived from its usage."""
        return self.usage.select(
            "booking_id",
            array(*map(_weighted_usage, self.loadings.T)).alias("vector"),
            *extra_cols,
        )


def _read_factors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FACTOR_SCHEMA).parquet(f"{path}/factors")


def _collect_loadings(factors: DataFrame) -> np.ndarray:
    loadings = np.zeros((len(SERVICES), N_FACTORS))
    for row in factors.collect():
        loadings[SERVICES.index(row.service), row.component - 1] = row.loading
    return loadings


def _weighted_usage(weights: np.ndarray) -> Column:
    return sum_columns(
        col(service) * weight for service, weight in zip(SERVICES, weights.tolist())
    )


def used_services_bitmask() -> Column:
    """Return a bitmask for a usage matrix row, with bit n set if the booking uses the n-th service."""
    return sum_columns(
        (col(name) > 0).cast("int") * 2**bit for bit, name in enumerate(SERVICES)
    )


def build_usage_matrix(postings: DataFrame) -> DataFrame:
    """Pivot postings to one row per booking and one column per service, holding the max strength clipped to [0, 1]."""
    service = col("service")
    strength = col("strength")
    valid_postings = postings.filter(strength.isNotNull() & service.isin(*SERVICES))
    return valid_postings.groupBy("booking_id").agg(
        *(
            fill_null(
                clip(F.max(when(service == name, strength)), 0.0, 1.0), 0.0
            ).alias(name)
            for name in SERVICES
        )
    )


def _compute_moments(usage: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and uncentred second-moment matrix of the service columns."""
    upper_indices = np.triu_indices(len(SERVICES))
    n_rows, column_sums, product_sums = usage.agg(
        count("*"),
        array(*(fill_null(F.sum(name), 0.0) for name in SERVICES)),
        array(
            *(
                fill_null(F.sum(col(SERVICES[i]) * col(SERVICES[j])), 0.0)
                for i, j in zip(*upper_indices)
            )
        ),
    ).first()
    gram = np.zeros((len(SERVICES), len(SERVICES)))
    gram[upper_indices] = gram.T[upper_indices] = product_sums
    return n_rows, np.array(column_sums) / max(n_rows, 1), gram / max(n_rows, 1)


def compute_truncated_svd(usage: DataFrame) -> DataFrame:
    """Compute the uncentred truncated SVD, returning one row per component and service."""
    n_rows, means, second_moments = _compute_moments(usage)
    eigenvalues, eigenvectors = np.linalg.eigh(second_moments)
    total_variance = np.trace(second_moments) - means @ means
    rows = []
    for component in range(1, N_FACTORS + 1) if n_rows else ():
        eigenvalue, vector = (
            max(eigenvalues[-component], 0.0),
            eigenvectors[:, -component],
        )
        vector = vector * np.sign(vector[np.abs(vector).argmax()])
        variance_ratio = (
            max(eigenvalue - (means @ vector) ** 2, 0.0) / total_variance
            if total_variance > 1e-15
            else 0.0
        )
        singular_value = np.sqrt(eigenvalue * n_rows)
        rows += [
            (component, name, loading, singular_value, variance_ratio)
            for name, loading in zip(SERVICES, vector)
        ]
    return create_local_df(usage.sparkSession, rows, _FACTOR_SCHEMA)


def explode_top_services(top_n: int) -> Column:
    """Explode the ``top_n`` highest non-null service columns into rows of ``rank_no``, ``service`` and ``score``."""
    scores = {name: col(name) for name in SERVICES}
    entries = [
        when(
            score.isNotNull(),
            make_struct(
                worse=-rint(score / TOLERANCE), place=index, service=name, score=score
            ),
        )
        for index, (name, score) in enumerate(scores.items())
    ]
    top_entries = F.slice(sort_array(array_compact(array(*entries))), 1, top_n)

    def add_rank(entry: Column, index: Column) -> Column:
        return make_struct(
            rank_no=index + 1, service=entry["service"], score=entry["score"]
        )

    return inline(transform(top_entries, add_rank))


def mask_one_service(usage: DataFrame) -> DataFrame:
    """Zero out one used service, recorded in ``hidden_service``, for each booking that uses at least two."""
    used_services = array_compact(
        array(*(when(col(name) > 0, name) for name in SERVICES))
    )
    n_used = size("used")
    hidden_service = when(
        n_used >= 2, get("used", pmod("booking_id", n_used).cast("int"))
    )
    masked_cols = {
        name: when(col("hidden_service") == name, 0.0).otherwise(col(name))
        for name in SERVICES
    }
    return (
        usage.withColumn("used", used_services)
        .withColumn("hidden_service", hidden_service)
        .drop("used")
        .withColumns(masked_cols)
    )


def recommend_unused_services(usage: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each booking's top-scoring unused services, passing through the non-service columns.

    A service's score is its strength as predicted by a linear regression on the other nine. The coefficients
    of all ten regressions are derived from the precision (inverse covariance) matrix.
    """
    _, means, second_moments = _compute_moments(usage)
    precision = np.linalg.inv(
        second_moments
        - np.outer(means, means)
        + _IMPUTATION_L2_PENALTY * np.eye(len(SERVICES))
    )
    coefficients = np.eye(len(SERVICES)) - precision / np.diag(precision)
    scores = {
        name: when(
            col(name) == 0, _weighted_usage(weights) + float(mean - means @ weights)
        )
        for name, mean, weights in zip(SERVICES, means, coefficients.T)
    }
    passthrough_cols = [name for name in usage.columns if name not in SERVICES]
    return usage.withColumns(scores).select(
        *passthrough_cols, explode_top_services(top_n)
    )
