import json
import math
import re
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import spark_partition_id

from roomtide.operators import binned_boosting, features, logistic
from roomtide.streaming.bookings import stream_request_scoring
from tests.support import deliver, make_input_df, collect_as_dict, to_pandas


def score_with_mllib(model, df, indicators):
    scored_df = model.transform(features.with_feature_vectors(df, indicators))
    return collect_as_dict(
        scored_df.select("booking_id", vector_to_array("probability")[1].alias("risk")),
        "booking_id",
        "risk",
    )


def test_histograms_batch_low_cardinality_features(monkeypatch):
    rng = np.random.default_rng(5)
    bin_counts = [2, 32, 3, 1500, 1, 6, 32, 4]
    calls = []
    bins = np.array(
        [rng.integers(n_bins, size=5000) for n_bins in bin_counts], np.uint16
    )
    nodes = rng.integers(4, size=5000).astype(np.uint8)
    targets = rng.normal(size=5000)
    expected = np.zeros((4, 4, sum(bin_counts)))
    for feature_bins, offset in zip(bins, np.cumsum([0, *bin_counts])):
        for sums, terms in zip(expected, (1, 2.5, 2.5 * targets, 2.5 * targets**2)):
            np.add.at(sums, (nodes, offset + feature_bins), terms)

    original_bincount = np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(args) or original_bincount(*args)
    )
    histograms = binned_boosting._Histograms(4, bin_counts)
    histograms.add(nodes, bins, targets, 2.5)
    assert np.allclose(histograms.by_line(), expected, rtol=0, atol=1e-9)
    assert len(calls) == 3 * 3


def brute_force_shapley_values(nodes, x):
    """Compute exact Shapley values for one tree by enumerating all subsets of its split features."""

    def expected_prediction(subset, node):
        if node["leftChild"] < 0:
            return node["prediction"]
        feature_index, (threshold,) = (
            node["split"]["featureIndex"],
            node["split"]["leftCategoriesOrThreshold"],
        )
        children = nodes[node["leftChild"]], nodes[node["rightChild"]]
        if feature_index in subset:
            return expected_prediction(
                subset, children[int(x[feature_index] > threshold)]
            )
        return sum(
            child["rawCount"] / node["rawCount"] * expected_prediction(subset, child)
            for child in children
        )

    split_features = {
        node["split"]["featureIndex"]
        for node in nodes.values()
        if node["leftChild"] >= 0
    }
    subsets = (
        frozenset(subset)
        for size in range(len(split_features) + 1)
        for subset in combinations(split_features, size)
    )
    subset_values = {
        subset: expected_prediction(subset, nodes[0]) for subset in subsets
    }
    shapley_values = np.zeros(len(x))
    for subset in subset_values:
        for feature_index in split_features - subset:
            marginal_contribution = (
                subset_values[subset | {feature_index}] - subset_values[subset]
            )
            shapley_values[feature_index] += marginal_contribution / (
                len(split_features) * math.comb(len(split_features) - 1, len(subset))
            )
    return shapley_values


def test_logistic_fit_raises_when_not_converged(spark):
    rows = [
        {"lead_time": i % 17, "is_canceled": int(i % 17 + i % 5 > 12)}
        for i in range(200)
    ]
    with pytest.raises(RuntimeError, match="did not converge"):
        logistic.fit(make_input_df(spark, "bookings", rows), max_passes=2)


def test_logistic_fit_limits_partition_size(spark, monkeypatch):
    session = spark.newSession()
    max_partition_sizes = []
    original_derivatives = logistic._loss_derivatives
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")

    def spy_loss_derivatives(design_df, theta):
        partition_sizes_df = (
            design_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        max_partition_sizes.append(
            max(row["count"] for row in partition_sizes_df.collect())
        )
        return original_derivatives(design_df, theta)

    monkeypatch.setattr(logistic, "_loss_derivatives", spy_loss_derivatives)
    monkeypatch.setattr(logistic, "_ROWS_PER_FILE", 15)
    logistic.fit(
        make_input_df(
            session,
            "bookings",
            [{"lead_time": i % 17, "is_canceled": i % 2} for i in range(200)],
        )
    )
    assert max(max_partition_sizes) <= 15
