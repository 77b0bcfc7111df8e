"""Gradient boosting as in MLlib's ``GBTClassifier`` (Friedman, 2001), storing one compact bin index per column.

MLlib stores an integer for every indicator of every row, about 500 bytes per booking, and scans them all at every
level of every tree. Here a booking takes about 20 bytes, one histogram covers all indicators of a categorical column,
and below the root only the smaller child of each node is aggregated (histogram subtraction).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roomtide.operators import features
from roomtide.operators.stored_trees import FittedTree
from roomtide.operators.trees import Forest, Tree
from roomtide.sources.scratch import cached

_MAX_BINS, _ROWS_FOR_CUTS = 32, 10_000
_BATCHES_PER_BLOCK = 8
_CELLS_PER_BUNDLE = 1024
_MIN_TASK_ROWS = 100_000
_MAX_TASK_ROWS = 2_500_000
# Gains below _MIN_GAIN are rounding noise. Gains within a relative tolerance of _TIE are tied, and the first is chosen.
_MIN_GAIN, _TIE = 1e-15, 1e-9


def _cuts(
    values: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return midpoints that split a sample into bins of roughly equal weight. Zero is assigned the remaining weight."""
    unique_values, inverse = np.unique(np.append(values, 0.0), return_inverse=True)
    value_weights = np.bincount(
        inverse[:-1], weights * (values != 0), len(unique_values)
    )
    value_weights[inverse[-1]] = expected_weight - value_weights.sum()
    has_weight = value_weights > _TIE * expected_weight
    unique_values = unique_values[has_weight]
    cum_weights = value_weights[has_weight].cumsum()
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    thresholds = []
    if len(midpoints) < _MAX_BINS:
        return midpoints
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        target = (len(thresholds) + 1) * expected_weight / _MAX_BINS
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            thresholds.append(midpoint)
    return np.array(thresholds)


def find_split_thresholds(
    train_df: DataFrame, class_sizes: Sequence[int], pos_weight: float, seed: int
) -> list[np.ndarray]:
    """Return split thresholds per numeric feature. They match MLlib's given the same partitioning and row order."""
    spark, sample_df = train_df.sparkSession, train_df.select(
        "label", *features.NUMERIC
    ).fillna(0)
    fraction = min(_ROWS_FOR_CUTS / sum(class_sizes), 1.0)
    if fraction < 1:
        # DataFrame.sample would select different rows than MLlib does, changing the model for a given seed.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = sample_df._jdf.javaRDD().sample(False, fraction, sample_seed)
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, sample_df._jdf.schema()),
            spark,
        )
    labels, *numeric_columns = (column.to_numpy() for column in sample_df.toArrow())
    expected_weight = fraction * (class_sizes[0] + pos_weight * class_sizes[1])
    return [
        _cuts(values, np.where(labels, pos_weight, 1.0), expected_weight)
        for values in numeric_columns
    ]


class _CandidateSplits(NamedTuple):
    """All candidate splits. Each sends a row right if its bin in column ``line`` is in (``above``, ``up_to``]."""

    widths: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    line: np.ndarray
    above: np.ndarray
    up_to: np.ndarray

    @classmethod
    def of(
        cls, thresholds: Sequence[np.ndarray], indicators: Sequence[str]
    ) -> _CandidateSplits:
        bin_counts = [
            len(values) + 1
            for values in (
                *thresholds,
                *features.categories_by_column(indicators).values(),
            )
        ]
        # The first entry is a "no split" sentinel that sends no rows right.
        splits = [(-1, np.inf, 0, 0, 0)]
        for feature_idx, (col_idx, category_code) in enumerate(
            features.feature_sources(indicators)
        ):
            if category_code is None:
                splits += [
                    (feature_idx, threshold, col_idx, bin_idx, bin_counts[col_idx] - 1)
                    for bin_idx, threshold in enumerate(thresholds[col_idx])
                ]
            else:
                splits.append(
                    (feature_idx, 0.5, col_idx, category_code, category_code + 1)
                )
        return cls(np.array(bin_counts), *map(np.array, zip(*splits)))

    def best(
        self, histograms: np.ndarray, min_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split by weighted variance reduction, and the statistics of all children in order."""
        cum_stats = histograms.cumsum(axis=2)
        offsets = (self.widths.cumsum() - self.widths)[self.line]
        right = (
            cum_stats[:, :, offsets + self.up_to]
            - cum_stats[:, :, offsets + self.above]
        )
        left = cum_stats[:, :, self.widths[:1] - 1] - right
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                left[1]
                * right[1]
                * ((left[2] / left[1] - right[2] / right[1]) / (left[1] + right[1]))
                ** 2
            )
        gains = np.where(
            (np.minimum(left[0], right[0]) >= min_rows) & (gains > _MIN_GAIN), gains, 0
        )
        best_splits = (gains >= (1 - _TIE) * gains.max(axis=1, keepdims=True)).argmax(
            axis=1
        )
        child_stats = np.stack(
            [
                side[:, np.arange(len(best_splits)), best_splits]
                for side in (left, right)
            ],
            axis=2,
        )
        return best_splits, child_stats.reshape(len(histograms), -1)


def _build_binned_blocks(
    df: DataFrame,
    thresholds: Sequence[np.ndarray],
    indicators: Sequence[str],
    dtype: np.dtype,
) -> DataFrame:
    """Bin the rows and pack them into binary blocks grouped by ``held_out`` and ``label``."""
    categories = features.categories_by_column(indicators)

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns = features.encode_compact_rows(batch, categories)
        bins = np.array(
            [
                *map(np.searchsorted, thresholds, columns),
                *(columns[len(thresholds) :] + 1),
            ],
            dtype,
        )
        return (
            bins,
            batch["held_out"].to_numpy(zero_copy_only=False),
            batch["label"].to_numpy(),
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned_batches = map(bin_batch, batches)
        while chunk := list(islice(binned_batches, _BATCHES_PER_BLOCK)):
            bins, held_out_mask, labels = map(np.hstack, zip(*chunk))
            for held_out, label in product((False, True), (0, 1)):
                block = bins.compress(
                    (held_out_mask == held_out) & (labels == label), axis=1
                )
                yield pa.record_batch(
                    {
                        "held_out": [held_out],
                        "label": [label],
                        "bins": [block.tobytes()],
                    }
                )

    input_df = df.select("held_out", "label", *features.compact_columns(categories))
    return input_df.mapInArrow(pack_blocks, "held_out boolean, label long, bins binary")


def _bundle_features(bin_counts: Sequence[int]) -> list[list[int]]:
    """Group columns into bundles with few bin combinations, so that one joint histogram covers each bundle."""
    bundles = []
    for col_idx in sorted(range(len(bin_counts)), key=lambda i: -bin_counts[i]):
        eligible_bundles = (
            candidate
            for candidate in bundles
            if math.prod(bin_counts[i] for i in (*candidate, col_idx))
            <= _CELLS_PER_BUNDLE
        )
        if bundle := next(eligible_bundles, None):
            bundle.append(col_idx)
        else:
            bundles.append([col_idx])
    return bundles


class _Histograms:
    """Statistics by node and bin, accumulated per column bundle and only split into per-column histograms at the end."""

    def __init__(self, n_nodes: int, bin_counts: Sequence[int]):
        self.widths = bin_counts
        self.bundles = _bundle_features(bin_counts)
        self.sums = [
            np.zeros((4, n_nodes, *(bin_counts[col_idx] for col_idx in bundle)))
            for bundle in self.bundles
        ]

    def add(
        self, nodes: np.ndarray, bins: np.ndarray, targets: np.ndarray, weight: float
    ) -> None:
        squared_targets = targets * targets
        for bundle, sums in zip(self.bundles, self.sums):
            cell_indices = nodes.astype(np.min_scalar_type(sums[0].size))
            for col_idx in bundle:
                cell_indices = cell_indices * self.widths[col_idx] + bins[col_idx]
            cell_indices, flat_sums = cell_indices.astype(np.intp), sums.reshape(4, -1)
            batch_stats = [
                np.bincount(cell_indices, values, flat_sums.shape[1])
                for values in (None, targets, squared_targets)
            ]
            flat_sums[0] += batch_stats[0]
            flat_sums[1:] += weight * np.array(batch_stats)

    def by_line(self) -> np.ndarray:
        marginals = {
            col_idx: sums.sum(
                axis=tuple(
                    2 + position
                    for position, other_idx in enumerate(bundle)
                    if other_idx != col_idx
                )
            )
            for bundle, sums in zip(self.bundles, self.sums)
            for col_idx in bundle
        }
        return np.concatenate(
            [marginals[col_idx] for col_idx in sorted(marginals)], axis=2
        )


def _compute_histograms(
    blocks_df: DataFrame,
    bin_counts: np.ndarray,
    pos_weight: float,
    trees: Sequence[Tree],
    node_mask: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Compute histograms in one pass for one level of the last tree. ``node_mask`` selects at most one node per parent.

    A histogram holds each bin's row count, weight, weighted target sum and weighted squared target sum. The root pass
    also returns the mean validation loss of the preceding trees.
    """
    ensemble = Forest(trees[:-1])
    current_tree = Forest(trees[-1:])
    leaves_per_node = len(trees[-1].outputs) // len(node_mask)
    shape = (4, int(node_mask.sum()), bin_counts.sum())
    dtype = np.min_scalar_type(bin_counts.max())

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = _Histograms(shape[1], bin_counts.tolist())
        loss_stats = np.zeros(2)
        for held_out, label, block in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            bins = np.frombuffer(block.as_buffer(), dtype).reshape(len(bin_counts), -1)
            sign, weight = (1, pos_weight) if label.as_py() else (-1, 1.0)
            if held_out.as_py():
                loss_stats += weight * np.array(
                    [
                        2 * np.logaddexp(0, -2 * sign * ensemble.margins(bins)).sum(),
                        len(bins.T),
                    ]
                )
                continue
            nodes = current_tree.leaves(bins)[0] // leaves_per_node
            if not node_mask.all():
                row_indices = np.flatnonzero(node_mask.take(nodes))
                bins = bins.take(row_indices, axis=1)
                nodes = nodes.take(row_indices)
            # The first tree fits the labels; later trees fit the negative gradient of the loss.
            pseudo_residuals = (
                4 * sign / (1 + np.exp(2 * sign * ensemble.margins(bins)))
            )
            targets = (
                pseudo_residuals
                if ensemble.outputs
                else np.full(len(nodes), float(sign))
            )
            histograms.add(nodes // 2, bins, targets, weight)
        yield pa.record_batch(
            {"sums": [np.append(histograms.by_line(), loss_stats).tobytes()]}
        )

    input_df = blocks_df if len(node_mask) == 1 else blocks_df.filter("NOT held_out")
    totals = sum(
        np.frombuffer(row.sums)
        for row in input_df.mapInArrow(aggregate_partition, "sums binary").collect()
    )
    return totals[:-2].reshape(shape), totals[-2] / totals[-1] if totals[-1] else np.nan


def _grow_tree(
    tree: Tree,
    histograms: np.ndarray,
    splits: _CandidateSplits,
    min_rows: int,
    histogram_fn: Callable[[np.ndarray], tuple],
) -> tuple[np.ndarray, np.ndarray]:
    """Grow the tree level by level from the root histogram. Return each node's split and each leaf's statistics."""
    splits_by_level = []
    while True:
        best_splits, child_stats = splits.best(histograms, min_rows)
        splits_by_level.append(best_splits)
        level = slice(len(best_splits) - 1, 2 * len(best_splits) - 1)
        for tree_field, split_field in zip(
            tree, (splits.line, splits.above, splits.up_to)
        ):
            tree_field[level] = split_field[best_splits]
        if level.stop == len(tree.columns):
            return np.concatenate(splits_by_level), child_stats
        is_smaller_child = child_stats[0].reshape(-1, 2).argmin(axis=1)[
            :, None
        ] == np.arange(2)
        smaller_histograms, _ = histogram_fn(is_smaller_child.ravel())
        child_histograms = np.where(
            is_smaller_child[:, :, None],
            smaller_histograms[:, :, None],
            (histograms - smaller_histograms)[:, :, None],
        )
        histograms = child_histograms.reshape(
            len(child_histograms), is_smaller_child.size, -1
        )


def fit(
    df: DataFrame,
    n_rows: int,
    thresholds: Sequence[np.ndarray],
    indicators: Sequence[str],
    pos_weight: float,
    params: Mapping[str, float],
) -> list[FittedTree]:
    """Fit boosted trees on about ``n_rows`` rows, stopping early once the loss on ``held_out`` rows stops improving.

    Rows with ``label`` 1 are weighted by ``pos_weight``. ``params`` uses ``GBTClassifier`` parameter names.
    """
    splits = _CandidateSplits.of(thresholds, indicators)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(n_rows // _MIN_TASK_ROWS + 1, parallelism), n_rows // _MAX_TASK_ROWS
    )
    blocks_df = _build_binned_blocks(
        df, thresholds, indicators, np.min_scalar_type(splits.widths.max())
    ).repartition(n_partitions)
    trees, fitted_trees, prev_loss = [], [], np.inf

    def compute_level_histograms(node_mask: np.ndarray) -> tuple[np.ndarray, float]:
        return _compute_histograms(
            blocks_df, splits.widths, pos_weight, trees, node_mask
        )

    with cached(blocks_df):
        while True:
            trees.append(Tree.unsplit(2 ** params["maxDepth"]))
            root_histogram, loss = compute_level_histograms(np.ones(1, bool))
            if len(fitted_trees) > 1 and prev_loss - loss < params[
                "validationTol"
            ] * max(loss, 0.01):
                return fitted_trees[:-1]
            if len(fitted_trees) == params["maxIter"]:
                return fitted_trees
            best_splits, leaf_stats = _grow_tree(
                trees[-1],
                root_histogram,
                splits,
                params["minInstancesPerNode"],
                compute_level_histograms,
            )
            tree_weight, prev_loss = params["stepSize"] if fitted_trees else 1.0, loss
            np.divide(
                tree_weight * leaf_stats[2],
                leaf_stats[1],
                out=trees[-1].outputs,
                where=leaf_stats[0] > 0,
            )
            fitted_trees.append(
                FittedTree(
                    tree_weight,
                    splits.feature[best_splits],
                    splits.cut[best_splits],
                    leaf_stats,
                )
            )
