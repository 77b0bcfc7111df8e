"""Explain cancellation model predictions with exact Shapley (SHAP) values of the log-odds.

In path-dependent TreeSHAP, a booking follows both branches of a split on an unknown feature, weighted by the
training rows that went each way (Lundberg, Erion and Lee, 2018). In interventional TreeSHAP, the feature takes
its value from each background booking instead (Lundberg et al., 2020). In both cases a leaf's contributions
depend only on which of its few path conditions the booking meets, so they are precomputed once per model and
tasks only perform lookups. Bookings are explained within their partitions, with no shuffle or sampling error.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from roomtide.operators import features
from roomtide.operators.cancellation import CancellationModel
from roomtide.operators.grouping import top_n_per_group
from roomtide.validation import require_range

MAX_BACKGROUND = 10_000
_CELLS_PER_TABLE = 4096


class _PathCondition(NamedTuple):
    """A feature's allowed range on a decision path, and the fraction of training rows that pass its splits."""

    above: float = -np.inf
    up_to: float = np.inf
    share: float = 1.0


class _Leaf(NamedTuple):
    places: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    by_pattern: np.ndarray
    mean_output: float
    output: float

    def patterns(self, matrix: np.ndarray) -> np.ndarray:
        """Return a bitmask of the path conditions that each booking meets."""
        values = matrix[self.places]
        return 2 ** np.arange(len(self.places)) @ (
            (values > self.above) & (values <= self.up_to)
        )

    def against(self, background: np.ndarray) -> _Leaf:
        """Return a copy of the leaf with interventional Shapley values for the given background bookings.

        A hybrid of a booking and a background booking reaches the leaf only if every condition met by just one
        of them takes its feature value from that one. Each such feature gains or loses the leaf's output,
        weighted by the fraction of feature permutations in which it is pivotal.
        """
        n_conditions = len(self.places)
        pattern_freqs = np.bincount(
            self.patterns(background), minlength=2**n_conditions
        ) / max(background.shape[1], 1)
        is_met = (
            (np.arange(2**n_conditions) >> np.arange(n_conditions)[:, None]) & 1
        ).astype(bool)
        row_met = is_met[:, :, None]
        ref_met = is_met[:, None, :]
        gains = row_met & ~ref_met
        losses = ref_met & ~row_met
        reachable = (row_met | ref_met).all(axis=0)
        n_gains = gains.sum(axis=0)
        n_losses = losses.sum(axis=0)
        weighted_output = (
            self.output
            * reachable
            / np.vectorize(math.comb)(n_gains + n_losses, n_gains)
        )
        pair_shap = weighted_output * (
            gains / np.maximum(n_gains, 1) - losses / np.maximum(n_losses, 1)
        )
        return self._replace(
            by_pattern=pair_shap @ pattern_freqs,
            mean_output=self.output * pattern_freqs[-1],
        )


def _precompute_leaf_shap(output: float, path: dict[int, _PathCondition]) -> _Leaf:
    """Compute a leaf's Shapley values for every bitmask of satisfied path conditions.

    The values equal an integral over the probability t that each other feature is known (Owen, 1972). The
    integrand is a low-degree polynomial, so Gaussian quadrature is exact.
    """
    n_conditions = len(path)
    lower, upper, cover_fractions = (
        np.array(list(path.values())).reshape(n_conditions, 3).T[:, :, None]
    )
    deltas = (
        (np.arange(2**n_conditions) >> np.arange(n_conditions)[:, None]) & 1
    ) - cover_fractions
    shap_values = np.zeros(deltas.shape)
    for node, weight in zip(*np.polynomial.legendre.leggauss(n_conditions // 2 + 1)):
        pass_probs = cover_fractions + (node + 1) / 2 * deltas
        shap_values += (
            weight / 2 * output * deltas * pass_probs.prod(axis=0) / pass_probs
        )
    return _Leaf(
        np.array(list(path), dtype=int),
        lower,
        upper,
        shap_values,
        output * cover_fractions.prod(),
        output,
    )


def _load_leaves(spark: SparkSession, model: CancellationModel) -> list[_Leaf]:
    """Load all leaves of a saved model from MLlib's node table, whose size is bounded by the tree settings."""
    if model.folder is None:
        raise ValueError("only a model loaded from storage can be explained")
    if model.trees is None:
        return []
    nodes_df = spark.read.parquet(f"{model.folder}/trees/data")
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in nodes_df.collect()}
    # MLlib's margin is half the log-odds.
    scales = [2 * weight for weight in model.trees.treeWeights]

    def iter_leaves(
        tree_id: int, node_id: int, path: dict[int, _PathCondition]
    ) -> Iterator[_Leaf]:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            yield _precompute_leaf_shap(scales[tree_id] * node.prediction, path)
            return
        feature_idx, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        lower, upper, cover_fraction = path.get(feature_idx, _PathCondition())
        for child_id, child_lower, child_upper in (
            (node.leftChild, lower, min(upper, threshold)),
            (node.rightChild, max(lower, threshold), upper),
        ):
            condition = _PathCondition(
                child_lower,
                child_upper,
                cover_fraction * nodes[tree_id, child_id].rawCount / node.rawCount,
            )
            yield from iter_leaves(tree_id, child_id, {**path, feature_idx: condition})

    return [
        leaf for tree_id in range(len(scales)) for leaf in iter_leaves(tree_id, 0, {})
    ]


def _base_value(leaves: list[_Leaf]) -> float:
    """Return the model's mean log-odds over the training data, or over the background if one was applied."""
    return float(sum(leaf.mean_output for leaf in leaves))


def _cuts(leaves: list[_Leaf]) -> dict[int, list[float]]:
    """Return the sorted split thresholds of each feature used by the leaves."""
    thresholds = defaultdict(set)
    for leaf in leaves:
        for feature_idx, *bounds in zip(
            leaf.places.tolist(), leaf.above.ravel(), leaf.up_to.ravel()
        ):
            thresholds[feature_idx].update(filter(math.isfinite, bounds))
    return {feature_idx: sorted(values) for feature_idx, values in thresholds.items()}


class _ShapLookupTable(NamedTuple):
    """Shapley values summed over a group of leaves, for each cell of the grid defined by the ``cuts`` thresholds."""

    cuts: dict[int, list[float]]
    by_cell: np.ndarray

    @classmethod
    def of(cls, leaves: list[_Leaf]) -> _ShapLookupTable:
        thresholds = _cuts(leaves)
        grid_points = np.reshape(
            np.meshgrid(
                *([*values, np.inf] for values in thresholds.values()), indexing="ij"
            ),
            (len(thresholds), -1),
        )
        cell_shap = np.zeros_like(grid_points)
        for leaf in leaves:
            reindexed_leaf = leaf._replace(
                places=np.array(
                    [list(thresholds).index(feature_idx) for feature_idx in leaf.places]
                )
            )
            cell_shap[reindexed_leaf.places] += reindexed_leaf.by_pattern.take(
                reindexed_leaf.patterns(grid_points), axis=1
            )
        return cls(thresholds, cell_shap)


def _build_lookup_tables(leaves: list[_Leaf]) -> list[_ShapLookupTable]:
    """Group leaves into lookup tables. Adjacent leaves share most conditions, so one small table fits about a tree."""
    groups = []
    for leaf in (leaf for leaf in leaves if len(leaf.places)):
        if (
            groups
            and math.prod(
                len(thresholds) + 1
                for thresholds in _cuts([*groups[-1], leaf]).values()
            )
            <= _CELLS_PER_TABLE
        ):
            groups[-1].append(leaf)
        else:
            groups.append([leaf])
    return list(map(_ShapLookupTable.of, groups))


def _compute_contributions(
    matrix: np.ndarray, tables: list[_ShapLookupTable]
) -> np.ndarray:
    contributions = np.zeros_like(matrix)
    for table in tables:
        cell_indices = np.zeros(
            matrix.shape[1], np.min_scalar_type(table.by_cell.shape[1])
        )
        for feature_idx, thresholds in table.cuts.items():
            cell_indices = sum(
                (matrix[feature_idx] > threshold for threshold in thresholds),
                cell_indices * (len(thresholds) + 1),
            )
        cell_indices = cell_indices.astype(np.intp)
        for feature_idx, values in zip(table.cuts, table.by_cell):
            contributions[feature_idx] += values.take(cell_indices)
    return contributions


def _sum_abs_contributions(
    batch: pa.RecordBatch, indicators: list[str], tables: list[_ShapLookupTable]
) -> np.ndarray:
    """Sum the absolute contributions per feature. Most indicators appear in no tree and are never materialized."""
    used_features = sorted(
        {feature_idx for table in tables for feature_idx in table.cuts}
    )
    reindexed_tables = [
        table._replace(
            cuts={
                used_features.index(idx): thresholds
                for idx, thresholds in table.cuts.items()
            }
        )
        for table in tables
    ]
    sums = np.zeros(len(features.NUMERIC) + len(indicators))
    sums[used_features] = np.abs(
        _compute_contributions(
            features.feature_matrix(batch, indicators, used_features), reindexed_tables
        )
    ).sum(axis=1)
    return sums


def explain_rows(
    model: CancellationModel, df: DataFrame, key: str, top_n: int = 10
) -> DataFrame:
    """Return each row's top contributions. With ``base_value`` and ``other_contribution`` they sum to its log-odds."""
    leaves = _load_leaves(df.sparkSession, model)
    indicators = model.indicators
    tables = _build_lookup_tables(leaves)
    names = sorted(model.feature_names)
    name_order = [model.feature_names.index(name) for name in names]

    def select_top_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contributions = _compute_contributions(
                features.feature_matrix(batch, indicators), tables
            )[name_order].T
            top_indices = np.argsort(-np.abs(contributions), axis=1, kind="stable")[
                :, :top_n
            ]
            top_contributions = np.take_along_axis(contributions, top_indices, axis=1)
            row_indices, ranks = np.indices(top_indices.shape, dtype=np.int32).reshape(
                2, -1
            )
            yield pa.record_batch(
                {
                    key: batch[key].take(row_indices),
                    "rank_no": ranks + 1,
                    "feature": pa.array(names).take(top_indices.ravel()),
                    "contribution": top_contributions.ravel(),
                    "other_contribution": (
                        contributions.sum(axis=1) - top_contributions.sum(axis=1)
                    )[row_indices],
                    "cancel_prob": batch["cancel_prob"].take(row_indices),
                    "top_risk_factor": pa.array(names).take(
                        top_indices[row_indices, 0]
                    ),
                }
            )

    explained_df = model.score(df.select(key, *features.FEATURE_COLUMNS)).mapInArrow(
        select_top_contributions,
        f"{key} bigint, rank_no int, feature string, contribution double, other_contribution double, "
        "cancel_prob double, top_risk_factor string",
    )
    return explained_df.select(
        key,
        "rank_no",
        "feature",
        "contribution",
        when(col("contribution") > 0, "increases_risk")
        .otherwise("decreases_risk")
        .alias("direction"),
        "other_contribution",
        lit(_base_value(leaves)).alias("base_value"),
        "cancel_prob",
        "top_risk_factor",
    )


def rank_features(
    model: CancellationModel, bookings: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the top features by mean absolute contribution across all bookings."""
    return _rank_by_mean_abs_contribution(
        model, _load_leaves(bookings.sparkSession, model), bookings, top_n
    )


def _rank_by_mean_abs_contribution(
    model: CancellationModel, leaves: list[_Leaf], bookings: DataFrame, top_n: int
) -> DataFrame:
    names = model.feature_names
    indicators = model.indicators
    tables = _build_lookup_tables(leaves)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, n_rows = np.zeros(len(names)), 0
        for batch in batches:
            sums += _sum_abs_contributions(batch, indicators, tables)
            n_rows += len(batch)
        if n_rows:
            yield pa.record_batch(
                {"feature": names, "magnitude": sums, "n": np.full(len(names), n_rows)}
            )

    importance_df = (
        bookings.select(*features.FEATURE_COLUMNS)
        .mapInArrow(aggregate_partition, "feature string, magnitude double, n bigint")
        .groupBy("feature")
        .agg(
            (F.sum("magnitude") / F.sum("n")).alias("mean_abs_contribution"),
            F.sum("n").alias("n_bookings"),
        )
    )
    return top_n_per_group(
        importance_df, [], [desc("mean_abs_contribution"), "feature"], top_n
    ).select(
        "rank_no",
        "feature",
        "mean_abs_contribution",
        lit(_base_value(leaves)).alias("base_value"),
        "n_bookings",
    )


def attribution_matrix(
    model: CancellationModel,
    bookings: DataFrame,
    background: DataFrame,
    passthrough_cols: list[str],
    top_n: int = 20,
) -> DataFrame:
    """Return each booking's ``contributions`` for a shared set of top ``features``, relative to background bookings.

    Features are ranked by mean absolute contribution. ``base_value`` is the background's mean log-odds; together
    with the contributions and ``other_contribution`` it sums to the log-odds of ``cancel_prob``.
    """
    indicators = model.indicators
    background_table = (
        background.select(*features.FEATURE_COLUMNS).limit(MAX_BACKGROUND + 1).toArrow()
    )
    require_range(
        "the number of background bookings", len(background_table), 0, MAX_BACKGROUND
    )
    background_matrix = features.feature_matrix(background_table, indicators)
    leaves = [
        leaf.against(background_matrix)
        for leaf in _load_leaves(bookings.sparkSession, model)
    ]
    tables = _build_lookup_tables(leaves)
    top_features = [
        row.feature
        for row in sorted(
            _rank_by_mean_abs_contribution(model, leaves, bookings, top_n).collect()
        )
    ]
    top_indices = [model.feature_names.index(name) for name in top_features]

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contributions = _compute_contributions(
                features.feature_matrix(batch, indicators), tables
            )
            top_contributions = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(top_indices),
                contributions[top_indices].T.ravel(),
            )
            other_contribution = pa.array(
                np.delete(contributions, top_indices, axis=0).sum(axis=0)
            )
            passthrough_batch = batch.select([*passthrough_cols, "cancel_prob"])
            yield passthrough_batch.append_column(
                "contributions", top_contributions
            ).append_column("other_contribution", other_contribution)

    scored_df = model.score(
        bookings.select(*dict.fromkeys([*passthrough_cols, *features.FEATURE_COLUMNS]))
    )
    passthrough_ddl = scored_df.select(*passthrough_cols, "cancel_prob").schema.toDDL()
    explained_df = scored_df.mapInArrow(
        explain_partition,
        f"{passthrough_ddl}, contributions array<double>, other_contribution double",
    )
    literal_cols = lit(_base_value(leaves)).alias("base_value"), lit(top_features).cast(
        "array<string>"
    ).alias("features")
    return explained_df.select(
        *passthrough_cols,
        "cancel_prob",
        *literal_cols,
        "contributions",
        "other_contribution",
    )
