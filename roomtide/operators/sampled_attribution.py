"""Model-agnostic feature attribution: Shapley values by permutation sampling (Strumbelj and Kononenko, 2014).

Each permutation starts from a background booking and substitutes the explained booking's features one at a time, in
random order. The model scores every intermediate coalition, and each feature's marginal contribution is the change
in score. Every background booking gets the same number of permutations, so the Shapley values sum exactly to the
booking's score minus the mean background score.

Unlike ``attribution``, this needs no access to model internals. It explains the probability itself and treats a
categorical column as one feature, so different model types can be compared. Coalitions are built, scored and
aggregated within a task. A booking has hundreds of them, so they are never expanded into rows if the model can
score arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from roomtide.defaults import SEED
from roomtide.functions.hashes import INITIAL_SEED, hash_ints, hash_longs
from roomtide.operators.attribution import MAX_BACKGROUND
from roomtide.operators.grouping import repartition_by_key
from roomtide.validation import require_range

# Adds ``cancel_prob`` to a DataFrame that has the feature columns, preserving its other columns.
Scorer = Callable[[DataFrame], DataFrame]

N_PERMUTATIONS = 2
_PERMUTATIONS_PER_BATCH = 2048


class ArrayScorer(NamedTuple):
    """A vectorized model: ``encode`` builds a matrix with one row per entry of ``fields``; ``log_odds`` scores it."""

    fields: Sequence[str]
    encode: Callable[[pa.RecordBatch | pa.Table], np.ndarray]
    log_odds: Callable[[np.ndarray], np.ndarray]


def _sample_permutations(
    rows: DataFrame,
    background: DataFrame,
    key: str,
    fields: Sequence[str],
    n_orders: int,
    seed: int,
) -> DataFrame:
    """Pair each row (``own``) with each background row (``other``) and permute the indices of differing features."""
    background_array = background.agg(
        sort_array(collect_list(struct(*fields)))
    ).scalar()
    pairs_df = rows.select(
        key, struct(*fields).alias("own"), background_array.alias("pool")
    ).select(key, "own", posexplode("pool").alias("partner", "other"))
    # Antithetic sampling: every second permutation reverses the previous one, making pairwise interactions exact.
    perm_seed = xxhash64(lit(seed), key, "partner", shiftright("turn", 1))
    flip_mask = -(col("turn") % 2).cast("long")
    sort_keys = (
        xxhash64(perm_seed, lit(index)).bitwiseXOR(flip_mask)
        for index in range(len(fields))
    )
    differing_features = (
        when(
            ~col("own")[name].eqNullSafe(col("other")[name]),
            struct(sort_key, lit(index).alias("place")),
        )
        for index, (name, sort_key) in enumerate(zip(fields, sort_keys))
    )
    permutation = array_except(
        sort_array(array(*differing_features))["place"], array(lit(None).cast("int"))
    )
    samples_df = pairs_df.withColumn(
        "turn", explode(sequence(lit(0), lit(n_orders - 1)))
    )
    return samples_df.select(key, "own", "other", permutation.alias("order"))


def _build_coalitions(
    permutations_df: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Expand permutations into coalitions, with the indices of the last added (``taken``) and ``next`` feature."""
    steps_df = permutations_df.withColumn(
        "step", explode(sequence(lit(0), size("order")))
    )
    step = col("step")
    feature_columns = (
        when(array_position("order", index) <= step, col("own")[name])
        .otherwise(col("other")[name])
        .alias(name)
        for index, name in enumerate(fields)
    )
    return steps_df.select(
        key,
        get("order", step - 1).alias("taken"),
        get("order", step).alias("next"),
        *feature_columns,
    )


def _shapley_values_by_rows(
    score: Scorer,
    rows: DataFrame,
    background: DataFrame,
    key: str,
    fields: Sequence[str],
    n_orders: int,
    seed: int,
) -> DataFrame:
    """Add ``credits`` (each feature's Shapley value), ``base_value`` and ``cancel_prob`` to the rows."""
    permutations_df = _sample_permutations(
        repartition_by_key(rows, key), background, key, fields, n_orders, seed
    )
    probability = col("cancel_prob")
    added_index = col("taken")
    next_index = col("next")

    def sum_contributions(index: int) -> Column:
        return F.sum(
            when(added_index == index, probability)
            .when(next_index == index, -probability)
            .otherwise(0.0)
        )

    shapley_df = (
        score(_build_coalitions(permutations_df, key, fields))
        .groupBy(key)
        .agg(
            array(
                *(
                    sum_contributions(index) / count_if(added_index.isNull())
                    for index in range(len(fields))
                )
            ).alias("credits"),
            avg(when(added_index.isNull(), probability)).alias("base_value"),
            F.max(when(next_index.isNull(), probability)).alias("cancel_prob"),
        )
    )
    return shapley_df.join(rows, key)


def _predict_probabilities(
    score: ArrayScorer, feature_matrix: np.ndarray
) -> np.ndarray:
    return 1 / (1 + np.exp(-score.log_odds(feature_matrix)))


def _marginal_contributions(
    score: ArrayScorer,
    instances: np.ndarray,
    baselines: np.ndarray,
    sort_keys: np.ndarray,
) -> np.ndarray:
    """Return each feature's marginal contribution per permutation, adding differing features in sort key order."""
    differs = instances != baselines
    sort_keys = np.where(differs, sort_keys, np.iinfo(np.int64).max)
    ranks = sum(
        (key_row < sort_keys for key_row in sort_keys),
        np.ones(sort_keys.shape, np.min_scalar_type(len(sort_keys))),
    )
    n_coalitions = differs.sum(axis=0) + 1
    run_lengths = np.stack([ranks, n_coalitions - ranks], axis=2)
    coalitions = (
        np.stack([baselines, instances], axis=2)
        .repeat(run_lengths.ravel())
        .reshape(len(instances), -1)
    )
    deltas = np.diff(_predict_probabilities(score, coalitions), append=0)
    return np.where(
        differs, deltas.take(n_coalitions.cumsum() - n_coalitions - 1 + ranks), 0
    )


def _shapley_values_by_arrays(
    score: ArrayScorer,
    rows: DataFrame,
    background: DataFrame,
    key: str,
    fields: Sequence[str],
    n_orders: int,
    seed: int,
) -> DataFrame:
    """Compute the same result as ``_shapley_values_by_rows`` with NumPy, using identical permutations."""
    baselines = score.encode(background.select(*fields).orderBy(*fields).toArrow())
    field_indices = np.array([fields.index(name) for name in score.fields])
    n_background = baselines.shape[1]

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            instances = score.encode(batch)
            row_seeds = batch["_draw"].to_numpy().view(np.uint64)
            totals = np.zeros((len(batch), len(fields)))
            n_permutations = len(batch) * n_background * n_orders
            for start in range(0, n_permutations, _PERMUTATIONS_PER_BATCH):
                flat_indices = np.arange(
                    start, min(start + _PERMUTATIONS_PER_BATCH, n_permutations)
                )
                row_idx, baseline_idx, perm_idx = np.unravel_index(
                    flat_indices, (len(batch), n_background, n_orders)
                )
                perm_seeds = hash_longs(
                    hash_ints(
                        perm_idx >> 1, hash_ints(baseline_idx, row_seeds[row_idx])
                    ),
                    INITIAL_SEED,
                )
                sort_keys = hash_ints(field_indices[:, None], perm_seeds).view(
                    np.int64
                ) ^ -(perm_idx % 2)
                marginals = _marginal_contributions(
                    score,
                    instances.take(row_idx, axis=1),
                    baselines.take(baseline_idx, axis=1),
                    sort_keys,
                )
                row_starts = np.flatnonzero(np.diff(row_idx, prepend=-1))
                totals[row_idx[0] : row_idx[-1] + 1, field_indices] += np.add.reduceat(
                    marginals, row_starts, axis=1
                ).T
            shapley_values = totals.ravel() / (n_background * n_orders)
            results = {
                "credits": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * len(fields), shapley_values
                ),
                "base_value": np.full(
                    len(batch), _predict_probabilities(score, baselines).mean()
                ),
                "cancel_prob": _predict_probabilities(score, instances),
            }
            yield pa.record_batch(
                {name: batch[name] for name in (key, *fields)} | results
            )

    seeded_df = rows.filter(lit(n_background > 0)).withColumn(
        "_draw", xxhash64(lit(seed), key)
    )
    schema = f"{rows.schema.toDDL()}, credits array<double>, base_value double, cancel_prob double"
    # Repartition by the hash: Spark skips a shuffle on a key the rows were just grouped by, and coalesces them
    # into very few partitions.
    return repartition_by_key(seeded_df, "_draw").mapInArrow(explain_batches, schema)


def compute_feature_attributions(
    score: Scorer | ArrayScorer,
    rows: DataFrame,
    background: DataFrame,
    key: str,
    fields: Sequence[str],
    n_orders: int = N_PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Rank each row's features by absolute ``contribution``. ``key`` must be unique.

    The contributions plus ``base_value``, the mean background score, sum to ``cancel_prob``. ``n_orders``
    permutations are sampled per background booking. They are derived from the seed and the key, so a row's result
    does not depend on the other rows or on the cluster. Null is treated as a regular value, ties are broken by
    feature name, and an empty background yields an empty result.
    """
    require_range("n_orders", n_orders, 1, 10_000)
    n_background = background.count()
    require_range("the number of background bookings", n_background, 0, MAX_BACKGROUND)
    shapley_fn = (
        _shapley_values_by_arrays
        if isinstance(score, ArrayScorer)
        else _shapley_values_by_rows
    )
    shapley_df = shapley_fn(
        score, rows.select(key, *fields), background, key, fields, n_orders, seed
    )
    entries = (
        struct(
            (-F.abs(F.round(col("credits")[index], 12))).alias("weakness"),
            lit(name).alias("field"),
            col(name).cast("string").alias("value"),
            col("credits")[index].alias("contribution"),
        )
        for index, name in enumerate(fields)
    )
    ranked_df = shapley_df.select(
        key,
        "base_value",
        "cancel_prob",
        posexplode(sort_array(array(*entries))).alias("place", "entry"),
    )
    rank_no = (col("place") + 1).alias("rank_no")
    return ranked_df.select(
        key,
        rank_no,
        "entry.field",
        "entry.value",
        "entry.contribution",
        "base_value",
        "cancel_prob",
    )


def compare_feature_attributions(
    served_df: DataFrame, challenger_df: DataFrame, key: str
) -> DataFrame:
    """Compare two models' ``compute_feature_attributions`` output by feature importance and direction.

    ``agreement`` is the cosine similarity of the two models' contributions over all rows: 1 if they are
    proportional, -1 if they are opposite, and null if either model ignores the feature.
    """
    left_df, right_df = (
        attributions_df.select(key, "field", F.round("contribution", 12).alias(name))
        for name, attributions_df in (("served", served_df), ("rival", challenger_df))
    )
    left, right = col("served"), col("rival")
    comparison_df = (
        left_df.join(right_df, [key, "field"])
        .groupBy("field")
        .agg(
            avg(F.abs(left)).alias("served_reliance"),
            avg(F.abs(right)).alias("rival_reliance"),
            try_divide(
                F.sum(left * right), sqrt(F.sum(left * left) * F.sum(right * right))
            ).alias("agreement"),
            count_if(left * right < 0).alias("n_opposed"),
            count("*").alias("n_rows"),
        )
    )
    rank_no = row_number().over(Window.orderBy(desc("served_reliance"), "field"))
    return comparison_df.select(rank_no.alias("rank_no"), "*")
