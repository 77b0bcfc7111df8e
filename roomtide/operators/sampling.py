"""Deterministic, exact-size random samples and splits, independent of row order and file layout.

Each row gets a seeded hash of its unique key. The cutoff hash for a sample or split is selected as an order
statistic, and rows are then assigned by comparing against it, so they are never sorted or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roomtide.defaults import SEED
from roomtide.functions.numeric import case_when, seeded_hash
from roomtide.operators.quantiles import select_order_statistics
from roomtide.validation import require_range

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def uniform_sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer."""
    require_range("size", size, 1, math.inf)
    key_hash = seeded_hash(col(key), seed)
    hashes_df = df.select(lit(key).alias("group"), key_hash.alias("value"))
    order_stats = select_order_statistics(
        hashes_df, lambda total: [min(size, total) - 1]
    )
    if not order_stats:
        return df
    _, by_rank = order_stats[key]
    return df.filter(key_hash <= max(by_rank.values()))


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    holdout_fractions: Mapping[str, Fraction],
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column, stratified by ``label``, a low-cardinality, non-null class column.

    Within each class, each holdout split in turn takes its fraction of the remaining rows, rounded up.
    The rest are assigned to ``train``.
    """

    def get_cutoff_ranks(total: int) -> list[int]:
        n_assigned, ranks = 0, []
        for fraction in holdout_fractions.values():
            n_assigned += math.ceil((total - n_assigned) * fraction)
            ranks.append(n_assigned - 1)
        return ranks

    key_hash = seeded_hash(col(key), seed)
    cutoffs = select_order_statistics(
        df.select(col(label).alias("group"), key_hash.alias("value")), get_cutoff_ranks
    )
    rules = [
        ((col(label) == label_value) & (key_hash <= by_rank[rank]), split_name)
        for label_value, (total, by_rank) in cutoffs.items()
        for split_name, rank in zip(holdout_fractions, get_cutoff_ranks(total))
    ]
    return df.withColumn("split", case_when(rules, TRAIN) if rules else lit(TRAIN))
