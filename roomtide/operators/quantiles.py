"""Exact quantiles of columns too large to sort or collect on a single node.

Spark's ``percentile`` holds every distinct value of a group in the memory of one task. This module
first builds a histogram over ordered bins. The counts identify the bin that contains a target rank,
and only that bin is examined again.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, shiftright, when
from pyspark.sql.types import LongType

from roomtide.functions.numeric import any_of, case_when, magnitude_bucket, fill_null

_SPLIT_BITS = 10
_FIRST_PASS_RESOLUTION = 128
_GROUP_RESOLUTION = 256


class _Bin(NamedTuple):
    """A contiguous range of a group's sorted values: its bounds, the rank of its first value and its count."""

    group: Hashable
    low: float
    high: float
    first_rank: int
    size: int

    def holds(self) -> Column:
        return (col("group") == self.group) & col("value").between(self.low, self.high)

    def part(self) -> Column:
        """Return a value's sub-bin index, splitting this bin into about 1,024 equal-width sub-bins."""
        if isinstance(self.low, int):
            return shiftright(
                "value", max((self.high - self.low).bit_length() - _SPLIT_BITS, 0)
            )
        return floor(
            (col("value") - self.low) / (self.high - self.low) * 2**_SPLIT_BITS
        )


def _count_bins(
    values_df: DataFrame, weight: Column, parent_rank: Column, bin_index: Column
) -> list[_Bin]:
    """Build a histogram in one pass. The result size is bounded by the number of bins, not the row count."""
    histogram_df = values_df.groupBy(
        "group", parent_rank.alias("parent_rank"), bin_index.alias("part")
    ).agg(F.min("value"), F.max("value"), F.sum(weight))
    bins, offsets = [], Counter()
    for group, start_rank, _, low, high, size in sorted(histogram_df.collect()):
        bins.append(
            _Bin(group, low, high, start_rank + offsets[group, start_rank], size)
        )
        offsets[group, start_rank] += size
    return bins


def select_order_statistics(
    values_df: DataFrame,
    get_ranks: Callable[[int], Iterable[int]],
    weight: Column | int = 1,
) -> dict[Hashable, tuple[int, dict[int, float]]]:
    """Select exact order statistics for a few known groups, such as columns or class labels.

    ``values_df`` has the columns ``group`` and ``value`` (double or bigint). ``get_ranks`` returns the
    zero-based target ranks for a group's size. The result maps each group to its size and its values by
    rank. Each row counts as ``weight`` values. Each pass narrows the search about 1,000x without shuffling rows.
    """
    values_df = values_df.filter(col("value").isNotNull())
    if isinstance(values_df.schema["value"].dataType, LongType):
        initial_bin_index = shiftright("value", 64 - _SPLIT_BITS)
    else:
        initial_bin_index = magnitude_bucket(col("value"), _FIRST_PASS_RESOLUTION)
    bins = _count_bins(values_df, lit(weight), lit(0), initial_bin_index)
    group_sizes = {bin_.group: bin_.first_rank + bin_.size for bin_ in bins}
    target_ranks = {group: set(get_ranks(size)) for group, size in group_sizes.items()}
    order_stats = {group: {} for group in group_sizes}

    while True:
        unresolved_bins = set()
        for bin_ in bins:
            for rank in target_ranks[bin_.group]:
                offset = rank - bin_.first_rank
                if offset == bin_.size - 1:
                    order_stats[bin_.group][rank] = bin_.high
                elif offset == 0 or (0 < offset < bin_.size and bin_.low == bin_.high):
                    order_stats[bin_.group][rank] = bin_.low
                elif 0 < offset < bin_.size:
                    unresolved_bins.add(bin_)
        if not unresolved_bins:
            return {
                group: (size, order_stats[group]) for group, size in group_sizes.items()
            }
        bin_filters = {bin_: bin_.holds() for bin_ in sorted(unresolved_bins)}
        bins = _count_bins(
            values_df.filter(any_of(bin_filters.values())),
            lit(weight),
            case_when(
                (condition, bin_.first_rank) for bin_, condition in bin_filters.items()
            ),
            case_when(
                (condition, bin_.part()) for bin_, condition in bin_filters.items()
            ),
        )


def column_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: Column | int = 1,
) -> dict[str, list[float | None]]:
    """Compute exact, linearly interpolated column quantiles, ignoring nulls; None if a column has no values."""

    def get_positions(size: int) -> list[Fraction]:
        return [
            Fraction(str(probability)) * (size - 1) for probability in probabilities
        ]

    def get_adjacent_ranks(size: int) -> list[int]:
        return [
            round_fn(position)
            for position in get_positions(size)
            for round_fn in (math.floor, math.ceil)
        ]

    # A union of single-column scans, unlike an unpivot, allows predicate pushdown of later passes' range filters.
    column_dfs = (
        rows.select(lit(name), col(name).cast("double"), lit(weight))
        for name in columns
    )
    values_df = reduce(
        DataFrame.union,
        (column_df.toDF("group", "value", "n") for column_df in column_dfs),
    )
    quantiles = {name: [None] * len(probabilities) for name in columns}
    for name, (size, by_rank) in select_order_statistics(
        values_df, get_adjacent_ranks, col("n")
    ).items():
        for index, position in enumerate(get_positions(size)):
            low = by_rank[math.floor(position)]
            high = by_rank[math.ceil(position)]
            quantiles[name][index] = low + (high - low) * float(position % 1)
    return quantiles


def column_medians(
    rows: DataFrame, *columns: str, weight: Column | int = 1
) -> dict[str, float | None]:
    return {
        name: median
        for name, (median,) in column_quantiles(rows, columns, [0.5], weight).items()
    }


def with_bin(counts_df: DataFrame) -> DataFrame:
    """Add ``band``, the index of the narrow, ordered bin that contains each non-null ``value``."""
    # Spark infers no null filter for a non-nullable join key, so the plan's branches can still reuse one shuffle.
    return counts_df.withColumn(
        "band", fill_null(magnitude_bucket(col("value"), _GROUP_RESOLUTION), 0)
    )


def grouped_quantiles(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles for any number of groups, one named column per quantile.

    ``counts_df`` has the keys, a non-null ``value`` and its frequency ``n``. Regardless of group size, a
    task processes only the group's bin totals, or the distinct values of one bin (a range of about 0.4%).
    """
    positions = {
        name: (col("total") - 1) * probability
        for name, probability in probabilities.items()
    }
    binned_df = with_bin(counts_df)

    window = Window.partitionBy(*keys)
    offset, size = col("before"), col("size")
    target_bins_df = (
        binned_df.groupBy(*keys, "band")
        .agg(F.sum("n").alias("size"))
        .withColumns(
            {
                "before": F.sum(size).over(window.orderBy("band")) - size,
                "total": F.sum(size).over(window),
            }
        )
        .filter(
            any_of(
                (ceil(pos) >= offset) & (floor(pos) < offset + size)
                for pos in positions.values()
            )
        )
    )
    ranked_df = binned_df.join(target_bins_df, [*keys, "band"]).withColumn(
        "reached",
        offset + F.sum("n").over(Window.partitionBy(*keys, "band").orderBy("value")),
    )

    def value_at(rank: Column) -> Column:
        return F.min(when(col("reached") > rank, col("value")))

    def interpolate(pos: Column) -> Column:
        low = value_at(floor(pos))
        high = value_at(ceil(pos))
        return low + (high - low) * F.max(pos - floor(pos))

    return ranked_df.groupBy(*keys).agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )
