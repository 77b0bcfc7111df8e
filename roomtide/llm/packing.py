"""Sequence packing for document pieces using a grouping genetic algorithm (Falkenauer, 1996).

Pieces are sorted by length and assigned round-robin to shards of bounded size, so every shard has the same length
distribution. Each shard is evolved on several islands, one Spark group each. Between epochs, a shuffle migrates
each island's best packing to the next island, and the best packing per shard is selected at the end. The initial
population includes best-fit decreasing and selection is elitist, so no shard is packed worse than that baseline.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
)

from roomtide.llm.arrays import sizes_to_offsets, flatten_list_array
from roomtide.llm.staging import stage
from roomtide.llm.texts import quoted_col
from roomtide.operators.grouping import repartition_by_key
from roomtide.operators.numbering import number_rows

_UNASSIGNED = -1
_ISLAND_SCHEMA = "shard long, island int, keys array<bigint>, lengths array<bigint>, packings array<int>"


class EvolutionConfig(NamedTuple):
    """Per-shard genetic algorithm settings. Total work is proportional to the number of pieces."""

    shard_pieces: int = 4096
    islands: int = 4
    population: int = 6
    epochs: int = 3
    children_per_epoch: int = 24
    seed: int = 0


def _unassign_bins(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return a copy of the packing with all pieces in ``bins`` marked as unassigned."""
    bin_mapping = np.append(np.arange(packing.max() + 1), _UNASSIGNED)
    bin_mapping[bins] = _UNASSIGNED
    return bin_mapping[packing]


class Island:
    """Evolves packings for one shard. A packing is an array holding each piece's zero-based bin index."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then more uneven fills, which are closer to freeing a bin."""
        fills = self.fills(packing)
        return len(fills), -int(fills @ fills)

    def best_fit(self, packing: np.ndarray, jitter: float = 0.0) -> np.ndarray:
        """Place unassigned pieces by best-fit decreasing, perturbing the length order by ``jitter``."""
        fills = self.fills(packing)
        packing = np.append(np.cumsum(fills > 0) - 1, _UNASSIGNED)[packing]
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        priority = self.lengths[unassigned] * (
            1 + jitter * self.random.standard_normal(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-priority, kind="stable")]
        free_space = self.capacity - fills[fills > 0]
        usable = np.flatnonzero(
            free_space >= self.lengths[unassigned].min(initial=self.capacity)
        )
        bins_by_space = defaultdict(list)
        for bin_id, space in zip(usable.tolist(), free_space[usable].tolist()):
            bins_by_space[space].append(bin_id)

        # Bit r of the mask is set while some bin has free space for exactly r tokens.
        space_mask = sum(1 << space for space in bins_by_space)
        n_bins = len(free_space)
        assignments = []
        for length in self.lengths[unassigned].tolist():
            if fit_mask := space_mask >> length:
                space = length + (fit_mask & -fit_mask).bit_length() - 1
                bin_id = bins_by_space[space].pop()
                if not bins_by_space[space]:
                    space_mask ^= 1 << space
            else:
                space, bin_id, n_bins = self.capacity, n_bins, n_bins + 1
            bins_by_space[space - length].append(bin_id)
            space_mask |= 1 << (space - length)
            assignments.append(bin_id)
        packing[unassigned] = assignments
        return packing

    def founders(self, size: int) -> list[np.ndarray]:
        return [
            self.best_fit(np.full(len(self.lengths), _UNASSIGNED), 0.02 * i**2)
            for i in range(size)
        ]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's well-filled bins and unassign the receiver's bins that held those pieces."""
        fills = self.fills(donor)
        # A bin is worth injecting if it is fuller than the average of its pieces' current bins.
        mean_receiver_fills = np.bincount(
            donor, self.fills(receiver)[receiver]
        ) / np.bincount(donor)
        candidates = np.flatnonzero(
            (fills >= np.median(fills)) & (fills > mean_receiver_fills)
        )
        injected = self.random.permutation(candidates)[
            : int(len(candidates) ** self.random.random())
        ]
        is_moved = _unassign_bins(donor, injected) == _UNASSIGNED
        child = _unassign_bins(receiver, receiver[is_moved])
        child[is_moved] = receiver.max() + 1 + donor[is_moved]
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign a few random bins, favouring those with more free space."""
        fills = self.fills(packing)
        priority = (
            (self.capacity - fills) * (fills > 0) * self.random.random(len(fills))
        )
        return _unassign_bins(
            packing, np.argsort(-priority)[: self.random.integers(1, 8)]
        )

    def evolve(
        self, population: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Generate ``n_children`` packings and return the top ``size``, best first. Cost ties keep only the newest."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_children):
            costs = sorted(by_cost)[:size]
            receiver, donor = (
                by_cost[costs[rank]]
                for rank in np.sort(self.random.integers(len(costs), size=2))
            )
            child = self.best_fit(
                self.mutate(self.crossover(receiver, donor)),
                self.random.choice([0, 0.1]),
            )
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]


def _read_group(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a group's piece keys, lengths and packings. Packings are sorted to be independent of shuffle order."""
    keys, lengths = (flatten_list_array(rows[name][:1]) for name in ("keys", "lengths"))
    return (
        keys,
        lengths,
        sorted(
            flatten_list_array(rows["packings"]).reshape(-1, len(keys)),
            key=np.ndarray.tobytes,
        ),
    )


def _run_epoch(
    islands: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    """Evolve every island for one epoch. Each keeps its population and copies its best packing to the next island."""

    def evolve_island(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        island_id = rows["island"][0].as_py()
        keys, lengths, packings = _read_group(rows)
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, shard, island_id, epoch]),
        )
        population = island.evolve(
            packings or island.founders(config.population),
            config.population,
            config.children_per_epoch,
        )
        return pa.table(
            {
                "shard": [shard] * 2,
                "island": np.array(
                    [island_id, (island_id + 1) % config.islands], np.int32
                ),
                "keys": [keys] * 2,
                "lengths": [lengths] * 2,
                "packings": [
                    np.concatenate(population, dtype=np.int32),
                    population[0].astype(np.int32),
                ],
            }
        )

    return (
        repartition_by_key(islands, "shard", "island")
        .groupBy("shard", "island")
        .applyInArrow(evolve_island, _ISLAND_SCHEMA)
    )


def _select_best_placements(
    islands: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    def compute_placements(rows: pa.Table) -> pa.Table:
        keys, lengths, packings = _read_group(rows)
        island = Island(lengths, capacity, np.random.default_rng(config.seed))
        best = min(packings, key=island.cost).astype(np.int64)
        order = np.argsort(best, kind="stable")
        offsets = (
            sizes_to_offsets(lengths[order])[:-1]
            - sizes_to_offsets(island.fills(best))[best[order]]
        )
        first_sequence_id = rows["shard"][0].as_py() * config.shard_pieces
        return pa.table(
            {
                "key": keys[order],
                "sequence_id": first_sequence_id + best[order],
                "offset": offsets,
            }
        )

    return islands.groupBy("shard").applyInArrow(
        compute_placements, "key long, sequence_id long, offset long"
    )


def _assign_placements(
    short_pieces: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    ranked = number_rows(short_pieces, [col("length"), col("key")], "rank")
    shards = ranked.groupBy((col("rank") % n_shards).alias("shard")).agg(
        sort_array(collect_list(struct("length", "key"))).alias("pieces")
    )
    islands = shards.select(
        "shard",
        explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
        col("pieces.key").alias("keys"),
        col("pieces.length").alias("lengths"),
        array().cast("array<int>").alias("packings"),
    )
    for epoch in range(config.epochs):
        islands = _run_epoch(islands, capacity, config, epoch)
    return _select_best_placements(islands, capacity, config)


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns. Raise ``ValueError`` unless every ``length`` is 1 to ``capacity``.

    Offsets are contiguous from 0, while sequence ids have gaps. A full-length piece gets its own sequence and is
    not shuffled. Every row is placed, including duplicates; rows of equal length are interchangeable. Other columns
    pass through, and existing ``sequence_id`` and ``offset`` columns are replaced. Empty input gives empty output.
    """
    passthrough_cols = [
        quoted_col(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    length = col("length").cast("long")
    # Materialise the generated keys so they stay stable across task retries.
    rows = stage(
        pieces.select(
            monotonically_increasing_id().alias("key"),
            length,
            struct(*passthrough_cols).alias("row"),
        )
    )
    is_valid = coalesce(length.between(1, capacity), lit(False))
    n_short, n_invalid = rows.agg(
        count_if(length < capacity), count_if(~is_valid)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    n_shards = max(-(-n_short // config.shard_pieces), 1)
    short_pieces = rows.filter(length < capacity)
    full_pieces = rows.filter(length == capacity)
    packed = short_pieces.join(
        stage(
            _assign_placements(
                short_pieces.select("key", "length"), n_shards, capacity, config
            )
        ),
        "key",
    )
    return packed.select("row.*", "sequence_id", "offset").union(
        full_pieces.select("row.*", col("key") + n_shards * config.shard_pieces, lit(0))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
