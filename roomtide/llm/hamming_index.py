"""Find all 64-bit fingerprints within a Hamming radius by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into four 16-bit blocks, with per-block radii chosen so that a pair exceeding all of
them must be outside the overall radius. Each block is indexed under every value within its radius, so a search
takes four table lookups.

Most queries have no neighbours but still collide with several entries. A prefilter prunes them: the fingerprints
are split into a few groups, and the sum of a query's per-block minimum distances to a group is a lower bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from roomtide.llm.arrays import sizes_to_offsets, batch_slices, concat_ranges

_N_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_PAIRS_PER_STEP = 1 << 18
# All groups' bounds are summed at once, as 5-bit fields of one integer. A field's high bit means out of range.
_N_GROUPS, _FIELD_BITS, _TOO_FAR = 12, 5, 16
_FIELD_UNITS = 1 << _FIELD_BITS * np.arange(_N_GROUPS, dtype=np.uint64)
_ALL_TOO_FAR_MASK = _TOO_FAR * _FIELD_UNITS.sum()
# Above this size, every group has a close fingerprint in any given block, so the bounds stop pruning.
_MAX_FINGERPRINTS_FOR_BOUNDS = 2048


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T


def _build_lower_bound_tables(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Compute the minimum distance to each group per block and value, capped so the sums fit the bit fields."""
    min_dist = np.full(
        (_BLOCK_VALUES, _N_BLOCKS, _N_GROUPS),
        (_TOO_FAR + radius) // _N_BLOCKS,
        np.uint8,
    )
    for group, members in enumerate(np.array_split(fingerprints, _N_GROUPS)):
        min_dist[_split_into_blocks(members).T, np.arange(_N_BLOCKS), group] = 0
    for bit in range(_BLOCK_VALUES.bit_length() - 1):
        halves = min_dist.reshape(1 << bit, 2, -1)
        np.minimum(halves, halves[:, ::-1] + 1, out=halves)
    tables = np.array(
        [
            np.einsum("vg,g->v", min_dist[:, block_idx], _FIELD_UNITS)
            for block_idx in range(_N_BLOCKS)
        ]
    )
    tables[0] += (_TOO_FAR - 1 - radius) * _FIELD_UNITS.sum()
    return tables


class HammingIndex:
    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        for block_idx, block in enumerate(
            _split_into_blocks(fingerprints)[: radius + 1]
        ):
            flip_masks = values[
                np.bitwise_count(values) <= (radius - block_idx) // _N_BLOCKS
            ]
            keys = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = keys.argsort(kind="stable") // len(flip_masks)
            self.tables.append(
                tuple(
                    column.astype(np.int32)
                    for column in (sizes_to_offsets(sizes), sizes, entries)
                )
            )
        use_bounds = (
            radius < _TOO_FAR and len(fingerprints) <= _MAX_FINGERPRINTS_FOR_BOUNDS
        )
        self.bounds = (
            _build_lower_bound_tables(fingerprints, radius) if use_bounds else None
        )

    def in_question(self, queries: np.ndarray) -> np.ndarray:
        """Return the indices of the queries that pass the lower-bound prefilter."""
        if self.bounds is None:
            return np.arange(len(queries))
        packed_bounds = sum(
            table.take(block)
            for table, block in zip(self.bounds, _split_into_blocks(queries))
        )
        return np.flatnonzero(packed_bounds & _ALL_TOO_FAR_MASK != _ALL_TOO_FAR_MASK)

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, fingerprint indices) within the radius. Pairs may be duplicated."""
        candidate_idx = self.in_question(queries)
        queries = queries.take(candidate_idx)
        for block, (starts, sizes, entries) in zip(
            _split_into_blocks(queries).astype(np.intp, order="C"), self.tables
        ):
            hit_idx = np.flatnonzero(sizes.take(block) > 0)
            buckets = block.take(hit_idx)
            bucket_sizes = sizes.take(buckets)
            for batch in batch_slices(bucket_sizes, _PAIRS_PER_STEP):
                query_idx = np.repeat(hit_idx[batch], bucket_sizes[batch])
                entry_idx = entries.take(
                    concat_ranges(starts.take(buckets[batch]), bucket_sizes[batch])
                )
                in_radius = (
                    np.bitwise_count(
                        queries.take(query_idx) ^ self.fingerprints.take(entry_idx)
                    )
                    <= self.radius
                )
                if in_radius.any():
                    yield candidate_idx[query_idx[in_radius]], entry_idx[in_radius]
