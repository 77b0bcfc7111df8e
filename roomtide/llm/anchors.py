"""Partitioning of a corpus's sliding windows into small buckets, so that identical windows are co-located.

A window's anchor is its fixed-length substring with the smallest hash (a minimiser; Roberts et al., 2004).
It depends only on the window's bytes, so identical windows have the same anchor. Adjacent windows usually
share an anchor and are shuffled together as one fragment. A fragment whose anchor occurs only once cannot
contain a duplicate, so it is dropped before the shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

from roomtide.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    value_counts,
    dense_rank_hashes,
    flatten_binary_array,
    sizes_to_group_ids,
    batch_slices,
    concat_ranges,
    find_run_starts,
    mix64,
)
from roomtide.llm.blocks import FAN_OUT, ShardRouter, decode_blocks

_WINDOWS_PER_STEP = 1 << 15
# These low bits of each hash are replaced with its position, so that the minimum also gives the argmin.
_POSITION_MASK = np.uint64((1 << 20) - 1)
_FRAGMENT_BYTES_PER_STEP = 1 << 20


class AnchorRuns(NamedTuple):
    """Runs of adjacent windows, each with its segment index (``stretch``), ``first`` window, window count and anchor."""

    stretch: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> AnchorRuns:
        return AnchorRuns(*(column[indexer] for column in self))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class AnchorSelector(NamedTuple):
    window_bytes: int
    anchor_bytes: int

    @property
    def reach(self) -> int:
        """The number of windows that contain a given anchor occurrence."""
        return self.window_bytes - self.anchor_bytes + 1

    def occurrences(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Return one run per position that is the anchor of at least one window within a segment of ``data``."""
        bases = GOLDEN_GAMMA, np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
        powers, inverse_powers = (
            np.cumprod(np.full(_WINDOWS_PER_STEP + self.window_bytes, base))
            for base in bases
        )
        batch_results = []
        for start in range(0, len(data) - self.window_bytes + 1, _WINDOWS_PER_STEP):
            batch = data[start : start + _WINDOWS_PER_STEP + self.window_bytes - 1]
            prefix_sums = np.concatenate(
                [np.zeros(1, np.uint64), np.cumsum(batch * powers[1 : len(batch) + 1])]
            )
            hashes = (
                prefix_sums[self.anchor_bytes :] - prefix_sums[: -self.anchor_bytes]
            )
            hashes *= inverse_powers[: len(hashes)]
            minima = _sliding_minimum(
                hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
                self.reach,
            )
            run_starts = find_run_starts(minima)
            positions = (minima[run_starts] & _POSITION_MASK).view(np.int64)
            batch_results.append(
                (start + run_starts, start + positions, hashes[positions])
            )
        run_starts, positions, hashes = map(np.concatenate, zip(*batch_results))
        unique_idx = find_run_starts(positions)
        segment_ids = offsets.searchsorted(positions[unique_idx], "right") - 1
        first = np.maximum(run_starts[unique_idx], offsets[segment_ids])
        end = np.minimum(
            np.append(run_starts[unique_idx][1:], len(data)),
            offsets[segment_ids + 1] - self.window_bytes + 1,
        )
        return AnchorRuns(
            segment_ids, first, end - first, mix64(hashes[unique_idx])
        ).take(end > first)

    def fragments(self, occurrences: AnchorRuns) -> AnchorRuns:
        """Merge adjacent runs with the same anchor, as found in periodic text, into fragments of bounded size."""
        window_offsets = sizes_to_offsets(occurrences.n_windows)
        starts = find_run_starts(
            occurrences.stretch,
            occurrences.anchor,
            occurrences.first - window_offsets[:-1],
        )
        sizes = np.diff(window_offsets[starts], append=window_offsets[-1])
        n_parts = -(-sizes // self.reach)
        merged = occurrences.take(starts[sizes_to_group_ids(n_parts)])
        part_offsets = concat_ranges(0, n_parts) * self.reach
        n_windows = np.minimum(sizes.repeat(n_parts) - part_offsets, self.reach)
        return merged._replace(first=merged.first + part_offsets, n_windows=n_windows)


def find_shared_fragments(
    segments_df: DataFrame,
    selector: AnchorSelector,
    n_chunks: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the fragments whose ``anchor`` occurs more than once across all segments, with the count in ``n_occurrences``.

    Segments and fragments both have the columns ``doc``, ``tie``, ``start``, ``n_windows`` and ``bytes``. Segments
    are hash-partitioned into chunks. Each chunk emits one partial count per distinct anchor, however frequent it
    is, and receives the global counts of its duplicated anchors.
    """
    anchor_router = ShardRouter.to(
        n_chunks, fan_out, lambda records: records["key"], "key", "count", "slot"
    )
    chunk_router = ShardRouter.to(
        n_chunks, fan_out, lambda records: records["slot"], "key", "count", "slot"
    )
    n_chunks = chunk_router.levels[-1]

    def count_anchors(chunk: pa.Table) -> pa.Table:
        anchors, counts = value_counts(
            selector.occurrences(
                *flatten_binary_array(chunk["bytes"].combine_chunks())
            ).anchor
        )
        chunk_routing_key = (
            (chunk["chunk"][0].as_py() << 32) + n_chunks - 1
        ) // n_chunks << 32
        slots = np.full(len(anchors), chunk_routing_key, np.uint64)
        return pa.table(
            anchor_router.send({"key": anchors, "count": counts, "slot": slots})
        )

    def find_shared_anchors(partial_counts: pa.Table) -> pa.Table:
        records = decode_blocks(partial_counts)
        ranks = dense_rank_hashes(records["key"])
        records["count"] = np.bincount(ranks, records["count"]).astype(np.int64)[ranks]
        return pa.table(
            chunk_router.send(
                {name: values[records["count"] > 1] for name, values in records.items()}
            )
        )

    def extract_fragments(chunk: pa.Table, anchor_blocks: pa.Table) -> pa.Table:
        if not len(anchor_blocks):
            return pa.table({})
        shared_anchors, (data, offsets) = decode_blocks(
            anchor_blocks
        ), flatten_binary_array(chunk["bytes"].combine_chunks())
        fragments = selector.fragments(selector.occurrences(data, offsets))
        match_indices = pc.index_in(fragments.anchor, pa.array(shared_anchors["key"]))
        fragments = fragments.take(np.flatnonzero(match_indices.is_valid()))
        sizes = fragments.n_windows + selector.window_bytes - 1
        source_rows = chunk.drop("bytes").take(fragments.stretch)
        fragment_bytes = (
            to_binary_array(
                data[concat_ranges(fragments.first[batch], sizes[batch])],
                sizes_to_offsets(sizes[batch]),
            )
            for batch in batch_slices(sizes, _FRAGMENT_BYTES_PER_STEP)
        )
        return pa.table(
            {
                "doc": source_rows["doc"],
                "tie": source_rows["tie"],
                "start": source_rows["start"].to_numpy()
                + fragments.first
                - offsets[fragments.stretch],
                "n_windows": fragments.n_windows,
                "bytes": pa.chunked_array(fragment_bytes, pa.binary()),
                "anchor": fragments.anchor.view(np.int64),
                "n_occurrences": shared_anchors["count"][
                    match_indices.drop_null().to_numpy()
                ],
            }
        )

    def group_by_chunk() -> GroupedData:
        chunked_df = segments_df.withColumn(
            "chunk", pmod(xxhash64("doc", "tie", "start"), n_chunks)
        )
        # Both call sites reuse one shuffle; re-aliasing the columns avoids ambiguous references between them.
        return (
            chunked_df.toDF(*chunked_df.columns)
            .repartition(n_chunks, "chunk")
            .groupBy("chunk")
        )

    partial_counts_df = anchor_router.deliver(
        group_by_chunk().applyInArrow(count_anchors, anchor_router.schema)
    )
    shared_anchors_df = chunk_router.deliver(
        partial_counts_df.groupBy("shard").applyInArrow(
            find_shared_anchors, chunk_router.schema
        )
    )
    schema = "doc long, tie long, start long, n_windows long, bytes binary, anchor long, n_occurrences long"
    return (
        group_by_chunk()
        .cogroup(shared_anchors_df.repartition(n_chunks, "shard").groupBy("shard"))
        .applyInArrow(extract_fragments, schema)
    )
