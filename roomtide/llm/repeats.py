"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

A window is a fixed-length byte substring of one text. A suffix array over the whole corpus would not fit in a
single task, so windows are bucketed by anchor and a separate suffix array is built for each bucket. Equal
windows are adjacent in that array, and all but the earliest are duplicates.

Buckets can be skewed by copies of a passage or by a common phrase that appears in many contexts. Copies are
deduplicated before the shuffle, and the remaining rows are rebucketed by longer anchors, and finally by whole
windows. Fragments are also deduplicated within each bucket, and a fragment whose window hashes are all unique
skips the sort. Hashes are only used for routing; duplicates are always confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from roomtide.llm.anchors import AnchorSelector, find_shared_fragments
from roomtide.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_binary_array,
    batch_slices,
    concat_ranges,
    find_run_starts,
)
from roomtide.llm.blocks import FAN_OUT
from roomtide.llm.staging import stage
from roomtide.llm.suffix_array import suffix_arrays
from roomtide.llm.texts import quoted_col, find_true_runs, slice_text_batches
from roomtide.llm.tiles import rebatch_by_tile
from roomtide.operators.grouping import top_n_per_group
from roomtide.validation import require_range

WINDOW_BYTES = 100

# Sort key that determines which occurrence of a window is the earliest.
_POSITION_COLUMNS = ["doc", "tie", "start"]
_RESULT_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept binary"
_BYTES_PER_SORT, _BYTES_PER_CUT = 1 << 20, 1 << 23
_BYTES_PER_SEARCH = 1 << 24


class SizeLimits(NamedTuple):
    """Size limits for units of work. These tune performance and do not affect results."""

    stretch_windows: int = 1 << 18
    chunk_bytes: int = 1 << 23
    bucket_fragments: int = 32
    fan_out: int = FAN_OUT


def _split_into_chunks(
    texts: DataFrame, window_bytes: int, stretch_windows: int
) -> DataFrame:
    """Split texts into overlapping chunks so that each window falls in exactly one chunk."""
    last_start = length("text").cast("long") - window_bytes
    starts = explode(sequence(lit(0), last_start, lit(stretch_windows))).alias("start")
    return (
        texts.filter(last_start >= 0)
        .select("doc", "tie", "text", starts)
        .select(
            *_POSITION_COLUMNS,
            least(last_start + 1 - col("start"), lit(stretch_windows)).alias(
                "n_windows"
            ),
            substring(
                "text", col("start") + 1, stretch_windows + window_bytes - 1
            ).alias("bytes"),
        )
    )


def find_repeated_windows(
    data: np.ndarray, bucket_sizes: np.ndarray, starts: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Return the offsets in ``starts`` whose window duplicates one at an earlier such offset in the same bucket."""
    is_start = np.zeros(len(data), bool)
    is_start[starts] = True
    suffixes = suffix_arrays(data, bucket_sizes)
    sorted_starts = suffixes[is_start[suffixes]]
    windows = (
        sliding_window_view(data, window_bytes)[sorted_starts]
        .view(f"V{window_bytes}")
        .ravel()
    )
    group_starts = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
    earliest = np.minimum.reduceat(sorted_starts, group_starts).repeat(
        np.diff(group_starts, append=len(sorted_starts))
    )
    return sorted_starts[sorted_starts > earliest]


def _flag_duplicate_fragments(fragments: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the fragments that are byte-identical to an earlier fragment."""
    codes = fragments["bytes"].dictionary_encode().indices.to_numpy()
    return np.unique(codes, return_index=True)[1][codes] < np.arange(len(codes))


def _may_share_a_window(fragments: pa.RecordBatch, window_bytes: int) -> np.ndarray:
    """Flag fragments with a window whose hash of anchor, prefix and suffix collides with another window's."""
    (data, offsets), n_windows = (
        flatten_binary_array(fragments["bytes"]),
        fragments["n_windows"].to_numpy(),
    )
    starts = concat_ranges(offsets[:-1], n_windows)
    word_bytes = min(1 << window_bytes.bit_length() - 1, 8)
    words = np.ndarray(len(data) - word_bytes + 1, f"u{word_bytes}", data, strides=(1,))
    keys = fragments["anchor"].to_numpy().view(np.uint64).repeat(n_windows)
    for offset in (0, window_bytes - word_bytes):
        keys = (keys ^ keys >> 32 ^ words[starts + offset]) * GOLDEN_GAMMA
    # Pack the fragment index into the low bits of each key, so a plain sort identifies the colliding fragments.
    index_mask = np.uint64((1 << len(fragments).bit_length()) - 1)
    sorted_keys = np.sort(
        keys & ~index_mask
        | np.arange(len(fragments), dtype=np.uint64).repeat(n_windows)
    )
    collides = sorted_keys[1:] ^ sorted_keys[:-1] <= index_mask
    is_candidate = np.zeros(len(fragments), bool)
    is_candidate[sorted_keys[1:][collides] & index_mask] = is_candidate[
        sorted_keys[:-1][collides] & index_mask
    ] = True
    return is_candidate


def _prefilter_fragments(
    window_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, ...]]:
    """Yield the window runs of duplicate fragments and the candidates to sort, in batches of complete buckets."""
    buffered, n_bytes = [], 0
    for batch, _ in rebatch_by_tile(batches, ["anchor"]):
        is_duplicate = _flag_duplicate_fragments(batch)
        duplicates = batch.select([*_POSITION_COLUMNS, "n_windows"]).filter(
            is_duplicate
        )
        distinct = batch.filter(~is_duplicate)
        buffered.append(
            (duplicates, distinct.filter(_may_share_a_window(distinct, window_bytes)))
        )
        n_bytes += sum(part.nbytes for part in buffered[-1])
        if n_bytes >= _BYTES_PER_SEARCH:
            yield tuple(map(pa.concat_batches, zip(*buffered)))
            buffered, n_bytes = [], 0
    if buffered:
        yield tuple(map(pa.concat_batches, zip(*buffered)))


def _sort_by_bucket_size(
    fragments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the fragments sorted by bucket size and the bucket offsets. Batching similar sizes avoids stragglers."""
    sizes = np.diff(
        find_run_starts(fragments["anchor"].to_numpy()), append=len(fragments)
    )
    return fragments.take(sizes.repeat(sizes).argsort(kind="stable")), sizes_to_offsets(
        np.sort(sizes)
    )


def _search_buckets(
    window_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for duplicates, candidates in _prefilter_fragments(window_bytes, batches):
        yield duplicates
        if not len(candidates):
            continue
        batch, bucket_offsets = _sort_by_bucket_size(candidates)
        data, offsets = flatten_binary_array(batch["bytes"])
        n_windows = batch["n_windows"].to_numpy()
        bucket_sizes = np.diff(offsets[bucket_offsets])
        is_repeated = np.zeros(len(data), bool)
        for bucket_slice in batch_slices(bucket_sizes, _BYTES_PER_SORT):
            row_slice = slice(
                bucket_offsets[bucket_slice.start], bucket_offsets[bucket_slice.stop]
            )
            lo = offsets[row_slice.start]
            hi = offsets[row_slice.stop]
            starts = concat_ranges(offsets[row_slice] - lo, n_windows[row_slice])
            is_repeated[
                lo
                + find_repeated_windows(
                    data[lo:hi], bucket_sizes[bucket_slice], starts, window_bytes
                )
            ] = True
        starts, ends = find_true_runs(is_repeated)
        fragment_idx = offsets.searchsorted(starts, "right") - 1
        doc, tie, start = (
            batch[name].to_numpy()[fragment_idx] for name in _POSITION_COLUMNS
        )
        yield pa.record_batch(
            [doc, tie, start + starts - offsets[fragment_idx], ends - starts],
            [*_POSITION_COLUMNS, "n_windows"],
        )


def _find_repeated_runs(
    text_chunks: DataFrame, window_bytes: int, limits: SizeLimits
) -> Iterator[DataFrame]:
    """Yield DataFrames of runs (``n_windows`` windows from ``start``) that together cover all repeated windows."""
    run_columns = [*_POSITION_COLUMNS, "n_windows"]
    parallelism = text_chunks.sparkSession.sparkContext.defaultParallelism
    for anchor_bytes in (
        window_bytes // 3 + 1,
        window_bytes - window_bytes // 6,
        window_bytes,
        None,
    ):
        earliest = stage(
            top_n_per_group(text_chunks, ["bytes"], _POSITION_COLUMNS, 1).select(
                *run_columns, "bytes"
            )
        )
        yield text_chunks.select(*run_columns).join(
            earliest.select(*_POSITION_COLUMNS), _POSITION_COLUMNS, "left_anti"
        )
        (n_bytes,) = earliest.agg(F.sum(col("n_windows") + window_bytes)).first()
        if not (n_bytes and anchor_bytes):
            return
        n_chunks = max(n_bytes // limits.chunk_bytes + 1, parallelism)
        fragments = stage(
            find_shared_fragments(
                earliest,
                AnchorSelector(window_bytes, anchor_bytes),
                n_chunks,
                limits.fan_out,
            )
        )
        is_skewed = col("n_occurrences") > limits.bucket_fragments
        yield stage(
            fragments.filter(~is_skewed)
            .repartition(max(n_chunks // 4, parallelism), "anchor")
            .sortWithinPartitions("anchor", *_POSITION_COLUMNS)
            .mapInArrow(
                partial(_search_buckets, window_bytes),
                "doc long, tie long, start long, n_windows long",
            )
        )
        text_chunks = fragments.filter(is_skewed)


def _remove_covered_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge the sorted ``covered`` spans into maximal ``removed`` spans and put the rest of ``text`` in ``kept``."""
    for batch in slice_text_batches(batches, _BYTES_PER_CUT, None):
        (data, offsets), covered = flatten_binary_array(batch["text"]), batch["covered"]
        text_idx = covered.value_parent_indices().to_numpy()
        starts, ends = (
            offsets[text_idx] + covered.flatten().field(name).to_numpy()
            for name in ("start", "end")
        )
        max_ends = np.maximum.accumulate(ends)
        is_new_span = np.ones(len(text_idx), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
        text_idx, starts, ends = (
            text_idx[is_new_span],
            starts[is_new_span],
            max_ends[np.roll(is_new_span, -1)],
        )

        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = (np.arange(len(edges) - 1) % 2 == 0).repeat(np.diff(edges))
        n_spans = np.bincount(text_idx, minlength=len(batch))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
        )
        kept_bytes = to_binary_array(
            data[keep_mask],
            offsets - sizes_to_offsets(ends - starts)[sizes_to_offsets(n_spans)],
        )
        passthrough = batch.drop_columns(["text", "covered"])
        yield passthrough.append_column(
            "removed", to_list_array(spans, n_spans)
        ).append_column("kept", kept_bytes)


def remove_repeated_spans(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    limits: SizeLimits = SizeLimits(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's maximal repeated byte spans (``start``, ``end``) as ``removed`` and the rest as ``kept``.

    A byte is removed if a window covering it also occurs earlier, either in a document with a smaller id or
    earlier in the same document. Windows may overlap, never cross documents, and are matched against the original
    input. Texts are compared as bytes, so a span may end inside a multi-byte character. Null texts and texts
    shorter than a window have nothing removed. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and all receive the same result.
    """
    require_range("window_bytes", window_bytes, 2, 1 << 12)
    passthrough_cols = {
        f"own{i}": name
        for i, name in enumerate(keep)
        if name.lower() not in ("removed", "kept")
    }
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = docs.select(
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc"),
        xxhash64(text).alias("tie"),
        text.alias("text"),
        *(quoted_col(name).alias(alias) for alias, name in passthrough_cols.items()),
    )
    runs = _find_repeated_runs(
        _split_into_chunks(texts, window_bytes, limits.stretch_windows),
        window_bytes,
        limits,
    )
    span = struct(
        "start", (col("start") + col("n_windows") + window_bytes - 1).alias("end")
    )
    covered = (
        reduce(DataFrame.union, runs)
        .groupBy("doc", "tie")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    joined = texts.join(stage(covered), ["doc", "tie"], "left").select(
        *passthrough_cols, "text", coalesce("spans", array()).alias("covered")
    )
    schema = ", ".join(
        filter(None, [joined.select(*passthrough_cols).schema.toDDL(), _RESULT_SCHEMA])
    )
    return joined.mapInArrow(_remove_covered_spans, schema).toDF(
        *passthrough_cols.values(), "removed", "kept"
    )
