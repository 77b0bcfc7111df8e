"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with SplitMix64. Results are identical on every machine."""
    values = values + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def add_counts(
    *counted: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``value_counts`` results, summing the counts for each value."""
    values, counts = map(np.concatenate, zip(*counted))
    order = np.argsort(values, kind="stable")
    starts = find_run_starts(values[order])
    return values[order[starts]], np.add.reduceat(counts[order], starts)


def argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of uniformly distributed unsigned keys, several times faster than ``np.argsort``.

    The low bits of each key are replaced with its index, so a plain sort does nearly all the work.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    approx_order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    return approx_order[np.argsort(keys[approx_order], kind="stable")]


def dense_rank_hashes(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based, ascending dense rank of each key. Keys should be uniformly distributed."""
    order = argsort_hashes(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = sizes_to_group_ids(
        np.diff(find_run_starts(keys[order]), append=len(keys))
    )
    return ranks


def batch_slices(
    sizes: np.ndarray, max_total: int, max_items: int | None = None
) -> Iterator[slice]:
    """Split a sequence into slices with a total size of at most ``max_total``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_total, "right")) - 1,
            start + 1,
        )
        stop = min(stop, start + max_items) if max_items else stop
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the size of each list."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def flatten_list_array(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy(zero_copy_only=False)


def to_binary_array(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow binary or string array from a byte buffer and value offsets."""
    return pa.Array.from_buffers(
        arrow_type,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of an Arrow string or binary array."""
    compacted = pa.concat_arrays([values])
    offsets = sizes_to_offsets(pc.binary_length(compacted).to_numpy())
    return (
        np.frombuffer(compacted.buffers()[2] or b"", np.uint8)[: offsets[-1]],
        offsets,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
