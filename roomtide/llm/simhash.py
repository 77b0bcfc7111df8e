"""Near-duplicate detection with SimHash and the pigeonring principle (Qin and Xiao, 2018).

A fingerprint's m segments are treated as a ring. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of k consecutive segments differs in at most k*d/m bits. The index keys
cover the prefix of such a chain, the rest of the chain prunes the candidates, and the full Hamming distance
verifies each match. The search has no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    posexplode,
    struct,
    unhex,
)
from xxhash import xxh64_intdigest

from roomtide.llm.arrays import sizes_to_group_ids, batch_slices, concat_ranges
from roomtide.llm.components import (
    connected_components,
    min_node_per_group,
    find_component_roots,
)
from roomtide.llm.sieve import MAX_FILTER_BYTES, bloom_might_contain
from roomtide.llm.staging import stage
from roomtide.llm.texts import map_texts
from roomtide.llm.tiles import compare_within_buckets
from roomtide.operators.grouping import top_n_per_group
from roomtide.validation import require_range

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 512

# Matches the seed of Spark's xxhash64, so fingerprints can be reproduced in SQL.
_SEED = 42
# At distance 4, this gives 25 keys of about 26 bits, or a few hundred rows per bucket for ten billion fingerprints.
_HALVES_PER_KEY = 4
# Small enough that the shingle counts for one batch fit in 16 bits.
_BYTES_PER_STEP = 1 << 16
_PAIRS_PER_STEP = 1 << 20
_WHITESPACE_PATTERN = re.compile(rb"\s")


def _iter_shingle_batches(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield each shingle once, in batches, without holding all the words of a long text in memory."""
    start, words, is_short = 0, [], True
    while start < len(text):
        delimiter = _WHITESPACE_PATTERN.search(text, start + _BYTES_PER_STEP)
        end = delimiter.end() if delimiter else len(text)
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].lower().split()
        )
        yield zip(*(words[offset:] for offset in range(shingle_words)))
        start = end
        is_short = is_short and len(words) < shingle_words
    if words and is_short:
        yield [words]


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the text's SimHash as a signed 64-bit integer: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text shorter than a shingle is treated as a
    single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_batches(text.encode(), shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


class SegmentMasks:
    """Bit masks for the ``max_distance`` + 1 segments of a fingerprint, each split into two halves."""

    def __init__(self, max_distance: int):
        self.size = max_distance + 1
        bit_offsets = [
            64 * half // (2 * self.size) for half in range(2 * self.size + 1)
        ]
        self.halves = [
            (1 << high) - (1 << low) for low, high in zip(bit_offsets, bit_offsets[1:])
        ]
        self.budgets = [
            length * max_distance // self.size for length in range(1, self.size + 1)
        ]

    def _from(self, start: int) -> list[int]:
        return self.halves[2 * start :] + self.halves[: 2 * start]

    def chains(self) -> np.ndarray:
        """Return chain masks, where entry (k, s) covers k + 1 segments from segment s. The last row covers all 64 bits."""
        return np.array(
            [list(accumulate(self._from(start)))[1::2] for start in range(self.size)],
            np.uint64,
        ).T

    def key_masks(self, start: int) -> list[int]:
        """Return one index key mask per possible set of first matching halves in a chain within its distance budgets."""
        halves = self._from(start)

        def generate_masks(
            half_idx: int, n_mismatches: int, mask: int
        ) -> Iterator[int]:
            if half_idx - n_mismatches == min(_HALVES_PER_KEY, self.size + 1):
                yield mask
                return
            yield from generate_masks(
                half_idx + 1, n_mismatches, mask | halves[half_idx]
            )
            if n_mismatches < self.budgets[half_idx // 2]:
                yield from generate_masks(half_idx + 1, n_mismatches + 1, mask)

        return list(generate_masks(0, 0, 0))


def _build_spanning_forest(
    ring: SegmentMasks, rows: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Return the edges of a forest with the same connected components as the matching pairs in these tiles."""
    nodes, start, side = (rows[name].to_numpy() for name in ("node", "start", "side"))
    row_idx = np.arange(len(nodes))
    tile_ids = sizes_to_group_ids(np.diff(bounds))
    right_starts = bounds[:-1] + np.bincount(
        tile_ids[side < 0], minlength=len(bounds) - 1
    )
    first_candidate = np.where(side < 0, right_starts[tile_ids], row_idx + 1)
    n_candidates = np.where(side > 0, 0, bounds[tile_ids + 1] - first_candidate)

    roots = row_idx
    for part in batch_slices(n_candidates, _PAIRS_PER_STEP):
        left = np.repeat(row_idx[part], n_candidates[part])
        right = concat_ranges(first_candidate[part], n_candidates[part])
        diff_bits = (nodes[left] ^ nodes[right]).view(np.uint64)
        # The longest chain spans the whole ring, so the last iteration checks the full Hamming distance.
        for chain, budget in zip(ring.chains(), ring.budgets):
            within_budget = np.bitwise_count(diff_bits & chain[start[left]]) <= budget
            left = left[within_budget]
            right = right[within_budget]
            diff_bits = diff_bits[within_budget]
        roots = find_component_roots(len(nodes), roots[left], roots[right])[roots]
    min_nodes = min_node_per_group(nodes, roots)
    return pa.record_batch({"node": nodes, "other": min_nodes}).filter(
        nodes != min_nodes
    )


def _explode_index_keys(ring: SegmentMasks) -> Column:
    keys = [
        struct(
            lit(start).alias("start"),
            lit(int(np.uint64(mask).view(np.int64))).cast("long").alias("mask"),
        )
        for start in range(ring.size)
        for mask in ring.key_masks(start)
    ]
    return posexplode(array(*keys)).alias("key_no", "key")


def group_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add a ``root`` column identifying the connected component of each distinct fingerprint in ``node``."""
    require_range("max_distance", max_distance, 0, 15)
    ring = SegmentMasks(max_distance)
    entries = nodes.select("node", _explode_index_keys(ring)).select(
        "node",
        "key_no",
        "key.start",
        col("node").bitwiseAND(col("key.mask")).alias("bits"),
    )
    compare = partial(_build_spanning_forest, ring)
    edges = stage(
        compare_within_buckets(
            entries, ["key_no", "bits"], block_rows, compare, "node long, other long"
        )
    )
    return nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, keep: Sequence[str]
) -> DataFrame:
    require_range("shingle_words", shingle_words, 1, 64)
    return map_texts(
        docs,
        lambda texts: [[fingerprint(text, shingle_words) for text in texts]],
        "node long",
        keep,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are deduplicated before the search. Texts with no words are duplicates of each other. Rows with
    a null id are matched like any other; a component whose ids are all null has a null ``component_id``.
    """
    fingerprints = stage(_compute_fingerprints(docs, shingle_words, ["doc_id"]))
    distinct = stage(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    grouped = stage(group_fingerprints(distinct, max_distance))
    components = grouped.join(
        stage(grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))),
        "root",
    )
    return fingerprints.join(components, "node").select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    sieve_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Keep exactly one full row, the one with the smallest id, per group from ``find_near_duplicate_groups``.

    Null ids sort last, ties are broken by a digest of the id and text, and one copy of a duplicated row is kept.
    Survivors are selected using digests rather than full rows. Two Bloom filters of at most ``sieve_bytes`` each
    then identify the documents that are definitely kept or definitely dropped. Only the remaining rows are
    shuffled for an exact lookup, so the filter size never affects the result.
    """
    digest = unhex(
        md5(concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text"))
    )
    rows = docs.select(
        "doc_id", "text", digest.alias("digest"), struct("*").alias("row")
    )
    order_by = [col("doc_id").asc_nulls_last(), "digest"]
    fingerprints = stage(
        _compute_fingerprints(rows, shingle_words, ["doc_id", "digest"])
    )
    distinct = stage(
        top_n_per_group(fingerprints, ["node"], order_by, 1).drop("rank_no")
    )
    survivors = top_n_per_group(
        group_fingerprints(distinct, max_distance), ["root"], order_by, 1
    )
    survivor_digests = survivors.select("digest", lit(True).alias("wins"))
    digest_status = stage(
        fingerprints.groupBy("digest").count().join(survivor_digests, "digest", "left")
    )
    maybe_duplicate = bloom_might_contain(
        digest_status.filter(col("wins").isNull() | (col("count") > 1)),
        "digest",
        0,
        sieve_bytes,
    )
    definite_survivors = rows.filter(~maybe_duplicate).select("row.*")
    flagged_survivors = stage(
        digest_status.filter(col("wins") & maybe_duplicate).select("digest")
    )
    if flagged_survivors.isEmpty():
        return definite_survivors
    candidates = rows.drop("text").filter(
        maybe_duplicate
        & bloom_might_contain(flagged_survivors, "digest", 1, sieve_bytes)
    )
    matched = candidates.join(flagged_survivors, "digest", "left_semi")
    return definite_survivors.union(
        top_n_per_group(matched, ["digest"], ["doc_id"], 1).select("row.*")
    )
