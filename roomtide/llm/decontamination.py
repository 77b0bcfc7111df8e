"""Detect benchmark items in documents, even when truncated, lightly edited or punctuated differently.

1. An item's window size is the length of the shortest passage with enough weight to match it, rounded down to
   one of a few sizes. For each size in use, a window slides over every document one word at a time and is
   fingerprinted with a SimHash of its word bigrams.
2. A multi-index over the items' informative windows returns every fingerprint within a Hamming radius. A
   verbatim passage is at distance 0 and is always returned; an edited one is almost always returned.
3. Candidates are verified by the exact weighted fraction of the item's five-word shingles they contain. A
   shingle that occurs in k items has weight 1/k, so an instruction shared by the items does not cause a match.

Words are case-insensitive runs of letters and digits; in scripts without spaces each character is a word.
Documents are never shuffled or joined: the items are broadcast in blocks, and each pass over the documents
processes a bounded number of blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from roomtide.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, batch_slices, mix64
from roomtide.llm.hamming_index import HammingIndex
from roomtide.llm.staging import stage
from roomtide.llm.texts import (
    SLICE_BYTES,
    SLICE_ROWS,
    CodePointBuffer,
    WordSpans,
    quoted_col,
    map_texts,
    find_piece_bounds,
    find_true_runs,
    sanitized_text,
)
from roomtide.validation import require_range

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
HAMMING_RADIUS = 10
# Characters of item text indexed together in one block. The index takes about 100 MB per task.
BLOCK_CHARS = 1 << 20
# Limits the broadcast size. A larger benchmark needs more passes, with the rows materialized between them.
BLOCKS_PER_PASS = 16
MATCHES_TYPE = (
    "array<struct<start: bigint, end: bigint, item_id: bigint, similarity: double>>"
)

# Code point ranges for Thai and Lao, Burmese, Khmer, kana, Han (two ranges), half-width kana and rare Han.
_UNSPACED_SCRIPT_RANGES = (
    range(0x0E00, 0x0F00),
    range(0x1000, 0x10A0),
    range(0x1780, 0x1800),
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
    range(0xF900, 0xFB00),
    range(0xFF66, 0xFFA0),
    range(0x20000, 0x323B0),
)
_WINDOW_GROWTH_FACTOR = 1.25
# Index lookups use large batches of windows and bit counting uses small ones, so each stays in the CPU cache.
_WINDOWS_PER_STEP = 1 << 17
_WINDOWS_PER_COUNT = 1 << 12
# Bytes of text searched with one block's index before the next index is built.
_BYTES_PER_SEARCH = 1 << 23


def _words(texts: Sequence[str]) -> WordSpans:
    characters = CodePointBuffer.of([text.casefold() for text in texts])
    words = WordSpans.of(characters)
    unspaced = {
        chr(point)
        for point in characters.alphabet.tolist()
        if any(point in script for script in _UNSPACED_SCRIPT_RANGES)
    }
    if not unspaced:
        return words
    in_word = words.symbols != 0
    spaced = in_word & ~characters.mapped(unspaced.__contains__, bool)
    same_word = np.pad(spaced[:-1] & spaced[1:], 1)
    starts = np.flatnonzero(in_word & ~same_word[:-1])
    ends = np.flatnonzero(in_word & ~same_word[1:]) + 1
    return WordSpans(
        words.symbols, starts, ends, starts.searchsorted(characters.bounds)
    )


def _build_shingles(
    words: WordSpans, first: int, end: int, item_length: int
) -> list[str]:
    """Return the shingle at each position of the word range. The shingle size is capped at ``item_length``."""
    if first >= end:
        return []
    offset = words.starts[first]
    text = (
        words.symbols[offset : words.ends[end - 1]]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    spans = zip(
        (words.starts[first:end] - offset).tolist(),
        (words.ends[first:end] - offset).tolist(),
    )
    tokens = [text[start:stop] for start, stop in spans]
    return list(
        map(
            " ".join, zip(*(tokens[i:] for i in range(min(item_length, SHINGLE_WORDS))))
        )
    )


def _build_item_shingles(words: WordSpans) -> list[list[str]]:
    return [
        _build_shingles(words, first, end, end - first)
        for first, end in zip(words.bounds, words.bounds[1:])
    ]


def select_index_windows(
    weights: np.ndarray, total_weight: float, min_similarity: float
) -> tuple[int, np.ndarray]:
    """Return an item's window length in shingles and the window offsets to index, given per-position weights.

    Every passage with at least ``min_similarity`` of ``total_weight`` contains a selected window. Windows that
    no such passage needs, such as those inside a shared instruction, are skipped. If the highest-weight shingles
    alone suffice for a match, the windows also fit their longest run, so they are found without the text between.
    """
    threshold = (min_similarity - 1e-9) * total_weight
    cum_weights = np.append(0, weights.cumsum())
    ends = cum_weights.searchsorted(cum_weights + threshold)
    starts = np.flatnonzero(ends < len(cum_weights))
    min_length = (ends[starts] - starts).min()
    is_max_weight = weights == weights.max()
    if weights[is_max_weight].sum() >= threshold:
        min_length = min(
            min_length,
            ceil(
                min_similarity * np.diff(find_true_runs(is_max_weight), axis=0).max()
                - 1e-9
            ),
        )
    size = SHINGLE_WORDS
    while ceil(size * _WINDOW_GROWTH_FACTOR) < min_length + SHINGLE_WORDS:
        size = ceil(size * _WINDOW_GROWTH_FACTOR)
    span = size - SHINGLE_WORDS + 1
    window_weights = cum_weights[span:] - cum_weights[:-span]
    passage_bounds = np.column_stack([starts, ends[starts] - span + 1]).ravel()
    min_window_weight = np.maximum.reduceat(
        np.append(window_weights, 0), passage_bounds
    )[::2].min()
    return span, np.flatnonzero(window_weights >= min_window_weight - 1e-6)


def window_fingerprints(
    hashes: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """For each size, yield the SimHash of every sliding window of that many words, using cumulative bit counts."""
    bigram_hashes = mix64(hashes[:-1] * GOLDEN_GAMMA + hashes[1:])
    counter_dtype = np.min_scalar_type(max(sizes))
    bits = np.zeros((len(hashes), 64), counter_dtype)
    bits[1:] = np.unpackbits(bigram_hashes.view(np.uint8)).reshape(-1, 64)
    # Sum several counters at once by viewing them as 64-bit integers. Overflow cancels out in the differences.
    cum_counts = np.cumsum(bits.view(np.uint64), axis=0)
    for size in sizes:
        if size == 1:
            yield hashes
        else:
            votes = (cum_counts[size - 1 :] - cum_counts[: 1 - size]).view(
                counter_dtype
            )
            yield np.packbits(votes > (size - 1) // 2).view(np.uint64)


def _step_fingerprints(
    hashes: np.ndarray, first: int, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """For each size, return the fingerprints of one batch of windows, starting at word index ``first``."""
    end = min(first + _WINDOWS_PER_STEP, len(hashes))
    chunks = []
    for start, stop in pairwise([*range(first, end, _WINDOWS_PER_COUNT), end]):
        by_size = window_fingerprints(hashes[start : stop + max(sizes) - 1], sizes)
        chunks.append([fingerprints[: stop - start] for fingerprints in by_size])
    return map(np.concatenate, zip(*chunks))


class ItemIndex:
    """An index of the window fingerprints of one block of benchmark items."""

    def __init__(
        self,
        texts: Sequence[str],
        shingle_counts: Mapping[str, int],
        min_similarity: float,
        radius: int,
    ):
        words = _words(texts)
        self.min_similarity = min_similarity
        self.lengths = np.diff(words.bounds)
        item_shingles = _build_item_shingles(words)
        by_size = defaultdict(dict)
        self.weights = [
            {shingle: 1 / shingle_counts.get(shingle, 1) for shingle in shingles}
            for shingles in item_shingles
        ]
        for item in np.flatnonzero(self.lengths):
            position_weights = np.array(
                [self.weights[item][shingle] for shingle in item_shingles[item]]
            )
            span, offsets = select_index_windows(
                position_weights, sum(self.weights[item].values()), min_similarity
            )
            by_size[span - 1 + min(int(self.lengths[item]), SHINGLE_WORDS)][
                item
            ] = offsets

        self.sizes, self.indexes = list(by_size), []
        for size, fingerprints in zip(
            self.sizes, window_fingerprints(words.hashes(), self.sizes)
        ):
            items = np.repeat(
                list(by_size[size]), list(map(len, by_size[size].values()))
            )
            offsets = np.concatenate(list(by_size[size].values()))
            # A single-shingle item can only match verbatim.
            search_radius = radius if self.lengths[items].max() > SHINGLE_WORDS else 0
            self.indexes.append(
                (
                    HammingIndex(
                        fingerprints[words.bounds[items] + offsets], search_radius
                    ),
                    items,
                    offsets,
                )
            )

    def _candidates(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (text index, item index, implied start word of the item) for each window near an indexed one."""
        candidates = set()
        for start in range(0, len(hashes), _WINDOWS_PER_STEP) if self.sizes else ():
            windows = _step_fingerprints(hashes, start, self.sizes)
            for size, fingerprints, (index, items, offsets) in zip(
                self.sizes, windows, self.indexes
            ):
                for window_idx, entry_idx in index.search(fingerprints):
                    first = start + window_idx
                    text_idx = bounds.searchsorted(first, "right") - 1
                    hits = np.stack(
                        [text_idx, items[entry_idx], first - offsets[entry_idx]], axis=1
                    )
                    candidates.update(
                        map(tuple, hits[first + size <= bounds[text_idx + 1]].tolist())
                    )
        return candidates

    def _places(self, hashes: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
        """Merge overlapping candidates into regions to verify: [text index, item index, first word, end word]."""
        regions: list[list[int]] = []
        for text_idx, item, item_start in sorted(self._candidates(hashes, bounds)):
            # Pad both ends, since inserted words can make the match longer than the item.
            padding = ceil(self.lengths[item] * (1 - self.min_similarity))
            first = max(item_start - padding, bounds[text_idx])
            end = min(item_start + self.lengths[item] + padding, bounds[text_idx + 1])
            if (
                regions
                and regions[-1][:2] == [text_idx, item]
                and first < regions[-1][3]
            ):
                regions[-1][3] = end
            else:
                regions.append([text_idx, item, first, end])
        return regions

    def matches(self, texts: Sequence[str]) -> list[tuple[int, int, float, int, int]]:
        """Return each match's text index, item index, similarity and the code point span of its shared shingles."""
        if len(texts) == 1 and len(piece_bounds := find_piece_bounds(texts[0])) > 2:
            return list(self._matches_in_pieces(texts[0], piece_bounds))
        words = _words(texts)
        return self._verified(texts, words, self._places(words.hashes(), words.bounds))

    def _matches_in_pieces(
        self, text: str, piece_bounds: list[int]
    ) -> Iterator[tuple[int, int, float, int, int]]:
        """Search a long text in pieces, keeping only its word hashes. Pieces with candidates are tokenized again."""
        hashes = [
            _words([text[start:end]]).hashes() for start, end in pairwise(piece_bounds)
        ]
        word_offsets = sizes_to_offsets(list(map(len, hashes)))
        hashes = np.concatenate(hashes)
        by_range = defaultdict(list)
        for _, item, first, end in self._places(hashes, word_offsets[[0, -1]]):
            lo = word_offsets.searchsorted(first, "right") - 1
            hi = word_offsets.searchsorted(end)
            by_range[piece_bounds[lo], piece_bounds[hi]].append(
                (item, first - word_offsets[lo], end - word_offsets[lo])
            )
        for (offset, stop), candidates in by_range.items():
            excerpt = [text[offset:stop]]
            words = _words(excerpt)
            # Clamp the end, since a word split across pieces was counted twice.
            regions = [
                [0, item, first, min(end, words.bounds[1])]
                for item, first, end in candidates
            ]
            for *match, start, end in self._verified(excerpt, words, regions):
                yield *match, offset + start, offset + end

    def _verified(
        self, texts: Sequence[str], words: WordSpans, regions: list[list[int]]
    ) -> list[tuple]:
        verified = []
        for text_idx, item, first, end in regions:
            weights, shingles = self.weights[item], _build_shingles(
                words, first, end, self.lengths[item]
            )
            shingle_set = set(shingles)
            matched_weight = sum(
                weight for shingle, weight in weights.items() if shingle in shingle_set
            )
            similarity = round(matched_weight / sum(weights.values()), 12)
            if similarity >= self.min_similarity:
                positions = [
                    i for i, shingle in enumerate(shingles) if shingle in weights
                ]
                span = (
                    words.starts[first + positions[0]],
                    words.ends[end - len(shingles) + positions[-1]],
                )
                verified.append((text_idx, item, similarity, *span))
        return _to_original_offsets(texts, verified)


def _to_original_offsets(texts: Sequence[str], matches: list[tuple]) -> list[tuple]:
    """Map spans in the concatenated, case-folded texts back to each text. Case folding can expand a character."""
    if not matches:
        return []
    text_offsets = np.cumsum(
        [0, *(len(text.casefold()) + 1 for text in texts[: matches[-1][0]])]
    )
    folded_ends = {
        text_idx: np.cumsum(
            CodePointBuffer.of([texts[text_idx]]).mapped(
                lambda char: len(char.casefold()), np.int64
            )
        )
        for text_idx in {match[0] for match in matches}
    }
    remapped = []
    for text_idx, item, similarity, start, end in matches:
        first, last = np.searchsorted(
            folded_ends[text_idx], np.array([start + 1, end]) - text_offsets[text_idx]
        ).tolist()
        remapped.append((text_idx, item, similarity, first, last + 1))
    return remapped


class ItemBlock(NamedTuple):
    """A block of items (``item_id``, ``text``) and the ``count`` of each ``shingle`` they share with any item."""

    items: pa.Table
    shared: pa.Table


class BlockSearcher:
    """Searches texts against each item block in turn, keeping only one block's index in memory at a time."""

    def __init__(self, blocks: Broadcast, min_similarity: float, radius: int):
        self.blocks = blocks
        self.min_similarity = min_similarity
        self.radius = radius
        self.held: dict[int, ItemIndex] = {}

    def _indexed(self, block_idx: int) -> ItemIndex:
        if block_idx not in self.held:
            self.held.clear()
            items, shared = self.blocks.value[block_idx]
            shingle_counts = dict(
                zip(shared["shingle"].to_pylist(), shared["count"].to_pylist())
            )
            self.held[block_idx] = ItemIndex(
                items["text"].to_pylist(),
                shingle_counts,
                self.min_similarity,
                self.radius,
            )
        return self.held[block_idx]

    def __call__(self, texts: list[str]) -> list[list[list[tuple]]]:
        matches: list[list[tuple]] = [[] for _ in texts]
        batches = list(
            batch_slices(
                np.array([len(text) for text in texts]), SLICE_BYTES, SLICE_ROWS
            )
        )
        for block_idx, block in enumerate(self.blocks.value):
            item_ids = block.items["item_id"].to_pylist()
            for batch in batches:
                for text_idx, item, similarity, start, end in self._indexed(
                    block_idx
                ).matches(texts[batch]):
                    matches[batch.start + text_idx].append(
                        (start, end, item_ids[item], similarity)
                    )
        return [matches]


class StagedBenchmark:
    """Deduplicated benchmark items, hash-partitioned into blocks, with shingle counts over the whole benchmark."""

    def __init__(self, benchmark: DataFrame, block_chars: int):
        df = benchmark.select(
            col("item_id").cast("long"), sanitized_text().alias("text")
        ).distinct()
        self.items = stage(
            map_texts(
                df,
                lambda texts: [_build_item_shingles(_words(texts))],
                "shingles array<string>",
                df.columns,
            )
        )
        self.shared = stage(
            self._shingles_of(self.items).groupBy("shingle").count().filter("count > 1")
        )
        self.n_blocks = (
            self.items.agg(F.sum(length("text"))).first()[0] or 0
        ) // block_chars + 1

    @staticmethod
    def _shingles_of(items: DataFrame) -> DataFrame:
        return items.select(explode(array_distinct("shingles")).alias("shingle"))

    def block(self, block_idx: int) -> ItemBlock:
        in_block = pmod(xxhash64("item_id", "text"), self.n_blocks) == block_idx
        items = self.items.filter(in_block & (F.size("shingles") > 0))
        shared = self.shared.join(self._shingles_of(items), "shingle", "left_semi")
        return ItemBlock(items.select("item_id", "text").toArrow(), shared.toArrow())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = HAMMING_RADIUS,
    block_chars: int = BLOCK_CHARS,
    blocks_per_pass: int = BLOCKS_PER_PASS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``contaminated``, the highest ``similarity`` (0 if nothing matches) and all ``matches`` for each row.

    Each match has ``start`` and ``end`` in code points, ``item_id`` and ``similarity``, and matches are sorted by
    those fields. Each row is checked independently on its full text, even if its id is null or duplicated; a null
    or empty text is clean. Benchmark rows are deduplicated, and an item with a null id matches like any other. An
    item of fewer than five words is a single shingle, so it matches wherever its words appear consecutively; an
    item with no words matches nothing. If the benchmark is empty, every row is clean. Results do not depend on
    ``block_chars`` or ``blocks_per_pass``.
    """
    require_range("min_similarity", min_similarity, 0.01, 1)
    require_range("radius", radius, 0, 15)
    require_range("blocks_per_pass", blocks_per_pass, 1, 256)
    result_cols = {
        "contaminated": F.size("matches") > 0,
        "similarity": coalesce(array_max("matches.similarity"), lit(0.0)),
        "matches": sort_array("matches"),
    }
    passthrough_cols = {
        f"own{i}": name
        for i, name in enumerate(keep)
        if name.lower() not in result_cols
    }
    df = docs.select(
        *(quoted_col(name).alias(alias) for alias, name in passthrough_cols.items()),
        sanitized_text().alias("text"),
        array().cast(MATCHES_TYPE).alias("matches"),
    )

    staged = StagedBenchmark(benchmark, block_chars)
    pending = range(staged.n_blocks)
    while pending:
        current, pending = pending[:blocks_per_pass], pending[blocks_per_pass:]
        blocks = docs.sparkSession.sparkContext.broadcast(
            [staged.block(block_idx) for block_idx in current]
        )
        retained_cols = (
            [*passthrough_cols, "matches", "text"]
            if pending
            else [*passthrough_cols, "matches"]
        )
        searcher = BlockSearcher(blocks, min_similarity, radius)
        df = map_texts(
            df,
            searcher,
            f"found {MATCHES_TYPE}",
            retained_cols,
            _BYTES_PER_SEARCH,
            None,
        )
        df = df.withColumn("matches", concat("matches", "found")).drop("found")
        if pending:
            df = stage(df)
            blocks.destroy()
    return df.select(*passthrough_cols, *result_cols.values()).toDF(
        *passthrough_cols.values(), *result_cols
    )
