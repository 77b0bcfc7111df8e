"""Size-bounded Bloom filters for ruling out keys that are absent from a table without shuffling wide rows.

The filter is blocked: all bits for a key are in one 64-bit word (Putze, Sanders and Singler, 2007). Spark can
therefore build it with a plain aggregation, and a lookup takes a single memory read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, xxhash64

from roomtide.llm.arrays import mix64
from roomtide.validation import require_range

MAX_FILTER_BYTES = 32 << 20

_MIN_WORDS = 1024
_BITS_PER_KEY = 6


def _places(hashes: pa.Array, seed: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the filter word index and the bit mask within that word for each key hash."""
    mixed = mix64(hashes.to_numpy().view(np.uint64) + np.uint64(seed))
    bit_positions = mix64(~mixed)[:, None] >> np.arange(
        0, 6 * _BITS_PER_KEY, 6, np.uint64
    ) & np.uint64(63)
    masks = np.bitwise_or.reduce(np.uint64(1) << bit_positions, axis=1)
    return (mixed % np.uint64(n_words)).astype(np.int32), masks.view(np.int64)


def bloom_might_contain(
    df: DataFrame, key: str, seed: int = 0, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Build a Bloom filter on column ``key`` of ``df`` and return a membership predicate on that column name.

    There are no false negatives, even for a null key. The filter uses one word per row, capped at ``max_bytes``;
    beyond that cap the false positive rate rises. Filters with different seeds have independent false positives.
    ``df`` is scanned twice.
    """
    require_range("max_bytes", max_bytes, 8, 1 << 30)
    n_words = min(max(df.count(), _MIN_WORDS), max_bytes // 8)

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_places(batch[0], seed, n_words)), ["word", "bits"]
            )

    key_masks = df.select(xxhash64(key)).mapInArrow(
        compute_bit_masks, "word int, bits long"
    )
    word_masks = key_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(n_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    broadcast_words = df.sparkSession.sparkContext.broadcast(words)

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        word_idx, masks = _places(hashes, seed, n_words)
        return pa.array(broadcast_words.value[word_idx] & masks == masks)

    return might_contain(xxhash64(key))
