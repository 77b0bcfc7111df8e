"""Shuffling of large numbers of small records by key, in compressed columnar blocks.

A corpus has about as many distinct n-grams as words, so shuffling one row per n-gram would move several times
the size of the text. Instead, each task emits one row of arrays per shard. Shards are equal-width ranges of
uniformly distributed 64-bit keys. With very many shards those arrays would shrink to single records, so a task
splits its records at most ``fan_out`` ways; additional shuffle hops collect each range's blocks and split them further.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from roomtide.llm.arrays import argsort_hashes, find_run_starts

FAN_OUT = 2048

Records = Mapping[str, np.ndarray]


class Codec(NamedTuple):
    """Array codec with delta encoding (``rising``) for mostly ascending values and byte shuffling (``by_byte``) for small ones."""

    dtype: type
    rising: bool = False
    by_byte: bool = True

    def pack(self, values: np.ndarray) -> bytes:
        values = np.ascontiguousarray(values, self.dtype)
        values = np.diff(values, prepend=self.dtype(0)) if self.rising else values
        data = values.view(np.uint8).reshape(-1, values.itemsize)
        return zstandard.compress((data.T if self.by_byte else data).tobytes(), 1)

    def _unpack(self, block: bytes) -> np.ndarray:
        data = np.frombuffer(zstandard.decompress(block), np.uint8)
        data = (
            data.reshape(np.dtype(self.dtype).itemsize, -1).T.ravel()
            if self.by_byte
            else data
        )
        return (
            np.cumsum(data.view(self.dtype)) if self.rising else data.view(self.dtype)
        )

    def unpack(self, blocks: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode the blocks and concatenate their values."""
        return np.concatenate(
            [np.empty(0, self.dtype), *map(self._unpack, blocks.to_pylist())]
        )


CODECS = {
    "key": Codec(np.uint64, rising=True),
    "slot": Codec(np.uint64, rising=True),
    "history": Codec(np.uint64, by_byte=False),
    "suffix": Codec(np.uint64, by_byte=False),
    "count": Codec(np.int64),
    "total": Codec(np.int64),
    "log_backoff": Codec(np.float64, by_byte=False),
    "words": Codec(np.uint64, rising=True),
    "tokens": Codec(np.int32),
    "n_tokens": Codec(np.int64),
}


def decode_blocks(blocks: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    return {
        name: CODECS[name].unpack(blocks[name])
        for name in blocks.column_names
        if name in CODECS
    }


class ShardRouter(NamedTuple):
    """Routes records to shards by key. ``levels`` holds the number of key ranges at each shuffle hop."""

    fields: tuple[str, ...]
    key_of: Callable[[Records], np.ndarray]
    levels: tuple[int, ...]

    @classmethod
    def to(
        cls,
        n_shards: int,
        fan_out: int,
        key_of: Callable[[Records], np.ndarray],
        *fields: str,
    ) -> ShardRouter:
        """Create a router with at least ``n_shards`` shards. Each level divides the next, so that key ranges nest."""
        n_extra_hops = 0
        while n_shards > fan_out:
            n_shards, n_extra_hops = -(-n_shards // fan_out), n_extra_hops + 1
        return cls(
            fields,
            key_of,
            tuple(n_shards * fan_out**hop for hop in range(n_extra_hops + 1)),
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            ["stream long", "shard long", *(f"{name} binary" for name in self.fields)]
        )

    def send(self, records: Records, stream: int = 0, hop: int = 0) -> pa.RecordBatch:
        """Encode the records as one row of blocks per non-empty key range. Different streams are never merged."""
        keys = self.key_of(records)
        order = argsort_hashes(keys)
        shards = ((keys[order] >> 32) * np.uint64(self.levels[hop]) >> 32).view(
            np.int64
        )
        starts = find_run_starts(shards)
        blocks = {
            name: pa.array(
                map(CODECS[name].pack, np.split(records[name][order], starts)[1:]),
                pa.binary(),
            )
            for name in self.fields
        }
        return pa.record_batch(
            {"stream": np.full(len(starts), stream), "shard": shards[starts], **blocks}
        )

    def deliver(self, blocks_df: DataFrame) -> DataFrame:
        """Shuffle the blocks through the remaining hops until ``shard`` holds the final shard id."""
        for hop in range(1, len(self.levels)):
            blocks_df = self._relay(blocks_df, hop)
        return blocks_df

    def _relay(self, blocks_df: DataFrame, hop: int) -> DataFrame:
        def reshard(blocks: pa.Table) -> pa.Table:
            return pa.table(
                self.send(decode_blocks(blocks), blocks["stream"][0].as_py(), hop)
            )

        # Salt each key range into as many groups as it has final shards, so each group holds about one shard of data.
        salt = spark_partition_id() % (self.levels[-1] // self.levels[hop - 1])
        return (
            blocks_df.withColumn("relay", salt)
            .groupBy("stream", "shard", "relay")
            .applyInArrow(reshard, self.schema)
        )
