"""Token alignment between two tokenizers, used to transfer labels or logits from one to the other.

Tokenizer A is a byte-level BPE and tokenizer B is a SentencePiece model. A text is split into groups at the byte
offsets where both tokenizers end a token, and every A token in a group is linked to every B token in that group.

Within a task, processing stays in Arrow: id lists are flattened along with their parent indices, segmented
cumulative sums give each token's end offset, and an Acero hash join on (document, end) finds the group boundaries.
Each task pre-aggregates its pair counts with ``Table.group_by``, and Spark merges the partial counts. Texts are never
shuffled, and links are counted by id, so the cost of a huge group of one repeated token is linear in its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from roomtide.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    batch_slices,
)
from roomtide.llm.piece_encoder import PieceEncoder
from roomtide.llm.staging import stage
from roomtide.llm.texts import slice_text_batches, sanitized_text
from roomtide.llm.tokenization import TextEncoder, WordEncoder

# Broadcasting this many id pairs takes about 100 MB. Larger tables use a shuffle join.
MAX_BROADCAST_PAIRS = 2_000_000

_ALIGNMENT_SCHEMA = """
    doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,
    links array<struct<a_id: int, b_id: int, n: bigint>>
"""
# Encode in large batches to minimize word cache misses, but align in small batches so that the hash tables
# fit in the CPU cache.
_BYTES_PER_ENCODING = 1 << 22
_TOKENS_PER_STEP = 1 << 16
_PAIRS_PER_PARTIAL_COUNT = 1 << 20


class _TokenizerSide:
    """One tokenizer, with lookup tables for each id's decoded bytes and serialized forms (mid-group and group-final)."""

    def __init__(self, encoder: WordEncoder, group_terminator: str):
        self.encoder = encoder
        self.spellings = encoder.spellings()
        self.lengths = pc.binary_length(self.spellings)
        self.written = pa.array(
            f"{id_}{sep}"
            for id_ in range(len(self.spellings))
            for sep in (",", group_terminator)
        )

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.BooleanArray]:
        """Return each text's token ids and whether they decode back to exactly that text."""
        ids, offsets = self.encoder.encode(texts)
        tokens = to_list_array(ids.view(np.int32), np.diff(offsets))
        decoded, byte_offsets = flatten_binary_array(self.spellings.take(tokens.values))
        return tokens, pc.equal(
            to_binary_array(decoded, byte_offsets[offsets]), texts.cast(pa.binary())
        )

    def flatten(self, tokens: pa.ListArray) -> pa.Table:
        """Return one row per token: ``doc``, ``id``, ``end`` (byte offset in its text) and ``place`` (row index)."""
        ids = pc.list_flatten(tokens)
        doc_indices = pc.list_parent_indices(tokens).cast(pa.int32())
        byte_offsets = _prefix_sums(self.lengths.take(ids))
        text_starts = byte_offsets.take(_prefix_sums(pc.list_value_length(tokens)))
        ends = pc.subtract(byte_offsets[1:], text_starts.take(doc_indices))
        return pa.table(
            {
                "doc": doc_indices,
                "id": ids,
                "end": ends,
                "place": np.arange(len(ids), dtype=np.int32),
            }
        )

    def write(self, ids: pa.ChunkedArray, group_offsets: np.ndarray) -> pa.Array:
        """Serialize this tokenizer's ids for each group as delimited text."""
        lookup_indices = ids.to_numpy() * 2
        lookup_indices[group_offsets[1:] - 1] += 1
        data, byte_offsets = flatten_binary_array(self.written.take(lookup_indices))
        return to_binary_array(data, byte_offsets[group_offsets])


def _prefix_sums(values: pa.Array) -> pa.Array:
    return pc.cumulative_sum(pa.concat_arrays([pa.array([0], values.type), values]))


def _find_group_bounds(a: pa.Table, b: pa.Table) -> list[np.ndarray]:
    """Return the group offsets into each side's tokens."""
    joined = a.drop("id").join(
        b.drop("id"),
        ["doc", "end"],
        join_type="inner",
        right_suffix="_b",
        use_threads=False,
    )
    return [
        np.append(0, np.sort(joined[name].to_numpy()) + 1)
        for name in ("place", "place_b")
    ]


def _count_links(
    token_tables: Sequence[pa.Table],
    group_offsets: Sequence[np.ndarray],
    doc_by_group: pa.Array,
) -> pa.Table:
    """Return the link count ``n`` for each ``doc`` and id pair."""
    id_counts = []
    for name, table, offsets in zip("ab", token_tables, group_offsets):
        group_ids = pc.list_parent_indices(
            to_list_array(table["id"].combine_chunks(), np.diff(offsets))
        ).cast(pa.int32())
        grouped = pa.table({"group": group_ids, "id": table["id"]}).group_by(
            ["group", "id"], use_threads=False
        )
        id_counts.append(
            grouped.aggregate([([], "count_all")]).rename_columns(
                ["group", f"{name}_id", f"n_{name}"]
            )
        )
    pairs = id_counts[0].join(
        id_counts[1], "group", join_type="inner", use_threads=False
    )
    counts = {
        "doc": doc_by_group.take(pairs["group"]),
        "n": pc.multiply(pairs["n_a"], pairs["n_b"]),
    }
    return _sum_counts(
        pa.table({"a_id": pairs["a_id"], "b_id": pairs["b_id"], **counts})
    )


def _sum_counts(counts: pa.Table) -> pa.Table:
    """Sum the last column, grouped by all other columns."""
    *keys, count_col = counts.column_names
    return (
        counts.group_by(keys, use_threads=False)
        .aggregate([(count_col, "sum")])
        .rename_columns(counts.column_names)
    )


class Aligner:
    """Encodes text columns with both tokenizers and aligns the resulting tokens."""

    def __init__(self, byte_level_definition: str, piece_model: bytes):
        self.sides = _TokenizerSide(
            TextEncoder(byte_level_definition), "|"
        ), _TokenizerSide(PieceEncoder(piece_model), ";")

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return each side's ids for the space-prefixed texts; no ids if a text is empty or fails either round trip."""
        prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        (a, a_round_trips), (b, b_round_trips) = (
            side.encode(prefixed) for side in self.sides
        )
        is_valid = pc.and_(
            pc.and_(a_round_trips, b_round_trips), pc.not_equal(texts, "")
        )
        return [
            to_list_array(
                tokens.filter(is_valid).flatten(),
                pc.if_else(is_valid, pc.list_value_length(tokens), 0).to_numpy(),
            )
            for tokens in (a, b)
        ]

    def _sections(
        self, tokens: Sequence[pa.ListArray]
    ) -> Iterator[Sequence[pa.ListArray]]:
        """Yield the batch unchanged or, if it is a single long text, in sections split at group boundaries."""
        if len(tokens[0]) > 1 or len(tokens[0][0]) <= _TOKENS_PER_STEP:
            yield tokens
            return
        flat_ids = [side.flatten() for side in tokens]
        a_ends, b_ends = (
            _prefix_sums(side.lengths.take(ids)).to_numpy()
            for side, ids in zip(self.sides, flat_ids)
        )
        split_points = [(0, 0)]
        for start in range(1, len(a_ends), _TOKENS_PER_STEP):
            ends = a_ends[start : start + _TOKENS_PER_STEP]
            b_indices = b_ends.searchsorted(ends)
            split_points += [
                (start + last, b_indices[last])
                for last in np.flatnonzero(b_ends[b_indices] == ends)[-1:]
            ]
        for begins, stops in pairwise(split_points):
            yield [
                to_list_array(ids[begin:stop], [stop - begin])
                for ids, begin, stop in zip(flat_ids, begins, stops)
            ]

    def _align_section(
        self, tokens: Sequence[pa.ListArray]
    ) -> tuple[np.ndarray, pa.Array, pa.Table]:
        tables = [
            side.flatten(side_tokens) for side, side_tokens in zip(self.sides, tokens)
        ]
        group_offsets = _find_group_bounds(*tables)
        doc_by_group = tables[0]["doc"].take(group_offsets[0][:-1]).combine_chunks()
        doc_offsets = np.searchsorted(doc_by_group, np.arange(len(tokens[0]) + 1))
        serialized = (
            side.write(table["id"], offsets)
            for side, table, offsets in zip(self.sides, tables, group_offsets)
        )
        data, byte_offsets = flatten_binary_array(
            pc.binary_join_element_wise(*serialized, b"")
        )
        return (
            np.diff(doc_offsets),
            to_binary_array(data, byte_offsets[doc_offsets]),
            _count_links(tables, group_offsets, doc_by_group),
        )

    def align(self, tokens: Sequence[pa.ListArray]) -> dict[str, pa.Array | np.ndarray]:
        """Compute the ``align_tokens`` output columns for a batch of encoded texts."""
        n_groups, serialized, link_counts = zip(
            *map(self._align_section, self._sections(tokens))
        )
        links = (
            _sum_counts(pa.concat_tables(link_counts))
            if len(link_counts) > 1
            else link_counts[0]
        ).sort_by("doc")
        link_offsets = np.searchsorted(links["doc"], np.arange(len(tokens[0]) + 1))
        fields = {name: links[name].combine_chunks() for name in ("a_id", "b_id", "n")}
        return {
            "n_a": pc.list_value_length(tokens[0]).cast(pa.int64()),
            "n_b": pc.list_value_length(tokens[1]).cast(pa.int64()),
            "n_groups": sum(n_groups),
            "n_links": np.diff(_prefix_sums(fields["n"]).take(link_offsets)),
            "groups": pc.ascii_rtrim(
                pc.binary_join_element_wise(*serialized, b"").view(pa.string()), ";"
            ),
            "links": to_list_array(
                pa.StructArray.from_arrays(fields.values(), list(fields)),
                np.diff(link_offsets),
            ),
        }


def _align_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # A worker deserializes a broadcast only once, so storing the aligner in it preserves its word cache across tasks.
    if "aligner" not in shared.value:
        shared.value["aligner"] = Aligner(*shared.value["files"])
    aligner = shared.value["aligner"]
    for batch in slice_text_batches(batches, _BYTES_PER_ENCODING, None):
        tokens = aligner.encode(batch["text"])
        for chunk in batch_slices(
            pc.list_value_length(tokens[0]).to_numpy(), _TOKENS_PER_STEP
        ):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    **aligner.align([side[chunk] for side in tokens]),
                }
            )


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_model_file: str
) -> DataFrame:
    """Align the tokens that the two tokenizers produce for each document.

    Returns ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, ``groups`` and ``links``.
    ``groups`` lists the ids in order, formatted as ``a1,a2|b1;a3|b2,b3``. ``links`` holds each distinct linked
    pair (``a_id``, ``b_id``) with its link count ``n``.

    Both tokenizers encode the full text with a leading space and no special tokens. A text gets zero counts and
    empty ``groups`` and ``links`` if it is null or empty, or if either side's tokens do not decode back to it
    exactly. Each row is treated as a separate document, even if its id is null or duplicated. Both files are
    read on the driver and broadcast to the executors.
    """
    contents = (
        Path(byte_level_file).read_text(encoding="utf-8"),
        Path(piece_model_file).read_bytes(),
    )
    shared = docs.sparkSession.sparkContext.broadcast({"files": contents})
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(partial(_align_batches, shared), _ALIGNMENT_SCHEMA)


def _count_partition_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for batch in batches:
        pairs = pa.table(
            {name: pc.list_flatten(batch[name]) for name in batch.column_names}
        )
        batch_counts = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        buffer = [
            _sum_counts(
                pa.concat_tables(
                    [*buffer, batch_counts.rename_columns({"count_all": "n_docs"})]
                )
            )
        ]
        if len(buffer[0]) > _PAIRS_PER_PARTIAL_COUNT:
            yield from buffer.pop().to_batches()
    for counts in buffer:
        yield from counts.to_batches()


def count_linked_pairs(aligned: DataFrame) -> DataFrame:
    """Count the ``align_tokens`` rows that link each (``a_id``, ``b_id``) pair, as ``n_docs``.

    ``is_best`` flags the pairs with the highest count for their ``a_id``, including ties.
    """
    partial_counts = aligned.select("links.a_id", "links.b_id").mapInArrow(
        _count_partition_pairs, "a_id int, b_id int, n_docs long"
    )
    # Window partitions are bounded: each a_id has at most one row per id in B's vocabulary.
    max_count = F.max("n_docs").over(Window.partitionBy("a_id"))
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("n_docs").alias("n_docs"))
    return counts.withColumn("is_best", col("n_docs") == max_count)


def score_links(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``links`` with ``n_best`` and ``count_sum``, which measure how common a row's links are in the dataset.

    ``n_best`` counts the links whose pair is flagged ``is_best`` by ``count_linked_pairs``, and ``count_sum`` sums
    the pair count of every link; both are 0 for rows without links. The input is materialized so that alignment
    runs only once, so drop any unneeded columns first.
    """
    passthrough = struct(*aligned.drop("links", "n_best", "count_sum").columns).alias(
        "others"
    )
    staged = stage(
        aligned.select(passthrough, "links", monotonically_increasing_id().alias("row"))
    )
    pair_counts = stage(count_linked_pairs(staged))
    if pair_counts.count() <= max_broadcast_pairs:
        pair_counts = broadcast(pair_counts)
    scores = (
        staged.select("row", inline("links"))
        .join(pair_counts, ["a_id", "b_id"])
        .groupBy("row")
        .agg(
            F.sum(col("n") * col("is_best").cast("int")).alias("n_best"),
            F.sum(col("n") * col("n_docs")).alias("count_sum"),
        )
    )
    score_cols = (
        coalesce(name, lit(0)).alias(name) for name in ("n_best", "count_sum")
    )
    return staged.join(scores, "row", "left").select("others.*", *score_cols)
