"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from roomtide.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    sizes_to_group_ids,
    concat_ranges,
)
from roomtide.llm.texts import slice_text_batches, sanitized_text
from roomtide.validation import require_range

TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 1 << 22
_WORDS_PER_PHRASE, _PHRASES_PER_CALL = 256, 64
# The cache of words and their token ids is cleared once it exceeds this size.
_CACHE_BYTES = 1 << 26


class WordEncoder(ABC):
    """Base class for tokenizing text columns. Special-token strings are treated as ordinary text.

    If tokens never span word boundaries (``by_word``), each distinct word is encoded once and cached, which is
    several times faster. Otherwise each text is encoded in full, with equivalent results.
    """

    def __init__(self, token_bytes: np.ndarray, by_word: bool):
        self.token_bytes = token_bytes
        self.by_word = by_word
        self._forget()

    @abstractmethod
    def spellings(self) -> pa.Array:
        """Return the decoded bytes of each token id."""

    @abstractmethod
    def _encode_some(self, texts: list[str]) -> Iterable[list[int]]:
        """Encode a batch of texts directly with the underlying tokenizer."""

    @abstractmethod
    def _word_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets where the tokenizer always splits, regardless of the surrounding context."""

    @abstractmethod
    def _stay_apart(self, words: pa.Array) -> np.ndarray:
        """Return whether the tokenizer would still split each word from the next if they were concatenated."""

    def _forget(self) -> None:
        self.words, self.word_ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = array("I"), []
        for batch in (
            texts[start : start + _PHRASES_PER_CALL]
            for start in range(0, len(texts), _PHRASES_PER_CALL)
        ):
            for encoded in self._encode_some(batch.to_pylist()):
                ids.fromlist(encoded)
                sizes.append(len(encoded))
        return np.array(ids, TOKEN_ID_DTYPE), sizes_to_offsets(sizes)

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words, concatenating them into phrases wherever that preserves word boundaries."""
        data, offsets = flatten_binary_array(words)
        is_boundary = np.ones(len(offsets), bool)
        is_boundary[1:-1] = ~self._stay_apart(words)
        is_boundary[::_WORDS_PER_PHRASE] = True
        ids, _ = self._encode_each(
            to_binary_array(data, offsets[is_boundary], pa.string())
        )
        id_offsets = (
            np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets)
            * TOKEN_ID_DTYPE.itemsize
        )
        self.words = pa.concat_arrays([self.words, words])
        self.word_ids = pa.concat_arrays(
            [self.word_ids, to_binary_array(ids, id_offsets, pa.binary())]
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.word_ids.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self.words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        self._learn(distinct_words.take(cache_misses))
        return self.word_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offsets into it."""
        if not self.by_word:
            return self._encode_each(texts)
        data, text_bounds = flatten_binary_array(texts)
        word_bounds = self._word_bounds(data, text_bounds)
        words = to_binary_array(data, word_bounds, pa.string()).dictionary_encode()
        ids, id_offsets = flatten_binary_array(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(word_bounds, text_bounds)]
            // TOKEN_ID_DTYPE.itemsize,
        )


class TextEncoder(WordEncoder):
    """A ``tokenizers`` tokenizer loaded from its JSON definition. Plain byte-level BPE is encoded word by word."""

    def __init__(self, definition: str):
        # Disable tokenizer threading, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        plain_byte_level = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        by_word = (
            plain_byte_level.items() <= (config["pre_tokenizer"] or {}).items()
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )
        # In a byte-level vocabulary, each character of a token represents one byte of text.
        vocabulary = self.tokenizer.get_vocab()
        super().__init__(
            np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
                np.int64
            ),
            by_word,
        )

    def spellings(self) -> pa.Array:
        # Printable bytes other than space map to themselves; the rest map, in order, to code points from 256 up.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, start=256))
        tokens = (
            self.tokenizer.id_to_token(id_) or ""
            for id_ in range(len(self.token_bytes))
        )
        return pa.array(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ],
            pa.binary(),
        )

    def _encode_some(self, texts: list[str]) -> Iterable[list[int]]:
        return (
            encoded.ids
            for encoded in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )

    def _word_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        is_visible = (data > 0x20) & (data < 0x7F)
        is_space = data == 0x20
        is_alnum = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            is_visible[:-1] & (is_space | (data == 0x0A))[1:]
            | is_alnum[:-1] & (is_visible & ~is_alnum)[1:]
        )
        is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
        # The character after a text's trailing space belongs to the next text, so it must not cause a split here.
        last_indices = text_bounds[text_bounds > 0] - 1
        is_boundary[last_indices[is_space[last_indices]]] = False
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _stay_apart(self, words: pa.Array) -> np.ndarray:
        has_leading_space = np.asarray(pc.starts_with(words, " "))
        no_trailing_whitespace = np.asarray(
            pc.equal(pc.utf8_rtrim_whitespace(words), words)
        )
        return no_trailing_whitespace[:-1] & has_leading_space[1:]


def _get_cached_encoder(shared: Broadcast) -> TextEncoder:
    """Return the worker's encoder. Workers deserialize a broadcast once, so storing it there keeps its cache warm."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["definition"])
    return shared.value["encoder"]


def _tokenize_batches(
    shared: Broadcast, max_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES, None):
        ids, offsets = _get_cached_encoder(shared).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // max_tokens)
        doc_idx = sizes_to_group_ids(n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
        start = np.maximum(end - max_tokens, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "token_ids": to_binary_array(
                    ids,
                    sizes_to_offsets(end - start) * TOKEN_ID_DTYPE.itemsize,
                    pa.binary(),
                ),
            }
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``max_tokens`` tokens.

    Returns one row per piece, with ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids``
    (little-endian 32-bit).

    ``end_id`` is appended to every document, so a null or empty text has one token. Only documents longer than
    ``max_tokens`` are split: the first piece may be shorter, and the rest are full. Each row is treated as a
    separate document, even if its id is null or duplicated. ``tokenizer_file`` is read on the driver and
    broadcast to the executors.
    """
    require_range("max_tokens", max_tokens, 1, 1 << 24)
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    return docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    ).mapInArrow(
        partial(_tokenize_batches, shared, max_tokens, end_id),
        "doc_id long, piece int, start long, length long, token_ids binary",
    )
