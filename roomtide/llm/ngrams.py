"""Hash the n-grams in a chunk of documents to 64-bit keys.

In Spark SQL terms, a unigram's key is ``xxhash64(0L, xxhash64(word))`` and a higher-order n-gram's key is
``xxhash64(history, suffix)``, where ``history`` and ``suffix`` are the keys of the n-gram without its last and
first word, respectively. The empty string is the end-of-document token and, in a history, also the
start-of-document token.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from roomtide.llm.arrays import (
    sizes_to_offsets,
    argsort_hashes,
    sizes_to_group_ids,
    concat_ranges,
)

# The five XXH64 primes and the seed used by Spark's xxhash64.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_SEED = 42


def _hash_long(values: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    prime1, prime2, prime3, prime4, prime5 = map(np.uint64, _PRIMES)
    lane = values * prime2
    state = (prime5 + 8 + seed) ^ ((lane << 31 | lane >> 33) * prime1)
    state = (state << 27 | state >> 37) * prime1 + prime4
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return state ^ state >> 32


def ngram_keys(history: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64(history, suffix)`` over uint64 arrays."""
    keys = np.empty(len(suffix), np.uint64)
    batch_size = 1 << 14
    for start in range(0, len(keys), batch_size):
        batch = slice(start, start + batch_size)
        keys[batch] = _hash_long(suffix[batch], _hash_long(history[batch], _SEED))
    return keys


class Ngrams(NamedTuple):
    """The n-grams of one order ending at each token. ``exist`` is false where one extends past its document's start."""

    key: np.ndarray
    history: np.ndarray
    suffix: np.ndarray
    exist: np.ndarray


class TokenChunk(NamedTuple):
    """Dictionary-encoded documents: ``tokens`` is a flat array of indices into ``words``, the distinct word hashes."""

    words: np.ndarray
    tokens: np.ndarray
    n_tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenChunk:
        """ASCII-lowercase each text, split it on ASCII whitespace and append the end-of-document token."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        n_words = np.bincount(
            sizes_to_group_ids(pc.list_value_length(word_lists).to_numpy())[is_word],
            minlength=len(texts),
        )
        encoded = word_lists.flatten().filter(is_word).dictionary_encode()
        vocabulary = [
            *encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            b"",
        ]
        word_hashes = np.array(
            [xxh64_intdigest(word, _SEED) for word in vocabulary], np.uint64
        )
        tokens = np.insert(
            encoded.indices.to_numpy(),
            sizes_to_offsets(n_words)[1:],
            len(word_hashes) - 1,
        )
        # Sort the vocabulary by descending frequency, then by hash: small token ids and sorted hashes compress well.
        sort_indices = argsort_hashes(word_hashes)
        sort_indices = sort_indices[
            np.argsort(-np.bincount(tokens)[sort_indices], kind="stable")
        ]
        return cls(
            word_hashes[sort_indices],
            np.argsort(sort_indices).astype(np.int32)[tokens],
            n_words + 1,
        )

    def ngrams(self, order: int) -> Ngrams:
        empty_history = np.broadcast_to(np.uint64(0), self.tokens.shape)
        key = ngram_keys(empty_history[: len(self.words)], self.words)[self.tokens]
        history = empty_history
        suffix = self.words[self.tokens]
        for _ in range(order - 1):
            # The last document's end token wraps around to act as the first document's start token.
            history, suffix = np.roll(key, 1), key
            key = ngram_keys(history, suffix)
        return Ngrams(key, history, suffix, concat_ranges(2, self.n_tokens) >= order)
