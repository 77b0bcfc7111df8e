"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram is encoded by binding its letters: each vector is
rotated by its position and the three are multiplied elementwise. A text's profile bundles (sums) its trigram
vectors, and a language's prototype bundles the profiles of its training texts. The predicted language is the
one whose prototype has the highest cosine similarity to the text's profile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, struct, when

from roomtide.llm.arrays import (
    add_counts,
    sizes_to_offsets,
    value_counts,
    sizes_to_group_ids,
    find_run_starts,
    mix64,
)
from roomtide.llm.staging import stage
from roomtide.llm.texts import (
    PIECE_CHARS,
    code_points,
    quoted_col,
    folded,
    map_texts,
    slice_text_batches,
    sanitized_text,
)

UNDETERMINED = "und"
DIMENSIONS = 4096
# The cosine similarity of unrelated vectors has mean 0 and standard deviation 1/sqrt(DIMENSIONS), so scores below
# this threshold are indistinguishable from chance.
CHANCE_SCORE = 2.5 / DIMENSIONS**0.5
# Limits prototype memory to 32 MB per task. Additional languages require extra passes over the texts.
LANGUAGES_PER_PASS = 1024

_TRIGRAMS_PER_STEP = 256
_MAX_NOISE_SIMILARITY = 0.6


class LanguagePrototypes(NamedTuple):
    """Alphabetically sorted languages and their unit vectors. ``rest`` holds the sums for any remaining languages."""

    languages: list[str]
    vectors: np.ndarray
    rest: DataFrame | None = None

    @classmethod
    def first_of(cls, sums: DataFrame) -> LanguagePrototypes:
        lang_rows = (
            sums.filter("dimension = 0")
            .select("lang")
            .orderBy("lang")
            .take(LANGUAGES_PER_PASS + 1)
        )
        languages = [row.lang for row in lang_rows]
        remaining = None
        if len(languages) > LANGUAGES_PER_PASS:
            in_later_pass = col("lang") >= languages.pop()
            sums, remaining = sums.filter(~in_later_pass), sums.filter(in_later_pass)
        values = sums.toArrow().sort_by(
            [("lang", "ascending"), ("dimension", "ascending")]
        )["value"]
        return cls(
            languages,
            _normalize_rows(values.to_numpy().reshape(-1, DIMENSIONS)),
            remaining,
        )


def letter_vectors(codepoints: np.ndarray) -> np.ndarray:
    """Return a bit-packed vector for each code point. A set bit encodes -1, so multiplication becomes XOR."""
    n_lanes = DIMENSIONS // 64
    return mix64(
        (codepoints[:, None] * n_lanes + np.arange(n_lanes)).astype(np.uint64)
    ).view(np.uint8)


def _count_trigrams(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet, followed by the trigram, text index and count of each (trigram, text) pair.

    Pairs are sorted by trigram, which is encoded as an integer in base ``len(alphabet)``. Counting is
    case-insensitive, and text boundaries and runs of non-letters are each treated as a single space.
    Long texts are processed in chunks that overlap by two characters, which does not affect the counts.
    """
    joined = "\n".join(["", *texts, "\n"])
    offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    chunks = [
        slice(start, start + PIECE_CHARS + 2)
        for start in range(0, offsets[-1], PIECE_CHARS)
    ]
    codepoints = reduce(
        np.union1d,
        (np.flatnonzero(np.bincount(code_points(joined[chunk]))) for chunk in chunks),
    )
    alphabet_index = np.zeros(codepoints[-1] + 1, np.int64)
    alphabet, alphabet_index[codepoints] = np.unique(
        [folded(chr(cp), "LM") for cp in codepoints], return_inverse=True
    )

    def count_chunk(chunk: slice) -> tuple[np.ndarray, np.ndarray]:
        letters = alphabet_index.take(code_points(joined[chunk]))
        trigrams = (letters[:-2] * len(alphabet) + letters[1:-1]) * len(
            alphabet
        ) + letters[2:]
        pair_keys = trigrams * len(texts) + sizes_to_group_ids(
            np.diff(offsets.clip(chunk.start, chunk.stop - 2))
        )
        # Keep only trigrams centred on a letter, so that none spans two words or two texts.
        return value_counts(pair_keys[letters[1:-1] != 0])

    distinct_keys, counts = reduce(add_counts, map(count_chunk, chunks))
    return alphabet, *np.divmod(distinct_keys, len(texts)), counts


def bundle_profiles(texts: Sequence[str], group_ids: np.ndarray) -> np.ndarray:
    """Sum text profiles by group, where ``group_ids`` gives the output row for each text.

    A trigram's weight in a text is 1 + floor(log2 count), so a heavily repeated word cannot dominate the profile.
    All sums are integers, so the result does not depend on how the texts are partitioned.
    """
    alphabet, trigrams, text_indices, counts = _count_trigrams(texts)
    weights = np.frexp(counts)[1]
    pair_groups = group_ids[text_indices]
    n_groups = group_ids.max() + 1
    offsets = np.append(find_run_starts(trigrams), len(trigrams))
    letter_indices = np.unravel_index(trigrams[offsets[:-1]], (len(alphabet),) * 3)
    rotated = [
        np.roll(letter_vectors(alphabet), 2 - position, axis=1) for position in range(3)
    ]

    negative_weights = np.zeros((n_groups, DIMENSIONS), np.float32)
    for start in range(0, len(offsets) - 1, _TRIGRAMS_PER_STEP):
        trigram_slice = slice(start, start + _TRIGRAMS_PER_STEP)
        first, second, third = (
            vectors[letters[trigram_slice]]
            for vectors, letters in zip(rotated, letter_indices)
        )
        step_offsets = offsets[start : trigram_slice.stop + 1]
        pair_slice = slice(step_offsets[0], step_offsets[-1])
        flat_indices = pair_groups[pair_slice] * len(first) + sizes_to_group_ids(
            np.diff(step_offsets)
        )
        weight_matrix = np.bincount(
            flat_indices, weights[pair_slice], n_groups * len(first)
        ).reshape(n_groups, -1)
        nonzero_rows = weight_matrix.any(axis=1)
        trigram_bits = np.unpackbits(first ^ second ^ third, axis=1)
        negative_weights[nonzero_rows] += weight_matrix[nonzero_rows].astype(
            np.float32
        ) @ trigram_bits.astype(np.float32)
    return np.bincount(pair_groups, weights, n_groups)[:, None] - 2.0 * negative_weights


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _bundle_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS, np.int64))
    for batch in slice_text_batches(batches):
        languages = batch["lang"].dictionary_encode()
        profiles = bundle_profiles(
            batch["text"].to_pylist(), languages.indices.to_numpy()
        )
        for language, profile in zip(languages.dictionary.to_pylist(), profiles):
            sums[language] += profile.astype(np.int64)
        if len(sums) >= LANGUAGES_PER_PASS:
            yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})
            sums.clear()
    if sums:
        yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})


def fit_prototypes(docs: DataFrame) -> LanguagePrototypes:
    """Fit one prototype per language from all rows with a non-null ``lang``.

    Profiles are pre-aggregated in each partition, so a dominant language shuffles no more data than a rare one.
    """
    labelled = docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna(subset="lang")
    sums = stage(
        labelled.mapInArrow(_bundle_by_language, "lang string, profile array<bigint>")
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
    )
    return LanguagePrototypes.first_of(sums)


def add_gibberish_prototype(prototypes: LanguagePrototypes) -> LanguagePrototypes:
    """Add an "und" prototype that scores higher than any language on words of random letters from a to z.

    Binding distributes over bundling, so the mean of all such trigrams is a single binding of mean letter vectors.
    The prototype is skipped if it is too similar to an existing language.
    """
    space, *letters = 1 - 2.0 * np.unpackbits(
        letter_vectors(np.array([0, *map(ord, ascii_lowercase)])), axis=1
    )
    mean_letter = np.mean(letters, axis=0)
    # Assuming six-letter words, one in six neighbouring characters is a space.
    mean_neighbour = (space + 5 * mean_letter) / 6
    noise = np.roll(mean_neighbour, 16) * np.roll(mean_letter, 8) * mean_neighbour
    noise /= np.linalg.norm(noise)
    if (prototypes.vectors @ noise).max(initial=0) > _MAX_NOISE_SIMILARITY:
        return prototypes
    languages, vectors, remaining = prototypes
    return LanguagePrototypes(
        [*languages, UNDETERMINED], np.vstack([vectors, noise]), remaining
    )


def _find_nearest_prototype(
    docs: DataFrame, languages: list[str], vectors: np.ndarray, keep: Sequence[str]
) -> DataFrame:
    def predict_batch(texts: list[str]) -> tuple[Sequence[str], np.ndarray]:
        if not languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        similarities = (
            _normalize_rows(bundle_profiles(texts, np.arange(len(texts)))) @ vectors.T
        ).round(12)
        predictions = np.array(languages, object)[similarities.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            similarities.max(axis=1).clip(0, 1) * has_letter,
        )

    return map_texts(docs, predict_batch, "lang_pred string, score double", keep)


def identify_language(
    docs: DataFrame, prototypes: LanguagePrototypes, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's nearest prototype as ``lang_pred`` and its cosine similarity, clipped to [0, 1], as ``score``.

    Ties are broken alphabetically. A text that is null or contains no letters is labelled "und" with score 0, as
    is every text if there are no prototypes.
    """
    if prototypes.rest is None:
        return _find_nearest_prototype(
            docs, prototypes.languages, prototypes.vectors, keep
        )
    passthrough_cols = {
        f"own{i}": name
        for i, name in enumerate(keep)
        if name.lower() not in ("lang_pred", "score")
    }
    initial_best = (
        lit(None).cast("struct<lang_pred: string, score: double>").alias("best")
    )
    df = docs.select(
        *(quoted_col(name).alias(alias) for alias, name in passthrough_cols.items()),
        "text",
        initial_best,
    )
    updated_best = when(col("best.score") >= col("score"), col("best")).otherwise(
        struct("lang_pred", "score")
    )
    while True:
        scored = _find_nearest_prototype(
            df, prototypes.languages, prototypes.vectors, df.columns
        )
        df = scored.select(*passthrough_cols, "text", updated_best.alias("best"))
        if prototypes.rest is None:
            return df.select(*passthrough_cols, "best.*").toDF(
                *passthrough_cols.values(), "lang_pred", "score"
            )
        df = stage(df)
        prototypes = LanguagePrototypes.first_of(prototypes.rest)
