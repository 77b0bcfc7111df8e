"""Document quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages. A small network encodes each passage, gated attention weights the encodings,
and their weighted mean is scored. The model is trained on document-level labels only, and the attention weights
show which passage contributed most to the score.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roomtide.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    sizes_to_offsets,
    flatten_list_array,
    sizes_to_group_ids,
    concat_ranges,
    mix64,
    sigmoid,
)
from roomtide.llm.texts import (
    CodePointBuffer,
    split_into_pieces,
    map_texts,
    find_true_runs,
    span_hashes,
)
from roomtide.llm.training import Adam, SampleLimits, sample_labelled_docs

PASSAGE_WORDS = 96

# Character classes whose frequencies are passage features: a few literal characters, then Unicode categories.
_CHARACTER_CLASSES = (
    "\n",
    " ",
    ".",
    ",",
    "!",
    "?",
    "|",
    "Ll",
    "Lu",
    "L",
    "M",
    "N",
    "P",
    "S",
    "Z",
    "C",
)
_WORD_LENGTHS = 12
_WORD_BUCKETS = 32
N_FEATURES = len(_CHARACTER_CLASSES) + _WORD_LENGTHS + _WORD_BUCKETS + 5

_ENCODING_SIZE = 24
_ATTENTION_SIZE = 12
_TRAINING_STEPS = 1500
_BAGS_PER_STEP = 96
_WEIGHT_DECAY = 2e-3


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    names = (category, category[0]) if character.isalpha() else (character, category[0])
    return next(
        _CHARACTER_CLASSES.index(name) for name in names if name in _CHARACTER_CLASSES
    )


def _word_symbol(character: str) -> int:
    return 0 if character.isspace() else ord(character.lower()[0])


def _is_duplicate_in_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the values that already occurred earlier in their group."""
    codes = (
        pa.array(values + mix64(group_ids.astype(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


class Passages(NamedTuple):
    """Texts split into evenly sized passages of at most ``PASSAGE_WORDS`` words. An empty text is one passage."""

    features: np.ndarray
    sizes: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Passages:
        """Extract passages from texts of any length. Very long texts are split into pieces, featurised separately."""
        parts, sizes = [], np.zeros(len(texts), np.int64)
        for pieces in split_into_pieces(texts):
            passages = cls._at_once(pieces.texts)
            offsets = np.repeat(pieces.origins, passages.sizes)
            parts.append(
                (passages.features, passages.start + offsets, passages.end + offsets)
            )
            np.add.at(sizes, pieces.owners, passages.sizes)
        features, start, end = map(np.concatenate, zip(*parts))
        return cls(features, sizes, start, end)

    @classmethod
    def _at_once(cls, texts: Sequence[str]) -> Passages:
        characters = CodePointBuffer.of(texts)
        symbols = characters.mapped(_word_symbol, np.uint32)
        word_starts, word_ends = find_true_runs(symbols != 0)
        word_offsets = np.searchsorted(word_starts, characters.bounds)
        n_words = np.diff(word_offsets)
        sizes = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
        text_ids = sizes_to_group_ids(sizes)
        passage_idx = concat_ranges(0, sizes)
        first_word = (
            word_offsets[text_ids] + passage_idx * n_words[text_ids] // sizes[text_ids]
        )
        first_char = np.where(
            passage_idx == 0,
            characters.bounds[text_ids],
            np.append(word_starts, 0)[first_word],
        )
        word_counts = np.diff(first_word, append=len(word_starts))
        char_counts = np.diff(first_char, append=len(symbols))

        def compute_frequencies(
            classes: np.ndarray, n_classes: int, counts: np.ndarray
        ) -> np.ndarray:
            bins = np.repeat(np.arange(len(counts)) * n_classes, counts) + classes
            return (
                np.bincount(bins, minlength=len(counts) * n_classes).reshape(
                    -1, n_classes
                )
                / counts.clip(1)[:, None]
            )

        word_hashes = span_hashes(symbols, word_starts, word_ends)
        word_text_ids = sizes_to_group_ids(n_words)
        prev_hashes = np.where(
            concat_ranges(0, n_words) > 0, np.roll(word_hashes, 1), 0
        )
        repeat_masks = (
            word_hashes == prev_hashes,
            _is_duplicate_in_group(word_hashes, sizes_to_group_ids(word_counts)),
            _is_duplicate_in_group(
                prev_hashes * GOLDEN_GAMMA + word_hashes, word_text_ids
            ),
        )
        frequencies = [
            compute_frequencies(
                characters.mapped(_classify_character, np.uint8),
                len(_CHARACTER_CLASSES),
                char_counts,
            ),
            compute_frequencies(
                np.minimum(word_ends - word_starts, _WORD_LENGTHS) - 1,
                _WORD_LENGTHS,
                word_counts,
            ),
            compute_frequencies(
                (word_hashes % _WORD_BUCKETS).astype(np.int64),
                _WORD_BUCKETS,
                word_counts,
            ),
            *(
                compute_frequencies(is_repeat, 2, word_counts)[:, 1:]
                for is_repeat in repeat_masks
            ),
        ]
        length_features = (
            np.log1p(np.stack([word_counts, n_words[text_ids]], axis=1)) / 8
        )
        start = first_char - characters.bounds[text_ids]
        end = np.minimum(start + char_counts, np.diff(characters.bounds)[text_ids] - 1)
        return cls(
            np.hstack([*map(np.sqrt, frequencies), length_features], dtype=np.float32),
            sizes,
            start,
            end,
        )


class Activations(NamedTuple):
    """Per-layer outputs of a forward pass over a batch of bags."""

    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> AttentionNetwork:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape) / np.sqrt(shape[0])

        encoder = init_weights(N_FEATURES, _ENCODING_SIZE)
        hidden_shape = (_ENCODING_SIZE, _ATTENTION_SIZE)
        attention_params = (
            init_weights(*hidden_shape),
            init_weights(*hidden_shape),
            init_weights(_ATTENTION_SIZE),
        )
        return cls(
            encoder,
            np.zeros(_ENCODING_SIZE),
            *attention_params,
            np.zeros(_ENCODING_SIZE),
            np.zeros(1),
        )

    def read(self, features: np.ndarray, sizes: np.ndarray) -> Activations:
        """Run a forward pass over consecutive bags of the given sizes."""
        starts = sizes_to_offsets(sizes)[:-1]
        bag_ids = sizes_to_group_ids(sizes)
        encodings = np.tanh(features @ self.encoder + self.encoder_bias)
        content = np.tanh(encodings @ self.content)
        gate = (1 + np.tanh(encodings @ self.gate / 2)) / 2
        attention_logits = (content * gate) @ self.attention
        attention = np.exp(
            attention_logits - np.maximum.reduceat(attention_logits, starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        scores = sigmoid(pooled @ self.classifier + self.classifier_bias)
        return Activations(encodings, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> AttentionNetwork:
        """Compute the gradient of the mean log loss over the bags by backpropagation."""
        activations = self.read(features, sizes)
        bag_ids = sizes_to_group_ids(sizes)
        errors = (activations.scores - labels) / len(labels)
        weighted_errors = errors[bag_ids] * activations.attention
        grad_attention_logits = weighted_errors * (
            (activations.encodings - activations.pooled[bag_ids]) @ self.classifier
        )
        grad_gated = np.outer(grad_attention_logits, self.attention)
        grad_content = grad_gated * activations.gate * (1 - activations.content**2)
        grad_gate = (
            grad_gated * activations.content * activations.gate * (1 - activations.gate)
        )
        grad_encodings = (
            np.outer(weighted_errors, self.classifier)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_preactivation = grad_encodings * (1 - activations.encodings**2)
        return AttentionNetwork(
            features.T @ grad_preactivation,
            grad_preactivation.sum(axis=0),
            activations.encodings.T @ grad_content,
            activations.encodings.T @ grad_gate,
            grad_attention_logits @ (activations.content * activations.gate),
            errors @ activations.pooled,
            errors.sum(keepdims=True),
        )


class QualityModel(NamedTuple):
    """An attention network and the feature means used to centre its inputs."""

    network: AttentionNetwork
    centre: np.ndarray

    def inputs(self, features: np.ndarray) -> np.ndarray:
        # Square-root frequencies vary by about 0.1. A shared scale avoids amplifying noise in rare features.
        return 10 * (features - self.centre)


def _extract_features(texts: list[str]) -> list[pa.Array]:
    passages = Passages.of(texts)
    return [to_list_array(passages.features.ravel(), passages.sizes * N_FEATURES)]


def _train(
    features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, seed: int
) -> QualityModel:
    rng = np.random.default_rng(seed)
    network = AttentionNetwork.untrained(rng)
    if not len(labels):
        return QualityModel(network, np.zeros(N_FEATURES))
    model = QualityModel(network, features.mean(axis=0, dtype=np.float64))
    starts = sizes_to_offsets(sizes)
    optimiser = Adam(network)
    for step in range(_TRAINING_STEPS):
        batch = rng.choice(len(labels), min(_BAGS_PER_STEP, len(labels)), replace=False)
        inputs = model.inputs(features[concat_ranges(starts[batch], sizes[batch])])
        gradients = network.gradients(inputs, sizes[batch], labels[batch])
        regularised_gradients = [
            gradient + _WEIGHT_DECAY * weights
            for gradient, weights in zip(gradients, network)
        ]
        optimiser.step(regularised_gradients, 0.01 * (1 - step / _TRAINING_STEPS))
    return model


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> QualityModel:
    """Train the model on a sample of labelled documents limited by ``bound``. With no labels, all scores are 0.5."""
    sample = sample_labelled_docs(docs, labels, label, bound)
    rows = (
        map_texts(
            sample, _extract_features, "features array<float>", ["doc_id", "label"]
        )
        .toArrow()
        .sort_by("doc_id")
    )
    sizes = pc.list_value_length(rows["features"]).to_numpy() // N_FEATURES
    return _train(
        flatten_list_array(rows["features"]).reshape(-1, N_FEATURES),
        sizes,
        rows["label"].to_numpy(),
        seed,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``score`` from 0 to 1 and its ``focus``, the passage with the highest attention weight.

    ``focus`` holds the passage's ``start``, ``end`` and ``weight``; ties go to the first passage. A null or empty
    text is scored as one empty passage.
    """

    def score_batch(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
        passages = Passages.of(texts)
        activations = model.network.read(
            model.inputs(passages.features), passages.sizes
        )
        top_idx = np.lexsort(
            [-activations.attention.round(12), sizes_to_group_ids(passages.sizes)]
        )[sizes_to_offsets(passages.sizes)[:-1]]
        focus = [
            passages.start[top_idx],
            passages.end[top_idx],
            activations.attention[top_idx],
        ]
        return activations.scores, pa.StructArray.from_arrays(
            focus, ["start", "end", "weight"]
        )

    return map_texts(
        docs,
        score_batch,
        "score double, focus struct<start: bigint, end: bigint, weight: double>",
        keep,
    )
