"""Toxicity classification using multiple-instance learning with a noisy-or (Maron and Lozano-Perez, 1998).

A document is toxic if any of its sentences is: P(document) = 1 - (1 - leak) * product of (1 - P(sentence)). The
leak is the probability of toxicity when no cue is present. It applies once per document, so length alone does not
raise the score. A sentence's probability is what a logistic function of its cues adds beyond the leak, or 0 if it
has no cues.

Labels are document-level, but training attributes them to sentences, so the model can identify the offending ones.
Cues are word and stem (prefix) features, all learned from the labels; there is no predefined word list.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    try_divide,
    when,
)

from roomtide.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    value_counts,
    flatten_list_array,
    sizes_to_group_ids,
    find_run_starts,
    sigmoid,
)
from roomtide.llm.texts import (
    SENTENCE_ENDS,
    CodePointBuffer,
    WordSpans,
    split_into_pieces,
    map_texts,
    span_hashes,
)
from roomtide.llm.training import Adam, SampleLimits, sample_labelled_docs

TOXIC_SCORE_THRESHOLD = 0.5

_STEM_LENGTHS = (3, 5, 7)
# Minimum likelihood-ratio statistic for a feature's association with toxic documents to count as significant.
_MIN_EVIDENCE = 8.0
# L1 penalty on a cue's weight at _MIN_EVIDENCE. It decays with the cube of the statistic, as in an adaptive lasso.
_CUE_PENALTY = 0.6
_PRIOR_BIAS = -6.0
_TRAINING_STEPS = 400


class ToxicityModel(NamedTuple):
    """Fitted parameters: cue hashes in ascending order, their positive weights, and the logit of the leak."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Sentence spans (first word to last) for a batch of texts, with their hashed word and stem features."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    sentence_of_feature: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Sentences:
        characters = CodePointBuffer.of(texts)
        words = WordSpans.of(characters)
        breaks = np.flatnonzero(
            characters.mapped(lambda character: character in SENTENCE_ENDS, bool)
        )
        offsets = np.append(
            find_run_starts(np.searchsorted(breaks, words.starts)), len(words.starts)
        )
        text_idx = sizes_to_group_ids(np.diff(words.bounds))[offsets[:-1]]
        text_starts = characters.bounds[text_idx]
        ends = np.column_stack([words.ends, words.starts[:, None] + _STEM_LENGTHS])
        word_idx, form_idx = np.nonzero(ends <= words.ends[:, None])
        # The lowest bit distinguishes a stem from a whole word with the same spelling.
        hashes = span_hashes(
            words.symbols, words.starts[word_idx], ends[word_idx, form_idx]
        ).view(np.int64) & ~1 | (form_idx > 0)
        start = words.starts[offsets[:-1]] - text_starts
        end = words.ends[offsets[1:] - 1] - text_starts
        return cls(
            text_idx, start, end, hashes, sizes_to_group_ids(np.diff(offsets))[word_idx]
        )

    @classmethod
    def read(cls, texts: Sequence[str]) -> Iterator[Sentences]:
        """Yield sentences in batches, for texts of any length. A sentence over 65,000 characters may be split."""
        for pieces in split_into_pieces(texts):
            batch = cls.of(pieces.texts)
            piece_starts = pieces.origins[batch.text]
            yield batch._replace(
                text=pieces.owners[batch.text],
                start=batch.start + piece_starts,
                end=batch.end + piece_starts,
            )

    def holding(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) pairs where the sentence contains the cue."""
        cue_idx = pc.index_in(self.features, pa.array(cues)).fill_null(-1).to_numpy()
        pairs, _ = value_counts(
            self.sentence_of_feature[cue_idx >= 0] * len(cues) + cue_idx[cue_idx >= 0]
        )
        return np.divmod(pairs, max(len(cues), 1))


class CandidateSentences(NamedTuple):
    """Sentences that contain a cue, their (sentence, cue) hits, and a mask of the texts that contain words."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence_of_hit: np.ndarray
    cue_of_hit: np.ndarray
    has_words: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], cues: np.ndarray) -> CandidateSentences:
        parts = []
        offset = 0
        has_words = np.zeros(len(texts), bool)
        for sentences in Sentences.read(texts):
            sentence_idx, cue_idx = sentences.holding(cues)
            matched, inverse = np.unique(sentence_idx, return_inverse=True)
            parts.append(
                (
                    sentences.text[matched],
                    sentences.start[matched],
                    sentences.end[matched],
                    offset + inverse,
                    cue_idx,
                )
            )
            offset += len(matched)
            has_words[sentences.text] = True
        return cls(*map(np.concatenate, zip(*parts)), has_words)


def _extract_distinct_features(texts: list[str]) -> list[list[np.ndarray]]:
    features_by_text = [np.zeros(0, np.int64)] * len(texts)
    for sentences in Sentences.read(texts):
        text_by_feature = sentences.text[sentences.sentence_of_feature]
        starts = find_run_starts(text_by_feature)
        for text_idx, features in zip(
            text_by_feature[starts], np.split(sentences.features, starts[1:])
        ):
            features_by_text[text_idx], _ = value_counts(
                np.append(features_by_text[text_idx], features)
            )
    return [features_by_text]


def _log_likelihood(n_toxic: Column, n_docs: Column) -> Column:
    return sum(
        when(n > 0, n * log(try_divide(n, n_docs))).otherwise(0)
        for n in (n_toxic, n_docs - n_toxic)
    )


def _select_toxic_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly overrepresented in toxic documents, and their likelihood-ratio statistics."""
    total_docs, total_toxic = map(
        lit, sample.agg(count("*"), count_if(col("label") == 1)).first()
    )
    n_docs, n_toxic = col("rows"), col("toxic")
    split_log_likelihood = _log_likelihood(n_toxic, n_docs) + _log_likelihood(
        total_toxic - n_toxic, total_docs - n_docs
    )
    cues = (
        map_texts(
            sample, _extract_distinct_features, "features array<bigint>", ["label"]
        )
        .select("label", explode("features").alias("cue"))
        .groupBy("cue")
        .agg(count("*").alias("rows"), F.sum("label").alias("toxic"))
        .withColumn(
            "evidence",
            2 * (split_log_likelihood - _log_likelihood(total_toxic, total_docs)),
        )
        .filter(
            (n_toxic * total_docs > total_toxic * n_docs)
            & (col("evidence") >= _MIN_EVIDENCE)
        )
        .toArrow()
        .sort_by("cue")
    )
    return cues["cue"].to_numpy(), cues["evidence"].to_numpy()


def _noisy_or_hazards(logits: np.ndarray, bias: np.ndarray | float) -> np.ndarray:
    """Return -log(1 - P(sentence)) for the given sentence logits. These terms are additive under a noisy-or."""
    return np.logaddexp(0, logits) - np.logaddexp(0, bias)


class SentenceBags(NamedTuple):
    """Labelled training documents as bags of sentences. Sentences without a cue have no effect and are omitted."""

    labels: np.ndarray
    bag_of_sentence: np.ndarray
    sentence_of_hit: np.ndarray
    cue_of_hit: np.ndarray

    def thinned(self, rng: np.random.Generator) -> SentenceBags:
        """Apply 50% sentence dropout to toxic bags with more than two sentences, so each cue is predictive alone."""
        use_dropout = (self.labels == 1) & (
            np.bincount(self.bag_of_sentence, minlength=len(self.labels)) > 2
        )
        keep_mask = (
            rng.random(len(self.bag_of_sentence))
            >= 0.5 * use_dropout[self.bag_of_sentence]
        )[self.sentence_of_hit]
        return self._replace(
            sentence_of_hit=self.sentence_of_hit[keep_mask],
            cue_of_hit=self.cue_of_hit[keep_mask],
        )

    def gradients(
        self, weights: np.ndarray, bias: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the noisy-or negative log-likelihood with respect to the weights and the bias."""
        logits = bias + np.bincount(
            self.sentence_of_hit, weights[self.cue_of_hit], len(self.bag_of_sentence)
        )
        hazard = np.bincount(
            self.bag_of_sentence, _noisy_or_hazards(logits, bias), len(self.labels)
        )
        hazard = np.clip(hazard + np.logaddexp(0, bias), 1e-12, 50)
        hazard_grad = np.where(self.labels == 1, -1 / np.expm1(hazard), 1)
        logit_grad = hazard_grad[self.bag_of_sentence] * sigmoid(logits)
        weight_grad = np.bincount(
            self.cue_of_hit, logit_grad[self.sentence_of_hit], len(weights)
        )
        return weight_grad, logit_grad.sum() + (
            hazard_grad.sum() - hazard_grad[self.bag_of_sentence].sum()
        ) * sigmoid(bias)


def _collect_sentence_bags(sample: DataFrame, cues: np.ndarray) -> SentenceBags:
    def find_cue_hits(texts: list[str]) -> tuple[np.ndarray, pa.Array, pa.Array]:
        candidates = CandidateSentences.of(texts, cues)
        sentence_idx = candidates.sentence_of_hit
        cue_idx = candidates.cue_of_hit
        text_idx = candidates.text[sentence_idx]
        n_sentences, n_hits = (
            np.bincount(indices, minlength=len(texts))
            for indices in (candidates.text, text_idx)
        )
        return (
            n_sentences,
            to_list_array(
                sentence_idx - sizes_to_offsets(n_sentences)[text_idx], n_hits
            ),
            to_list_array(cue_idx, n_hits),
        )

    result_schema = "n_sentences long, sentences array<int>, cues array<int>"
    table = (
        map_texts(sample, find_cue_hits, result_schema, ["doc_id", "label"])
        .toArrow()
        .sort_by("doc_id")
    )
    n_sentences = table["n_sentences"].to_numpy()
    bag_idx = sizes_to_group_ids(pc.list_value_length(table["cues"]).to_numpy())
    global_sentence_idx = sizes_to_offsets(n_sentences)[bag_idx] + flatten_list_array(
        table["sentences"]
    )
    _, first_hit, sentence_idx = np.unique(
        global_sentence_idx, return_index=True, return_inverse=True
    )
    return SentenceBags(
        table["label"].to_numpy(),
        bag_idx[first_hit],
        sentence_idx,
        flatten_list_array(table["cues"]),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> ToxicityModel:
    """Fit a sentence-level toxicity model from document labels, using a sample limited by ``bound``.

    Weights are non-negative, so benign words cannot cancel out an insult, and an L1 penalty removes redundant
    cues. With no labels, or only one class, the model has no cues and all sentences get the same score.
    """
    sample = sample_labelled_docs(docs, labels, label, bound)
    cues, lr_stats = _select_toxic_features(sample)
    penalties = _CUE_PENALTY * (_MIN_EVIDENCE / lr_stats) ** 3
    bags = _collect_sentence_bags(sample, cues)
    weights = np.zeros(len(cues))
    bias = np.full(1, _PRIOR_BIAS)
    optimiser = Adam([weights, bias])
    rng = np.random.default_rng(seed)
    for step in range(_TRAINING_STEPS):
        weight_grad, bias_grad = bags.thinned(rng).gradients(weights, bias)
        optimiser.step(
            [weight_grad + penalties, bias_grad + 0.1 * (bias - _PRIOR_BIAS)],
            0.4 * (1 - step / _TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], float(bias[0]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's toxicity ``score`` (0 to 1) and ``offending`` sentences (``start``, ``end``, ``score``).

    A sentence is flagged if it scores at least 0.5, or if its document does and it has the document's highest
    sentence score (including ties). Sentences without a cue are never flagged. A text without words has no
    sentences and scores 0.
    """

    def score_batch(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
        text_idx, start, end, sentence_idx, cue_idx, has_words = CandidateSentences.of(
            texts, model.cues
        )
        hazards = _noisy_or_hazards(
            model.bias
            + np.bincount(sentence_idx, model.weights[cue_idx], len(text_idx)),
            model.bias,
        )
        leaks = np.logaddexp(0, model.bias) * has_words
        doc_scores = 1.0 - np.exp(-leaks - np.bincount(text_idx, hazards, len(texts)))
        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_idx, sentence_scores)
        is_offending = (
            (doc_scores[text_idx] >= TOXIC_SCORE_THRESHOLD)
            & (
                sentence_scores
                >= np.minimum(max_scores[text_idx], TOXIC_SCORE_THRESHOLD)
            )
            & (sentence_scores > 0)
        )
        spans = pa.StructArray.from_arrays(
            [start, end, sentence_scores], ["start", "end", "score"]
        )
        return doc_scores, to_list_array(
            spans.filter(is_offending),
            np.bincount(text_idx[is_offending], minlength=len(texts)),
        )

    result_schema = "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
    return map_texts(docs, score_batch, result_schema, keep)
