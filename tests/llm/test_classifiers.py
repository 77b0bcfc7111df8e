"""Tests for the toxicity and quality classifiers. The toxic terms in this file are made-up nonsense words."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from roomtide.llm import jobs, quality, toxicity
from roomtide.llm.arrays import sigmoid
from roomtide.llm.training import SampleLimits, sample_labelled_docs
from roomtide.sources.scratch import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
CLASSIFIERS = [
    (toxicity.fit_toxicity, toxicity.score_toxicity),
    (quality.fit_quality, quality.score_quality),
]


def labels(spark, targets):
    return create_local_df(
        spark,
        [(doc_id, target, target) for doc_id, target in enumerate(targets)],
        LABEL_SCHEMA,
    )


def numerical_gradient(loss_fn, params):
    """Approximate the loss gradient by central differences, perturbing ``params`` in place and then restoring it."""
    gradient = np.zeros_like(params)
    for index in np.ndindex(params.shape):
        params[index] += 1e-6
        loss_plus = loss_fn()
        params[index] -= 2e-6
        gradient[index] = (loss_plus - loss_fn()) / 2e-6
        params[index] += 1e-6
    return pytest.approx(gradient, abs=1e-6)


def test_noisy_or_gradient_matches_finite_differences():
    bags = toxicity.SentenceBags(
        *map(np.array, ([1, 0, 1], [0, 0, 1], [0, 0, 1, 2], [0, 1, 1, 0]))
    )
    weights = np.array([0.7, 1.9])
    bias = np.array([-2.0])

    def compute_loss():
        p_clean_both, p_clean_second, p_clean_first, p_clean_baseline = 1 / (
            1 + np.exp(bias + [weights.sum(), weights[1], weights[0], 0])
        )
        return -np.log(
            (1 - p_clean_both * p_clean_second / p_clean_baseline)
            * p_clean_first
            * (1 - p_clean_baseline)
        )

    assert bags.gradients(weights, bias) == (
        numerical_gradient(compute_loss, weights),
        numerical_gradient(compute_loss, bias),
    )


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = quality.AttentionNetwork.untrained(rng)
    network.classifier[:] = rng.standard_normal(len(network.classifier))
    features = rng.standard_normal((7, quality.N_FEATURES))
    sizes = np.array([1, 4, 2])
    targets = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(
            np.abs(1 - targets - network.read(features, sizes).scores)
        ).mean()

    for gradient, params in zip(network.gradients(features, sizes, targets), network):
        assert gradient == numerical_gradient(compute_loss, params)


def test_locates_toxic_sentence_from_document_level_labels(spark):
    rng = random.Random(1)
    vocabulary = random_text(0, 40).split()

    def make_sentence(*extra_words):
        return " ".join([*rng.choices(vocabulary, k=6), *extra_words])

    targets = [int(i % 4 == 0) for i in range(200)]
    train_texts = [
        ". ".join(
            [make_sentence(), make_sentence(*["blargh"] * target), make_sentence()]
        )
        for target in targets
    ]
    model = toxicity.fit_toxicity(documents(spark, train_texts), labels(spark, targets))
    test_texts = [
        "Fine ☀ words. You BLARGH, you! Fine again.",
        "Fine words only.",
        f"{LONG_TEXT}.\nblargh",
    ]
    results = collect_as_dict(
        toxicity.score_toxicity(documents(spark, test_texts), model),
        "doc_id",
        ("score", "offending"),
    )
    assert [results[doc_id][0] > 0.5 for doc_id in range(3)] == [True, False, True]
    flagged_sentences = [
        [test_texts[doc_id][span["start"] : span["end"]] for span in results[doc_id][1]]
        for doc_id in range(3)
    ]
    assert flagged_sentences == [["You BLARGH, you"], [], ["blargh"]]


def test_combines_sentence_scores_with_noisy_or_and_flags_all_ties(spark):
    toxic_features = toxicity.Sentences.of(["zo"]).features
    model = toxicity.ToxicityModel(toxic_features, np.array([np.log(6)]), np.log(1 / 9))
    (row,) = toxicity.score_toxicity(
        documents(spark, ["zo zo. calm. zo"]), model
    ).collect()
    assert row.score == pytest.approx(1 - 0.9 * (2 / 3) ** 2)
    assert row.offending == [
        (0, 5, pytest.approx(1 / 3)),
        (13, 15, pytest.approx(1 / 3)),
    ]


def test_long_clean_documents_are_not_flagged_as_toxic(spark, medium_data):
    docs_df, labels_df = (
        jobs.read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(docs_df, labels_df)
    rows = toxicity.score_toxicity(
        docs_df.join(labels_df, "doc_id"), model, ["text", "toxic"]
    ).collect()
    # Exclude the few clean documents with a word that is toxic in other contexts, since such evidence does accumulate.
    baseline_texts = [
        row.text
        for row in rows
        if row.toxic == 0 and row.score <= sigmoid(model.bias) + 1e-12
    ]
    assert len(baseline_texts) > 0.98 * sum(row.toxic == 0 for row in rows)
    clean_text = "\n".join(baseline_texts)
    _, toxic_sentence = max(
        (span.score, row.text[span.start : span.end])
        for row in rows
        for span in row.offending
    )
    test_texts = [
        clean_text,
        "Have a nice day. " * 20_000,
        f"{clean_text}\n{toxic_sentence}\n{clean_text}",
    ]
    results = collect_as_dict(
        toxicity.score_toxicity(documents(spark, test_texts), model),
        "doc_id",
        ("score", "offending"),
    )
    assert len(clean_text.split()) > 100_000 and [
        results[doc_id][0] >= 0.5 for doc_id in range(3)
    ] == [False, False, True]
    assert [
        [test_texts[doc_id][span["start"] : span["end"]] for span in results[doc_id][1]]
        for doc_id in range(3)
    ] == [[], [], [toxic_sentence]]


def test_attention_focuses_on_single_corrupted_passage(spark):
    def make_text(seed, is_corrupted):
        passages = [random_text(10 * seed + i, quality.PASSAGE_WORDS) for i in range(5)]
        if is_corrupted:
            passages[seed % 5] = " ".join(
                f"{word}$$$" for word in passages[seed % 5].split()
            )
        return " ".join(passages)

    targets = [int(i % 3 > 0) for i in range(90)]
    docs_df = documents(
        spark, [make_text(i, not target) for i, target in enumerate(targets)]
    )
    model = quality.fit_quality(docs_df, labels(spark, targets))
    test_texts = [make_text(104, True), make_text(105, False)]
    results = collect_as_dict(
        quality.score_quality(documents(spark, test_texts), model),
        "doc_id",
        ("score", "focus"),
    )
    (corrupted_score, focus), (clean_score, _) = results[0], results[1]
    assert corrupted_score < 0.3 < 0.7 < clean_score and focus["weight"] > 0.5
    assert (
        test_texts[0][focus["start"] : focus["end"]].count("$$$")
        == quality.PASSAGE_WORDS
    )


def test_quality_scores_match_reference_and_focus_ties_resolve_to_first_passage(spark):
    rng = np.random.default_rng(2)
    network = quality.AttentionNetwork.untrained(rng)
    network.classifier[:] = rng.standard_normal(len(network.classifier))
    model = quality.QualityModel(network, np.zeros(quality.N_FEATURES))

    def reference_score(text):
        total_weight, weighted_sum = 0, 0
        for passage in model.inputs(quality.Passages.of([text]).features):
            encoding = np.tanh(passage @ network.encoder + network.encoder_bias)
            weight = np.exp(
                np.tanh(encoding @ network.content)
                * sigmoid(encoding @ network.gate)
                @ network.attention
            )
            total_weight = total_weight + weight
            weighted_sum = weighted_sum + weight * encoding
        return sigmoid(
            weighted_sum / total_weight @ network.classifier
            + network.classifier_bias[0]
        )

    texts = [
        "",
        random_text(1, 3),
        random_text(2, 5 * quality.PASSAGE_WORDS) + " $$$ 123",
    ]
    scores = collect_as_dict(
        quality.score_quality(documents(spark, texts).coalesce(1), model),
        "doc_id",
        "score",
    )
    assert scores == pytest.approx(dict(enumerate(map(reference_score, texts))))
    network.attention[:] = 0
    focus = quality.score_quality(documents(spark, texts[2:]), model).first().focus
    assert focus.start == 0 and focus.weight <= 1 / 5


def test_passage_features_are_independent_of_batching():
    texts = ["a a b", "", "b a " * 150, " \n", "É | 12"]
    unbatched_features = np.vstack(
        [quality.Passages.of([text]).features for text in texts]
    )
    assert np.array_equal(quality.Passages.of(texts).features, unbatched_features)


@pytest.mark.parametrize(
    "job, label, least",
    [(jobs.document_toxicity, "toxic", 0.95), (jobs.document_quality, "quality", 0.97)],
)
def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, medium_data, data_dir, job, label, least
):
    labels_df = jobs.read_table(spark, medium_data, "labels")
    scored_df = job(spark, medium_data)
    evaluation_df = scored_df.join(labels_df, "doc_id")
    assert (
        np.mean(
            [
                row.predicted == row[label]
                for row in evaluation_df.filter("held_out").collect()
            ]
        )
        >= least
    )

    flipped_label = when(col("held_out"), 1 - col(label)).otherwise(col(label))
    evaluation_df.select("doc_id", flipped_label.alias(label)).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    texts_df = jobs.read_table(spark, medium_data, "documents").select("doc_id", "text")
    texts_df.write.parquet(f"{data_dir}/documents.parquet")
    assert collect_as_dict(job(spark, data_dir), "doc_id", "score") == pytest.approx(
        collect_as_dict(scored_df, "doc_id", "score")
    )


def test_sample_respects_limits_without_truncating_texts(spark):
    texts = [random_text(seed, 20) for seed in range(50)]
    docs_df = documents(spark, texts)
    labels_df = labels(spark, [1] * 50)
    assert (
        sample_labelled_docs(
            docs_df, labels_df, "toxic", SampleLimits(max_rows=7)
        ).count()
        == 7
    )
    rows = sample_labelled_docs(
        docs_df, labels_df, "toxic", SampleLimits(max_bytes=1000)
    ).collect()
    assert 800 < sum(len(row.text) for row in rows) <= 1000 and all(
        row.text == texts[row.doc_id] for row in rows
    )


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_handles_edge_case_rows(spark, fit, score):
    label_data = [
        (1, 1, 1),
        (2, 0, 0),
        (3, None, None),
        (5, 0, 0),
        (5, 1, 1),
        (None, 1, 1),
        (7, 0, 0),
        (404, 1, 1),
    ]
    docs_df = make_edge_case_documents(spark)
    label_data = with_conflicting_columns(
        create_local_df(spark, label_data, LABEL_SCHEMA)
    )
    assert collect_as_dict(
        sample_labelled_docs(docs_df, label_data, "toxic", SampleLimits()),
        "doc_id",
        "label",
    ) == {1: 1, 2: 0, 5: 1, 7: 0}
    rows = score(docs_df, fit(docs_df, label_data)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    scores = {row.doc_id: row.score for row in rows}
    assert all(0 <= value <= 1 for value in scores.values()) and scores[
        1
    ] == pytest.approx(scores[2])


@pytest.mark.parametrize(
    "fit, score, prior", [(*CLASSIFIERS[0], 0.0025), (*CLASSIFIERS[1], 0.5)]
)
def test_handles_empty_training_and_scoring_inputs(spark, fit, score, prior):
    model = fit(documents(spark, []), labels(spark, []))
    assert score(
        documents(spark, ["some words"]), model
    ).first().score == pytest.approx(prior, abs=1e-4)
    assert score(documents(spark, []), model).collect() == []
