import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from roomtide.llm import jobs
from roomtide.llm.katz import (
    KatzModel,
    TaskLimits,
    fit_katz,
    good_turing_discounts,
    score_with_katz,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import collect_as_dict, read_input

START, END = object(), object()


def tokens(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


class ReferenceKatzModel:
    """Reference Katz backoff model implemented with dictionaries and explicit recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            sequence = [START, *tokens(text)]
            for i in range(1, len(sequence)):
                for length in range(min(order, i + 1)):
                    self.followers[tuple(sequence[i - length : i])][sequence[i]] += 1
        count_histograms = [Counter() for _ in range(order)]
        for history, counts in self.followers.items():
            count_histograms[len(history)].update(counts.values())
        self.discounts = [
            good_turing_discounts(histogram) for histogram in count_histograms
        ]
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def seen(self, history):
        counts = self.followers[history]
        discounted_counts = {
            word: n * self.discounts[len(history)][min(n, 6)]
            for word, n in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        return {word: n / total for word, n in discounted_counts.items()}

    def backoff(self, history):
        lower_order_mass = (
            sum(self.probability(word, history[1:]) for word in self.seen(history))
            if history
            else 0
        )
        return (1 - sum(self.seen(history).values())) / (1 - lower_order_mass)

    def probability(self, word, history):
        if word in self.seen(history):
            return self.seen(history)[word]
        lower_order_prob = (
            self.probability(word, history[1:])
            if history
            else 1 / (len(self.followers[()]) + 1)
        )
        return self.backoff(history) * lower_order_prob

    def row(self, text):
        sequence = [START, *tokens(text)]
        counts = self.followers[()]
        histories = [
            tuple(sequence[max(i - self.order + 1, 0) : i])
            for i in range(1, len(sequence))
        ]
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        return pytest.approx(
            (
                len(sequence) - 1,
                sum(word in counts for word in sequence[1:]),
                sum(
                    log10((counts[word] + 0.1) / smoothed_total)
                    for word in sequence[1:]
                ),
                sum(map(log10, map(self.probability, sequence[1:], histories))),
            ),
            rel=1e-9,
        )


RESULT_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


def make_zipf_texts(seed, n_texts):
    rng = random.Random(seed)
    return [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, 30)))
        for _ in range(n_texts)
    ]


def test_discounts_follow_the_good_turing_formula():
    discounts = good_turing_discounts({1: 1200, 2: 300, 3: 120, 4: 60, 5: 36, 6: 20})
    assert discounts == pytest.approx(
        [1, *((ratio - 0.1) / 0.9 for ratio in (0.5, 0.6, 2 / 3, 0.75, 2 / 3)), 1]
    )
    assert (
        good_turing_discounts({})
        == good_turing_discounts({1: 2, 2: 9, 6: 5})
        == [1] * 7
    )


def test_probabilities_sum_to_one_for_every_history():
    model = ReferenceKatzModel(make_zipf_texts(1, 60), 3)
    vocabulary = list(model.followers[()])
    for history in [*model.followers, ("never", "seen")]:
        oov_mass = (len(vocabulary) + 1) * model.probability("unknown", history)
        assert oov_mass + sum(
            model.probability(word, history) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, fan_out", [(1, 100), (2, 3), (4, 100)])
def test_scores_match_reference_across_chunks_shards_and_fan_out(spark, order, fan_out):
    limits = TaskLimits(chunk_bytes=700, shard_ngrams=100, fan_out=fan_out)
    train_texts = [*make_zipf_texts(1, 300), "W1\tÉ é\x0bw2 w3\x1cw4 "]
    eval_texts = [*train_texts[-20:], *make_zipf_texts(2, 40), "", None]
    model = fit_katz(documents(spark, train_texts).repartition(3), order, sizing=limits)
    result_df = score_with_katz(
        documents(spark, eval_texts).repartition(3), model, limits
    )
    reference = ReferenceKatzModel(train_texts, order)
    assert collect_as_dict(result_df, "doc_id", RESULT_COLUMNS) == {
        i: reference.row(text) for i, text in enumerate(eval_texts)
    }


def test_job_trains_on_90_percent_and_beats_baseline_on_holdout(spark, small_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_input(small_data, "documents").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 2
    )
    rows = jobs.document_likelihoods(spark, small_data).collect()
    assert {
        row.doc_id: tuple(row[name] for name in RESULT_COLUMNS) for row in rows
    } == {doc_id: reference.row(text) for doc_id, text in texts.items()}
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {reference.followers[()].total()}
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_reloaded_model_scores_edge_case_rows(spark, store_dir):
    docs = make_edge_case_documents(spark)
    fit_katz(docs, folder=store_dir)
    rows = score_with_katz(docs, KatzModel.load(spark, store_dir)).collect()
    reference = ReferenceKatzModel([row[1] for row in EDGE_CASE_ROWS], 2)
    text_by_id = {row[0]: row[1] for row in EDGE_CASE_ROWS}
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(
        tuple(row[name] for name in RESULT_COLUMNS)
        == reference.row(text_by_id[row.doc_id])
        for row in rows
    )


def test_empty_training_and_scoring_inputs(spark):
    model = fit_katz(documents(spark, []))
    assert collect_as_dict(
        score_with_katz(documents(spark, ["a b"]), model), "doc_id", RESULT_COLUMNS
    ) == {0: (3, 0, 0.0, 0.0)}
    assert score_with_katz(documents(spark, []), model).collect() == []
