"""All reviews and model replies built by these tests are synthetic."""

import json
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from roomtide.operators import softmax_student
from roomtide.plans import distillation, hosted_models
from roomtide.sources import files
from roomtide.sources.keyed_cache import KeyedCache
from roomtide.sources.scratch import create_local_df
from tests.support import deliver, make_input_df, read_input, to_pandas


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def try_parse_json(body):
    try:
        return [json.loads(body)]
    except (TypeError, ValueError):
        return []


def reference_call_stats(replies_by_task):
    """Return one review's expected engine, call count, retry count and total wait from its (status, body) replies."""
    call_counts, retry_delays = Counter(), []

    def replay_call(task):
        call_counts[task] += 1
        return (replies_by_task[task][call_counts[task] - 1 :] or [(None, None)])[0]

    def call_with_retries(task):
        status, body = replay_call(task)
        while status in (429, 503) and call_counts[task] < 4:
            estimates = [
                payload.get("estimated_time")
                for payload in try_parse_json(body)
                if isinstance(payload, dict)
            ]
            loading_delay = (
                min(max(estimates[0], 0), 30)
                if estimates and type(estimates[0]) in (int, float)
                else 20
            )
            retry_delays.append(
                3 * call_counts[task] if status == 429 else loading_delay
            )
            status, body = replay_call(task)
        return try_parse_json(body) if status == 200 else task != "sentiment"

    engine = "hosted"
    if not all(map(call_with_retries, ("sentiment", "irony", "aspects"))):
        status, body = replay_call("llm")
        payloads = try_parse_json(re.sub("```(json)?", "", body or ""))
        engine = (
            "llm"
            if status == 200 and payloads and isinstance(payloads[0], dict)
            else "lexicon"
        )
    return (
        engine,
        call_counts.total(),
        len(retry_delays),
        pytest.approx(sum(retry_delays)),
    )


def test_replay_caps_retries_falls_back_on_malformed_replies_and_skips_cached_texts(
    spark, data_dir, store_dir
):
    loading_bodies = [
        '{"estimated_time": 1, "estimated_time": 99}',
        '{"estimated_time": "5"}',
        '{"estimated_time": -2}',
    ]
    replies = [{"review_id": 1, "http_status": 429}] * 4 + [
        {"review_id": 1, "body": "[]"}
    ] * 3000
    replies += [
        {"review_id": 2, "http_status": 503, "body": body} for body in loading_bodies
    ]
    replies += [
        {"review_id": 2, "body": "[]"},
        {"review_id": 2, "task": "irony", "body": "[] and more"},
    ]
    replies += [
        {"review_id": 2, "task": "llm", "body": '{"label": "Negative"}'},
        {"review_id": 4, "body": "[]"},
    ]
    deliver(
        data_dir,
        reviews=[{"text": None}, {"text": "Loud"}],
        model_replies=replies,
        lexicon=[],
    )

    def run_replay():
        return sorted(
            map(
                tuple,
                hosted_models.hosted_call_replay(spark, data_dir, store_dir).collect(),
            )
        )

    assert run_replay() == [
        (1, 1, "lexicon", "Neutral", 5, 3, 18.0),
        (2, 1, "llm", "Negative", 6, 3, 50.0),
    ]
    deliver(
        data_dir,
        reviews=[{"review_id": 3, "text": " LOUD"}, {"review_id": 4, "text": "New"}],
    )
    assert run_replay()[1:] == [
        (2, 2, "llm", "Negative", 0, 0, 0.0),
        (4, 1, "hosted", "Neutral", 3, 0, 0.0),
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_cache_is_not_shuffled_and_survives_interrupted_write_and_catalog_loss(
    spark, store_dir, monkeypatch
):
    def make_entries_df(start, end):
        return spark.range(start, end).select(
            col("id").cast("string").alias("key"), "id"
        )

    def interrupt_write(*args):
        raise KeyboardInterrupt

    cache = KeyedCache(
        spark, f"{store_dir}/guest's cache", "key", "key string, id bigint", n_buckets=5
    )
    cache.add(make_entries_df(0, 100))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_text", interrupt_write)
        cache.add(make_entries_df(100, 200))
    cache.add(cache.missing(make_entries_df(50, 150)))
    assert len(list(Path(store_dir).rglob("*.parquet"))) == 3 * 5

    for table in spark.catalog.listTables(pattern="roomtide_cache_*"):
        spark.sql(f"DROP TABLE {table.name}")
    reopened_cache = KeyedCache(spark, cache.path, "key", cache.columns)
    misses_df = reopened_cache.missing(make_entries_df(0, 160))
    assert re.findall(
        r"Exchange hashpartitioning\(key#\d+, (\d+)\)", get_executed_plan(misses_df)
    ) == ["5"]
    assert "Bucketed: true" in get_executed_plan(misses_df)
    assert (
        sorted(row.id for row in misses_df.collect()) == list(range(150, 160))
        and reopened_cache.read().count() == 150
    )


def test_softmax_student_is_compared_with_naive_bayes_and_scores_without_join(
    spark, medium_data, store_dir
):
    report_pdf = to_pandas(
        distillation.student_comparison(spark, medium_data, store_dir)
    ).set_index("model")
    assert report_pdf.validation_rows.nunique() == 1 and set(report_pdf.index) == {
        "naive_bayes",
        "tfidf_softmax",
    }
    assert report_pdf.macro_f1["tfidf_softmax"] > max(
        0.9, report_pdf.macro_f1["naive_bayes"] - 0.02
    )
    scored_df = distillation.softmax_score_reviews(spark, medium_data, store_dir)
    assert "Join" not in get_executed_plan(
        scored_df
    ) and "EvalPython" not in get_executed_plan(scored_df)
    scored_pdf = to_pandas(scored_df)
    assert len(scored_pdf) == len(
        set(read_input(medium_data, "reviews")["review_id"].to_pylist())
    )
    assert (
        scored_pdf.groupby("predicted_label").score.mean().is_monotonic_increasing
        and scored_pdf.confidence.min() >= 1 / 3
    )


def test_softmax_student_uses_bigrams_and_handles_missing_labels(spark, data_dir):
    label_by_text = {
        "good": "Positive",
        "not good": "Negative",
        "bad": "Negative",
        "not bad": "Positive",
    }
    rows = [
        (i, text, label, "train")
        for i, (text, label) in enumerate([*label_by_text.items()] * 5)
    ]
    examples_df = create_local_df(
        spark, rows, "reply_id long, text string, label string, split string"
    ).coalesce(1)
    predictions = softmax_student.predict(
        softmax_student.train(examples_df, hash_slots=256), examples_df
    ).collect()
    assert all(row.predicted_label == row.label for row in predictions)
    single_class_model = softmax_student.train(
        examples_df.where("label = 'Negative'"), hash_slots=256
    )
    assert (
        softmax_student.predict(
            single_class_model, make_input_df(spark, "reviews", [{}])
        )
        .first()
        .predicted_label
        == "Negative"
    )
    deliver(data_dir, reviews=[{}], model_replies=[])
    assert (
        distillation.softmax_score_reviews(spark, data_dir).first().predicted_label
        is None
    )
