"""Tests for review analysis. All review texts and model replies here are synthetic."""

import json
from itertools import islice, product
from string import ascii_lowercase

import pytest

from roomtide.operators import model_replies, student
from roomtide.plans import distillation
from roomtide.sources.scratch import create_local_df
from roomtide.sources.workspace import Workspace
from tests.support import deliver, make_input_df, collect_as_dict, to_pandas, utc

LEXICON = [
    {"term": "good", "polarity": 0.2, "subjectivity": 0.9},
    {"term": "péssimo", "polarity": -1.0},
]


def scores(*label_scores):
    return json.dumps(
        [[{"label": label, "score": score} for label, score in label_scores]]
    )


def make_replies_df(spark, task, bodies):
    replies = [
        {"review_id": i, "task": task, "body": body} for i, body in enumerate(bodies)
    ]
    return make_input_df(spark, "model_replies", replies)


def test_parse_hosted_replies_handles_sentiment_edge_cases(spark):
    cases = {
        scores(("Positive", 0.75), ("LABEL_0", 0.25)): ("Positive", 0.5, 0.75),
        scores(("negative", 0.9), ("positive", 0.5), ("label_0", 0.5)): (
            "Negative",
            0.0,
            0.5,
        ),
        scores(("mixed", 0.25), ("positive", "0.9")): ("Neutral", 0.0, 0.25),
        '[7, {"score": 1}, null]': ("Neutral", 0.0, 1.0),
        '{"error": "busy"}': ("Neutral", 0.0, 0.5),
        "[[]]": ("Neutral", 0.0, 0.5),
        "null": ("Neutral", 0.0, 0.5),
    }
    parsed_df = model_replies.parse_hosted_replies(
        make_replies_df(spark, "sentiment", [*cases, "[[", "[][]", None])
    )
    assert collect_as_dict(
        parsed_df, "review_id", ("label", "polarity", "confidence")
    ) == dict(enumerate(cases.values()))


def test_parse_hosted_replies_uses_first_valid_reply_per_task(spark):
    topics = [
        "room quality",
        "staff service",
        "staff service",
        "value for money",
        "room quality",
    ]
    aspects = {"labels": topics, "scores": [1, 0.9, 0.25, 0.375]}
    replies = [
        {"http_status": 503, "body": scores(("positive", 1))},
        {"body": "cut off ["},
        {"body": scores(("negative", 0.5))},
        {"body": scores(("positive", 1))},
        {"task": "irony", "body": scores(("non_irony", 0.9), ("irony", 0.65))},
        {"task": "aspects", "body": json.dumps(aspects)},
        {"review_id": 2, "body": "[]"},
        {"review_id": 2, "task": "irony", "body": scores(("IRONIC", 0.66))},
    ]
    parsed_df = model_replies.parse_hosted_replies(
        make_input_df(spark, "model_replies", replies)
    )
    assert collect_as_dict(parsed_df, "review_id", ("label", "sarcasm_flag")) == {
        1: ("Negative", False),
        2: ("Neutral", True),
    }
    assert collect_as_dict(
        model_replies.aspect_scores(parsed_df), "aspect", ("aspect_score", "band")
    ) == {
        "room": (0.5, "green"),
        "value": (-0.125, "red"),
    }


def test_parse_chat_replies_handles_edge_cases(spark):
    payload = {
        "label": "so-so",
        "polarity": 1,
        "themes": ["a", 2, None, "b"],
        "aspects": {"food": -0.5},
    }
    valid_cases = {
        f"```json\n{json.dumps(payload)}\n```": ("so-so", 1.0, "a, b", -0.5),
        '{"label": 3, "polarity": "0.4", "themes": "a", "aspects": [1]}': (
            "Neutral",
            0.0,
            "",
            None,
        ),
    }
    invalid_bodies = ["Sure! {}", "{} {}", "```JSON\n{}\n```", "[{}]", None]
    parsed_df = model_replies.parse_chat_replies(
        make_replies_df(spark, "llm", [*valid_cases, *invalid_bodies])
    )
    assert collect_as_dict(
        parsed_df, "review_id", ("label", "polarity", "themes", "aspect_food")
    ) == dict(enumerate(valid_cases.values()))


def test_every_teacher_reply_becomes_an_example_or_is_reported_as_skipped(
    spark, data_dir, store_dir
):
    bodies = [
        '{"text": "Caf\\u00e9\\n", "label": "Positive", "themes": ["food"]}',
        "{}",
        "{}",
        "{",
        None,
    ]
    timeout_reply = {"task": "teacher", "http_status": None}
    deliver(
        data_dir,
        model_replies=[
            *({"task": "teacher", "body": body} for body in bodies),
            timeout_reply,
        ],
    )
    examples_df = distillation.teacher_dataset_build(spark, data_dir, store_dir)
    assert collect_as_dict(examples_df, "reply_id", ("text", "label_rows")) == {
        1: ("Café\n", 1),
        2: (None, 2),
        3: (None, 2),
    }
    workspace = Workspace(spark, data_dir, store_dir)
    skip_reasons = collect_as_dict(
        workspace.table("teacher_skipped").read(), "reply_id", "reason"
    )
    assert skip_reasons == {4: "unreadable", 5: "unreadable", 6: "call_failed"}
    assert (
        collect_as_dict(
            workspace.table("teacher_examples").read(), "reply_id", "themes"
        )[1]
        == "food"
    )


def test_student_learns_teacher_labels_and_agrees_with_review_scores(
    spark, medium_data, store_dir
):
    predictions_pdf = to_pandas(
        distillation.student_sentiment_train(spark, medium_data, store_dir)
    )
    validation_pdf = predictions_pdf[predictions_pdf.split == "validation"]
    assert (
        validation_pdf.label.value_counts().to_dict()
        == (-(-3 * predictions_pdf.label.value_counts() // 20)).to_dict()
    )
    correct_pdf = validation_pdf[validation_pdf.label == validation_pdf.predicted_label]
    f1 = (
        2
        * correct_pdf.label.value_counts()
        / (
            validation_pdf.label.value_counts()
            + validation_pdf.predicted_label.value_counts()
        )
    )
    assert len(correct_pdf) / len(validation_pdf) >= 0.65 and f1.sum() / 3 >= 0.65

    model_dir = (
        Workspace(spark, medium_data, store_dir)
        .model(distillation.MODEL_NAME)
        .current()
    )
    metrics = spark.read.json(f"{model_dir}/metrics").first()
    assert (metrics.validation_rows, metrics.macro_f1) == (
        len(validation_pdf),
        pytest.approx(f1.sum() / 3),
    )

    scored_pdf = to_pandas(
        distillation.student_score_reviews(spark, medium_data, store_dir)
    )
    mean_scores = scored_pdf.groupby("predicted_label").score.mean()
    assert (
        scored_pdf.review_id.is_unique and scored_pdf.confidence.between(1 / 3, 1).all()
    )
    assert (
        mean_scores.Negative < mean_scores.Neutral < mean_scores.Positive
        and mean_scores.Positive - mean_scores.Negative >= 2
    )


@pytest.mark.parametrize("labels", [["Positive"], ["Neutral", "Positive"]])
def test_student_handles_missing_classes(spark, data_dir, labels):
    bodies = [
        json.dumps({"text": f"quite {label}", "label": label}) for label in labels * 4
    ]
    deliver(
        data_dir, model_replies=[{"task": "teacher", "body": body} for body in bodies]
    )
    predictions = distillation.student_sentiment_train(spark, data_dir).collect()
    assert all(row.label == row.predicted_label for row in predictions)


def test_student_predicts_uniform_probabilities_without_training_data(spark, data_dir):
    deliver(data_dir, model_replies=[])
    assert distillation.student_sentiment_train(spark, data_dir).collect() == []
    deliver(
        data_dir,
        model_replies=[
            {
                "task": "teacher",
                "body": json.dumps({"text": "fine", "label": "Neutral"}),
            }
        ],
    )
    (row,) = distillation.student_sentiment_train(spark, data_dir).collect()
    assert (row.split, row.confidence) == ("validation", pytest.approx(1 / 3))


def test_student_retains_rare_terms_in_large_vocabulary(spark):
    common_text = " ".join(
        map("".join, islice(product(ascii_lowercase, repeat=4), 270_000))
    )
    examples = [
        (1, f"{common_text} superb", "Positive", "train"),
        (2, f"{common_text} dismal", "Negative", "train"),
    ]
    model = student.train(
        create_local_df(
            spark, examples, "reply_id long, text string, label string, split string"
        )
    )
    texts_df = create_local_df(
        spark, [(1, "Superb!"), (2, "dismal unseen")], "id long, text string"
    )
    assert collect_as_dict(
        student.predict(model, texts_df), "id", ("predicted_label", "confidence")
    ) == {
        1: ("Positive", pytest.approx(2 / 3)),
        2: ("Negative", pytest.approx(2 / 3)),
    }
