"""Distillation jobs that train a local classifier on a large teacher model's labels to replace paid API calls."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roomtide.operators import model_replies, sentiment, softmax_student, student
from roomtide.sources.scratch import materialize
from roomtide.sources.workspace import Workspace

__all__ = [
    "teacher_dataset_build",
    "student_sentiment_train",
    "student_score_reviews",
    "distillation_gap",
    "student_comparison",
    "softmax_score_reviews",
]

EXAMPLE_TABLE = "teacher_examples"
MODEL_NAME = "student_sentiment"
SOFTMAX_MODEL = "softmax_sentiment"
COMPARISON_REPORT = "student_comparison"


def _write_teacher_examples(workspace: Workspace) -> DataFrame:
    return workspace.table(EXAMPLE_TABLE).replace(
        model_replies.teacher_examples(workspace.input("model_replies"))
    )


def _train_student(workspace: Workspace) -> DataFrame:
    """Train the student, save it with its metrics, and return its predictions on the teacher examples."""
    examples = student.split_examples(_write_teacher_examples(workspace))
    model = student.train(examples)
    predictions = student.predict(model, examples)
    with workspace.model(MODEL_NAME).new_version() as version_dir:
        model.save(f"{version_dir}/model")
        student.evaluate(predictions).write.json(f"{version_dir}/metrics")
    return predictions


def teacher_dataset_build(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the labelled review dataset from teacher replies, and report the label distribution and skipped replies."""
    workspace = Workspace(spark, data_dir, store_dir)
    examples = _write_teacher_examples(workspace)
    workspace.table("teacher_skipped").replace(
        model_replies.skipped_teacher_replies(workspace.input("model_replies"))
    )
    distribution = workspace.report("teacher_labels").replace(
        model_replies.label_distribution(examples)
    )
    return model_replies.with_label_counts(
        examples.drop("themes", *model_replies.ASPECT_COLUMNS), distribution
    )


def student_sentiment_train(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train the student classifier on the teacher's labels, then evaluate and save it."""
    return _train_student(Workspace(spark, data_dir, store_dir))


def _load_student(workspace: Workspace) -> student.StudentModel:
    model_store = workspace.model(MODEL_NAME)
    if not model_store.exists():
        _train_student(workspace)
    return student.StudentModel.load(workspace.spark, f"{model_store.current()}/model")


def student_score_reviews(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Score all guest reviews with the saved student classifier, training one first if none exists."""
    workspace = Workspace(spark, data_dir, store_dir)
    reviews = sentiment.each_review_once(workspace.input("reviews")).select(
        "review_id", "hotel_id", "score", "text"
    )
    return student.predict(_load_student(workspace), reviews)


def distillation_gap(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure how well the lexicon and the student agree with the paid engines' labels on real reviews."""
    workspace = Workspace(spark, data_dir, store_dir)
    reviews = sentiment.each_review_once(workspace.input("reviews"))
    replies = workspace.replies()
    student_predictions = student.predict(
        _load_student(workspace), reviews.select("review_id", "text")
    )
    labels = student_predictions.select(
        "review_id", col("predicted_label").alias("student")
    )
    results_by_engine = {
        "lexicon": sentiment.lexicon_scores(
            reviews, ["review_id"], workspace.input("lexicon")
        ),
        "hosted": model_replies.parse_hosted_replies(replies),
        "llm": model_replies.parse_chat_replies(replies),
    }
    for engine, results in results_by_engine.items():
        labels = labels.join(
            results.select("review_id", col("label").alias(engine)), "review_id", "left"
        )
    return student.agreement(labels, ["hosted", "llm"], ["lexicon", "student"])


def student_comparison(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    hash_slots: int = softmax_student.NUM_HASH_BUCKETS,
) -> DataFrame:
    """Train and save the TF-IDF softmax student, and compare it with naive Bayes on the same split.

    If there are no training examples, no softmax model is saved and only naive Bayes is reported.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    examples = materialize(student.split_examples(_write_teacher_examples(workspace)))

    def evaluate_model(model_name: str, predictions: DataFrame) -> DataFrame:
        return student.evaluate(predictions).select(lit(model_name).alias("model"), "*")

    report = evaluate_model(
        "naive_bayes", student.predict(student.train(examples), examples)
    )
    if model := softmax_student.train(examples, hash_slots):
        with workspace.model(SOFTMAX_MODEL).new_version() as version_dir:
            model.save(f"{version_dir}/pipeline")
        report = report.union(
            evaluate_model("tfidf_softmax", softmax_student.predict(model, examples))
        )
    return workspace.report(COMPARISON_REPORT).replace(report)


def softmax_score_reviews(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Score all guest reviews with the saved softmax student, training one first if none exists.

    If there are no teacher examples to train on, all predictions are null.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    model_store = workspace.model(SOFTMAX_MODEL)
    if not model_store.exists():
        student_comparison(spark, data_dir, workspace.store_dir)
    reviews = workspace.input("reviews").select(
        "review_id", "hotel_id", "score", "text"
    )
    if model_store.exists():
        predictions = softmax_student.predict(
            PipelineModel.load(f"{model_store.current()}/pipeline"), reviews
        )
    else:
        null_cols = {
            "predicted_label": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        predictions = reviews.drop("text").withColumns(null_cols)
    # Deduplicate after scoring to avoid shuffling the review text.
    return sentiment.each_review_once(predictions)
