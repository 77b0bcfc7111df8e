"""A lightweight three-class sentiment classifier distilled from a teacher model's labels."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    count_if,
    element_at,
    exp,
    explode,
    explode_outer,
    inline,
    lit,
    log,
    when,
)

from roomtide.defaults import SEED
from roomtide.functions.numeric import sum_columns, fill_null
from roomtide.functions.reshape import make_struct
from roomtide.functions.text import words
from roomtide.operators.classifier_metrics import multiclass_scores
from roomtide.operators.model_replies import LABELS
from roomtide.operators.sampling import TRAIN, VALIDATION, stratified_split
from roomtide.sources import files
from roomtide.sources.scratch import materialize

HOLDOUT_FRACTIONS = {VALIDATION: Fraction(3, 20)}
# Decimal sums do not depend on summation order, so identical texts get identical results.
_LOG_PROB_TYPE = "decimal(18, 12)"


class StudentModel(NamedTuple):
    """A naive Bayes model: each label's log prior and a table of per-label log likelihoods for each ``word``."""

    log_priors: dict[str, float]
    word_table: DataFrame

    def save(self, path: str) -> None:
        self.word_table.write.parquet(f"{path}/words")
        files.write_text(
            self.word_table.sparkSession,
            f"{path}/priors.json",
            json.dumps(self.log_priors),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StudentModel:
        return cls(
            json.loads(files.read_text(spark, f"{path}/priors.json")),
            spark.read.parquet(f"{path}/words"),
        )


def split_examples(examples_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Keep teacher examples with non-null text and a valid label, and split them into train and validation."""
    valid_df = examples_df.filter(col("text").isNotNull() & col("label").isin(*LABELS))
    return stratified_split(
        valid_df.select("reply_id", "text", "label"),
        "reply_id",
        "label",
        HOLDOUT_FRACTIONS,
        seed,
    )


def train(examples_df: DataFrame) -> StudentModel:
    """Fit naive Bayes with Laplace smoothing on word presence in the ``train`` rows.

    The vocabulary stays in a DataFrame, so its size is not limited. If there are no ``train`` rows, the
    priors are uniform.
    """
    train_df = examples_df.filter(col("split") == TRAIN)
    class_counts = dict(
        sorted(train_df.groupBy("label").count().collect())
    ) or dict.fromkeys(LABELS, 1)
    word_counts_df = materialize(
        train_df.select(
            "label", explode(array_distinct(words(col("text")))).alias("word")
        )
        .groupBy("word")
        .agg(
            *(
                (count_if(col("label") == label) + 1).alias(label)
                for label in class_counts
            )
        )
    )
    totals = word_counts_df.agg(*map(F.sum, class_counts)).first()
    log_likelihoods = {
        label: log(col(label) / total).cast(_LOG_PROB_TYPE)
        for label, total in zip(class_counts, totals)
    }
    log_priors = {
        label: math.log(count / sum(class_counts.values()))
        for label, count in class_counts.items()
    }
    return StudentModel(log_priors, word_counts_df.withColumns(log_likelihoods))


def predict(model: StudentModel, df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``predicted_label`` and its probability, ``confidence``.

    Rows must be unique on the remaining columns. Out-of-vocabulary words are ignored, and ties are broken
    alphabetically by label.
    """
    keys = df.drop("text").columns
    log_scores = [
        fill_null(F.sum(label).cast("double"), 0.0) + prior
        for label, prior in model.log_priors.items()
    ]
    scored_df = (
        df.select(
            *keys, explode_outer(array_distinct(words(col("text")))).alias("word")
        )
        .join(model.word_table, "word", "left")
        .groupBy(*keys)
        .agg(array(*log_scores).alias("evidence"))
    )
    max_score = array_max("evidence")
    label = element_at(
        lit(list(model.log_priors)), array_position("evidence", max_score).cast("int")
    )
    confidence = 1 / sum_columns(
        exp(col("evidence")[index] - max_score)
        for index in range(len(model.log_priors))
    )
    return scored_df.select(
        *keys, label.alias("predicted_label"), confidence.alias("confidence")
    )


def evaluate(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the size of each split and the validation accuracy and macro F1."""
    is_validation = col("split") == VALIDATION
    return predictions_df.agg(
        count_if(~is_validation).alias("train_rows"),
        count_if(is_validation).alias("validation_rows"),
        *multiclass_scores(is_validation, col("label"), col("predicted_label"), LABELS),
    )


def agreement(
    labelled_df: DataFrame, paid_engines: Sequence[str], offline_engines: Sequence[str]
) -> DataFrame:
    """Compare the ``offline_engines`` label columns with each ``paid_engines`` column, treated as ground truth.

    Returns one row of counts per confusion matrix cell. Accuracy and macro F1 are null for an engine with no labels.
    """
    cells = []
    for engine in paid_engines:
        true_label, has_label = col(engine), col(engine).isin(*LABELS)
        scores = {
            name: multiclass_scores(has_label, true_label, col(name), LABELS)
            for name in offline_engines
        }
        metrics = {
            f"{name}_accuracy": accuracy for name, (accuracy, _) in scores.items()
        }
        metrics |= {
            f"{name}_f1": when(count_if(has_label) > 0, f1)
            for name, (_, f1) in scores.items()
        }
        for label, prediction in product(LABELS, LABELS):
            counts = {
                f"n_{name}": count_if((true_label == label) & (col(name) == prediction))
                for name in offline_engines
            }
            cells.append(
                make_struct(
                    paid_engine=engine,
                    paid_label=label,
                    offline_label=prediction,
                    **counts,
                    **metrics,
                )
            )
    return labelled_df.agg(array(*cells).alias("cells")).select(inline("cells"))
