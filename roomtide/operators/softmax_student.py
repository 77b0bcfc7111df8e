"""A student classifier that needs no vocabulary table: hashed TF-IDF features and softmax regression.

The model size is fixed by the number of hash buckets, regardless of vocabulary size. The model is shipped to the
executors, so scoring is a projection with no join or shuffle and also works on streams. Terms include both
unigrams and bigrams, which lets the model distinguish "not good" from "good".
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_position,
    col,
    concat,
    lit,
    size,
    zip_with,
)

from roomtide.functions.text import words
from roomtide.operators.model_replies import LABELS
from roomtide.operators.sampling import TRAIN

NUM_HASH_BUCKETS = 2**16
# The L2 penalty is divided by the training row count, so regularization weakens as the training set grows.
L2_PENALTY = 0.1
MAX_ITERATIONS = 30


def _with_terms(df: DataFrame) -> DataFrame:
    next_words = F.slice("_words", 2, size("_words"))
    bigrams = array_compact(
        zip_with(
            "_words", next_words, lambda left, right: concat(left, lit(" "), right)
        )
    )
    return df.withColumn("_words", words(col("text"))).withColumn(
        "_terms", concat("_words", bigrams)
    )


def train(
    examples_df: DataFrame, hash_slots: int = NUM_HASH_BUCKETS
) -> PipelineModel | None:
    """Fit on the ``train`` rows of ``student.split_examples``, or return None if there are none."""
    train_df = examples_df.filter(col("split") == TRAIN)
    n_rows = train_df.count()
    if not n_rows:
        return None
    stages = [
        HashingTF(inputCol="_terms", outputCol="_counts", numFeatures=hash_slots),
        IDF(inputCol="_counts", outputCol="_weighted", minDocFreq=1),
        Normalizer(inputCol="_weighted", outputCol="_features"),
        LogisticRegression(
            featuresCol="_features",
            labelCol="_class",
            rawPredictionCol="_margins",
            probabilityCol="_chances",
            predictionCol="_choice",
            family="multinomial",
            regParam=L2_PENALTY / n_rows,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        ),
    ]
    # List all labels in the metadata so that a class missing from the training data still gets an index.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(LABELS)}}
    label_index = (array_position(lit(list(LABELS)), col("label")) - 1).cast("double")
    return Pipeline(stages=stages).fit(
        _with_terms(train_df).select(
            "_terms", label_index.alias("_class", metadata=label_metadata)
        )
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``predicted_label`` and its probability, ``confidence``, in a batch or stream."""
    return model.transform(_with_terms(df)).select(
        *df.drop("text").columns,
        lit(list(LABELS))[col("_choice").cast("int")].alias("predicted_label"),
        array_max(vector_to_array("_chances")).alias("confidence"),
    )
