"""Exact classification metrics, computed for any number of groups at once.

Each prediction row has a score ``cancel_prob`` and a label ``is_canceled``. Predictions are aggregated into
counts before any sorting, so the work after the first pass does not scale with the number of input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from roomtide.functions.numeric import TOLERANCE, sum_columns, safe_divide
from roomtide.functions.reshape import explode_cases

THRESHOLD_PCT_RANGE = (10, 90)
_SCORE_BINS = 2**16


def _count_outcomes(
    predictions: DataFrame, keys: Sequence[str], score: Column
) -> DataFrame:
    is_positive = col("is_canceled") == 1
    return predictions.groupBy(*keys, score.alias("score")).agg(
        count_if(is_positive).alias("n_positive"),
        count_if(~is_positive).alias("n_negative"),
    )


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return safe_divide(2 * tp, 2 * tp + fp + fn)


def threshold_sweep(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and F1 at each whole-percent threshold from 10% to 90%.

    ``is_best`` marks the threshold with the highest F1, breaking ties by the lowest threshold.
    """
    counts_by_pct = _count_outcomes(
        predictions, keys, floor((col("cancel_prob") + TOLERANCE) * 100)
    )
    predicted_positive = col("score") >= col("threshold_pct")
    cells = {
        "tp": (predicted_positive, "n_positive"),
        "fp": (predicted_positive, "n_negative"),
        "fn": (~predicted_positive, "n_positive"),
        "tn": (~predicted_positive, "n_negative"),
    }
    f1_window = Window.partitionBy(*keys).orderBy(desc("f1"), "threshold_pct")
    return (
        counts_by_pct.withColumn(
            "threshold_pct", explode(sequence(*map(lit, THRESHOLD_PCT_RANGE)))
        )
        .groupBy(*keys, "threshold_pct")
        .agg(
            *(
                F.sum(when(cond, col(count)).otherwise(0)).alias(name)
                for name, (cond, count) in cells.items()
            )
        )
        .withColumn("f1", _f1(col("tp"), col("fp"), col("fn")))
        .withColumn("is_best", row_number().over(f1_window) == 1)
    )


def _negatives_below(order_col: str, *partition_cols: str) -> Column:
    negatives = col("n_negative")
    return (
        F.sum(negatives).over(Window.partitionBy(*partition_cols).orderBy(order_col))
        - negatives
    ).cast("double")


def _sum_pair_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins"))
    )


def roc_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, with ties counting as half.

    Pairs are counted without being materialized: first within narrow score bins, which distributes a large group
    across many tasks, then across bins using their totals.
    """
    counts_by_score = (
        _count_outcomes(predictions, keys, col("cancel_prob"))
        .withColumn("band", floor(col("score") * _SCORE_BINS))
        .withColumn(
            "wins",
            col("n_positive")
            * (_negatives_below("score", *keys, "band") + col("n_negative") / 2),
        )
    )
    return roc_auc_from_bins(_sum_pair_counts(counts_by_score, *keys, "band"), keys)


def roc_auc_from_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC AUC from the ``n_positive``, ``n_negative`` and within-bin ``wins`` of each score bin (``band``)."""
    positives = col("n_positive")
    negatives = col("n_negative")
    pair_counts = bins.withColumn(
        "wins", col("wins") + positives * _negatives_below("band", *keys)
    )
    auc = try_divide("wins", positives.cast("double") * negatives).alias("auc")
    return _sum_pair_counts(pair_counts, *keys).select(*keys, positives, negatives, auc)


def class_report(confusion: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class, macro and weighted precision, recall and F1 for each ``threshold_sweep`` row."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn

    def compute_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "precision_score": safe_divide(true_pos, true_pos + false_pos),
            "recall_score": safe_divide(true_pos, true_pos + false_neg),
            "f1": _f1(true_pos, false_pos, false_neg),
        }

    pos_metrics = compute_metrics(tp, fp, fn)
    neg_metrics = compute_metrics(tn, fn, fp)

    def average_metrics(weight: Column | float) -> dict[str, Column]:
        return {
            name: weight * pos_metrics[name] + (1 - weight) * neg_metrics[name]
            for name in pos_metrics
        }

    report_rows = {
        "canceled": {**pos_metrics, "support": tp + fn},
        "not_canceled": {**neg_metrics, "support": tn + fp},
        "macro": {**average_metrics(0.5), "support": total},
        "weighted": {**average_metrics((tp + fn) / total), "support": total},
    }
    accuracy = ((tp + tn) / total).alias("accuracy")
    report = confusion.select(
        *keys, "threshold_pct", tp, fp, fn, tn, explode_cases("row_name", report_rows)
    )
    return report.select(
        *keys,
        "row_name",
        "threshold_pct",
        tp,
        fp,
        fn,
        tn,
        accuracy,
        *pos_metrics,
        "support",
    )


def multiclass_scores(
    condition: Column, actual: Column, predicted: Column, labels: Sequence[str]
) -> list[Column]:
    """Return aggregate expressions for accuracy and macro F1 over the rows that match ``condition``."""

    def compute_label_f1(label: str) -> Column:
        is_actual = condition & (actual == label)
        is_predicted = condition & (predicted == label)
        return safe_divide(
            2 * count_if(is_actual & is_predicted),
            count_if(is_actual) + count_if(is_predicted),
        )

    return [
        try_divide(
            count_if(condition & (actual == predicted)), count_if(condition)
        ).alias("accuracy"),
        (sum_columns(map(compute_label_f1, labels)) / len(labels)).alias("macro_f1"),
    ]
