"""Training utilities shared by the two classifiers: bounded sampling of labelled documents and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    xxhash64,
)

from roomtide.llm.staging import stage
from roomtide.llm.texts import sanitized_text
from roomtide.operators.grouping import top_n_per_group
from roomtide.sources.scratch import create_local_df


class SampleLimits(NamedTuple):
    """Size limits for a training sample. Sampled texts are never truncated, and scoring still covers every row."""

    max_rows: int = 20_000
    max_bytes: int = 64 << 20


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Sample labelled documents in hash order within ``limits``, returning ``doc_id``, ``label`` (0 or 1) and ``text``.

    Null ids and null labels are dropped. Rows are deduplicated by id, keeping the maximum label and the
    lexicographically greatest text. Among exact duplicate texts, only the labelled one with the smallest id is kept.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    doc_labels = (
        labels.groupBy(doc_id)
        .agg(F.max((col(label_col).cast("int") > 0).cast("int")).alias("label"))
        .dropna()
    )
    doc_metadata = docs.groupBy(doc_id).agg(
        coalesce(F.max(octet_length("text")), lit(0)).alias("size"),
        F.max(xxhash64("text")).alias("content"),
    )
    deduplicated = top_n_per_group(
        doc_labels.join(doc_metadata, "doc_id"), ["content"], ["doc_id"], 1
    )
    candidates = deduplicated.orderBy(xxhash64("doc_id"), "doc_id").limit(
        limits.max_rows
    )
    selected_rows = []
    remaining_bytes = limits.max_bytes
    for row in candidates.collect():
        if row.size <= remaining_bytes:
            selected_rows.append((row.doc_id, row.label))
            remaining_bytes -= row.size
    selected_df = broadcast(
        create_local_df(docs.sparkSession, selected_rows, "doc_id long, label int")
    )
    sample = docs.select(doc_id, sanitized_text().alias("text")).join(
        selected_df, "doc_id"
    )
    return stage(
        top_n_per_group(sample, ["doc_id"], [desc("text")], 1).select(
            "doc_id", "label", "text"
        )
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self.parameters, self.steps = parameters, 0
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        for param, grad, mean, mean_sq in zip(
            self.parameters, gradients, self.means, self.squares, strict=True
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            param -= (
                learning_rate
                * mean
                / (1 - 0.9**self.steps)
                / (np.sqrt(mean_sq / (1 - 0.99**self.steps)) + 1e-8)
            )
