"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roomtide.sources.scratch import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score lang_pred held_out spans matches similarity contaminated digest node root row kept kept0 key length size "
    "count order shard chunk rank rank_no fingerprint component_id n_links copies space signature pivot can_link "
    "features offending focus n_tokens sequence_id offset start head segments section located trained best all"
).split()


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "en"
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_local_df(
        spark,
        [(doc_id, text, lang, "test", None) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("in the way")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words. Texts from different seeds have negligible overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


LONG_TEXT = random_text(99, 120_000)

EDGE_CASE_ROWS = [
    (1, None, "en", None, None),
    (2, "", None, "test", 0),
    (3, " \t\n", "en", "test", 3),
    (4, LONG_TEXT, "en", "test", len(LONG_TEXT)),
    (5, random_text(5, 30), "en", "test", 1),
    (5, random_text(5, 30), "en", "test", 1),
    (None, random_text(6, 30), "en", "test", 1),
    (7, "x" * 100_000, "en", "test", 100_000),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with null, empty, blank and very long texts, a duplicate row, a null id and conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    )


def reference_connected_components(
    nodes: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
