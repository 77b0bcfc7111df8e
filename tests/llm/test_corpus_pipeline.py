"""Tests for the corpus pipeline. The email address in this file is fictitious."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from roomtide.llm import jobs
from roomtide.sources.scratch import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import collect_as_dict

LEAKED_TEXT = random_text(5, 30)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def tables(spark, data_dir):
    create_local_df(
        spark, [(0, LEAKED_TEXT)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tables):
    original_text = random_text(1, 2000)
    texts = [
        original_text,
        f"{original_text} indeed",
        "1234 5678",
        f"{random_text(2, 50)} {LEAKED_TEXT}",
        f"{random_text(3, 50)} write to someone@example.org",
        random_text(4, 50),
    ]
    cyrillic_df = create_local_df(
        spark, [(6, "слова другого алфавита", None, None, None)], DOCUMENT_SCHEMA
    )
    documents(spark, texts).union(cyrillic_df).write.parquet(
        f"{tables}/documents.parquet"
    )
    token_ids_by_doc = {}
    for row in corpus_pipeline.run(spark, tables).orderBy("piece").collect():
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.token_ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_file())
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == {
        0: original_text,
        4: f"{random_text(3, 50)} write to [EMAIL]",
        5: texts[5],
    }


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [4, 5, 5, None]),
        ("simhash_near_dedup", [1, 4, 5, None, 7]),
        ("benchmark_decontamination", [1, 2, 3, 4, None, 7]),
        ("pii", [1, 2, 3, 4, 5, 5, None, 7]),
    ],
)
def test_document_stages_handle_edge_case_rows(spark, tables, name, kept):
    result_df = STAGES[name](spark, make_edge_case_documents(spark), tables)
    assert result_df.dtypes == documents(spark, []).dtypes
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)


def test_packing_keeps_all_edge_case_rows(spark, tables):
    first_pieces = (
        STAGES["best_fit_packing"](spark, make_edge_case_documents(spark), tables)
        .filter("piece = 0")
        .collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        [1, 2, 3, 4, 5, 5, None, 7]
    )


def test_language_id_drops_gibberish_and_keeps_natural_text(spark, medium_data):
    docs_df = jobs.read_table(spark, medium_data, "documents")
    gibberish_df = documents(
        spark, [random_text(seed, 20 + seed) for seed in range(100)]
    ).withColumn("doc_id", lit(-1))
    german_df = (
        docs_df.filter("lang = 'de' AND n_chars > 500").orderBy("doc_id").limit(1)
    )
    unlabelled_df = german_df.withColumns({"doc_id": lit(-2), "lang": lit(None)})
    lang_by_doc_id = collect_as_dict(
        STAGES["language_id"](
            spark, docs_df.union(gibberish_df).union(unlabelled_df), medium_data
        ),
        "doc_id",
        "lang",
    )
    assert (
        -1 not in lang_by_doc_id
        and lang_by_doc_id.pop(-2) == "de"
        and len(lang_by_doc_id) == docs_df.count()
    )
    lang_counts = Counter(
        row.lang
        for row in STAGES["language_id"](
            spark, docs_df, medium_data, wanted=["fr"]
        ).collect()
    )
    assert lang_counts["fr"] > 0.98 * max(
        lang_counts.total(), docs_df.filter("lang = 'fr'").count()
    )


def test_language_id_without_labels_drops_only_texts_without_letters(spark, tables):
    docs_df = documents(spark, ["words", "123", None], lang=None)
    assert [
        row.doc_id for row in STAGES["language_id"](spark, docs_df, tables).collect()
    ] == [0]


def test_empty_corpus_returns_no_rows(spark, tables):
    documents(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []
