import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import lit

from roomtide.llm import jobs, language_id
from roomtide.llm.language_id import (
    bundle_profiles,
    fit_prototypes,
    identify_language,
    letter_vectors,
)
from roomtide.sources.scratch import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, read_input


def reference_profile(text):
    @cache
    def encode_letter(letter, position):
        bits = np.unpackbits(letter_vectors(np.array([ord(letter)]))[0]).astype(int)
        return np.roll(1 - 2 * bits, 8 * (2 - position))

    padded_words = [f"\0{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower())]
    trigrams = Counter(
        word[i : i + 3] for word in padded_words for i in range(len(word) - 2)
    )
    trigram_vectors = [
        n.bit_length() * encode_letter(a, 0) * encode_letter(b, 1) * encode_letter(c, 2)
        for (a, b, c), n in trigrams.items()
    ]
    return sum(trigram_vectors, np.zeros(language_id.DIMENSIONS))


def test_profiles_match_reference_trigram_hypervectors():
    texts = [
        "The cat, the CAT; the cat!",
        "",
        "12 34",
        "ñandú 東京 a",
        random_text(1, 200),
    ]
    profiles = bundle_profiles(texts, np.arange(len(texts)))
    assert np.array_equal(profiles, [reference_profile(text) for text in texts])


def test_profiles_depend_on_letter_order():
    forward_profile, reversed_profile = bundle_profiles(
        ["abcdef", "fedcba"], np.arange(2)
    )
    assert (
        abs(forward_profile @ reversed_profile) / (forward_profile @ forward_profile)
        < 0.1
    )


def test_holdout_accuracy_exceeds_98_percent(spark, medium_data):
    labels_df = jobs.read_table(spark, medium_data, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        jobs.document_languages(spark, medium_data).join(labels_df, "doc_id").collect()
    )
    assert len(rows) == labels_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98


def test_prototypes_do_not_depend_on_partitioning(spark):
    docs = documents(spark, [random_text(seed, 40) for seed in range(30)])
    assert np.array_equal(
        fit_prototypes(docs.coalesce(1)).vectors,
        fit_prototypes(docs.repartition(7)).vectors,
    )


def test_long_text_is_not_truncated_and_ties_break_alphabetically(spark):
    a_to_h_text = random_text(1, 300, "abcdefgh")
    s_to_z_text = random_text(2, 300, "stuvwxyz")
    train_df = (
        documents(spark, [a_to_h_text], "b")
        .union(documents(spark, [a_to_h_text], "a"))
        .union(documents(spark, [s_to_z_text], "z"))
    )
    docs = documents(
        spark,
        [
            a_to_h_text,
            random_text(3, 20, "abcdefgh") * 3000 + " " + s_to_z_text,
            "1234 ?!",
            "слова другого алфавита",
        ],
    )
    actual = collect_as_dict(
        identify_language(docs, fit_prototypes(train_df)),
        "doc_id",
        ("lang_pred", "score"),
    )
    assert (
        actual[0] == ("a", pytest.approx(1))
        and actual[1][0] == "z"
        and actual[2] == ("und", 0)
    )
    assert actual[3][1] < language_id.CHANCE_SCORE


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    result_df = identify_language(
        docs, fit_prototypes(docs), keep=["doc_id", "SCORE", "kept0"]
    )
    assert result_df.columns == ["doc_id", "kept0", "lang_pred", "score"]
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "en"),
        (5, "en"),
        (5, "en"),
        (None, "en"),
        (7, "en"),
    ]
    assert Counter(
        (row.doc_id, row.lang_pred) for row in result_df.collect()
    ) == Counter(expected)


def test_handles_invalid_utf8_and_special_characters_in_column_names(spark):
    # Synthetic input with deliberately invalid UTF-8.
    docs = documents(spark, ["x"]).withColumns(
        {"text": lit(b"word \xff").cast("string"), "a.b`c": lit(1)}
    )
    (row,) = identify_language(docs, fit_prototypes(docs), keep=["a.b`c"]).collect()
    assert row.asDict() == {"a.b`c": 1, "lang_pred": "en", "score": pytest.approx(1)}


def test_unlabelled_and_empty_inputs(spark):
    unlabelled_df = documents(spark, ["some words"], lang=None)
    assert identify_language(
        unlabelled_df, fit_prototypes(unlabelled_df)
    ).collect() == [(0, "und", 0.0)]
    assert (
        identify_language(
            documents(spark, []), fit_prototypes(documents(spark, []))
        ).collect()
        == []
    )


def test_scores_large_language_set_in_multiple_passes(spark):
    # The first and last languages share the same text, so they tie across passes.
    rows = [
        (i, random_text(i % 2049, 8), f"l{i:04d}", None, None) for i in range(2050)
    ] + [(-1, None, None, None, None)]
    docs = with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))
    actual = collect_as_dict(
        identify_language(docs, fit_prototypes(docs), keep=docs.columns),
        "doc_id",
        "lang_pred",
    )
    assert actual == {-1: "und", **{i: f"l{i % 2049:04d}" for i in range(2050)}}


def test_job_matches_reference(spark, small_data):
    docs = read_input(small_data, "documents").to_pandas()
    held_out = docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1)
    profiles = np.array([reference_profile(text) for text in docs.text])
    languages = sorted(set(docs.lang[~held_out].dropna()))
    prototypes = np.array(
        [
            profiles[~held_out & (docs.lang == language)].sum(axis=0)
            for language in languages
        ]
    )
    norm_products = np.outer(
        np.linalg.norm(profiles, axis=1).clip(1), np.linalg.norm(prototypes, axis=1)
    )
    cosines = profiles @ prototypes.T / norm_products
    predictions = np.where(
        profiles.any(axis=1), np.array(languages)[cosines.argmax(axis=1)], "und"
    )
    expected = zip(
        held_out, predictions, map(pytest.approx, cosines.max(axis=1).clip(0))
    )
    actual = collect_as_dict(
        jobs.document_languages(spark, small_data),
        "doc_id",
        ("held_out", "lang_pred", "score"),
    )
    assert actual == dict(zip(docs.doc_id, expected))
