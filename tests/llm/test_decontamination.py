import re
from collections import Counter

import numpy as np
import pytest

from roomtide.llm import jobs
from roomtide.llm.arrays import GOLDEN_GAMMA, mix64
from roomtide.llm.decontamination import (
    ItemIndex,
    find_contamination,
    window_fingerprints,
)
from roomtide.llm.hamming_index import HammingIndex
from roomtide.sources.scratch import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, read_input

BENCHMARK_SCHEMA = "item_id long, text string"


def items(spark, texts):
    return create_local_df(spark, enumerate(texts), BENCHMARK_SCHEMA)


def shingles(text):
    words = re.findall(r"[^\W_]+", text.casefold())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@pytest.mark.parametrize("radius", [0, 3, 10, 15])
def test_lower_bounds_prune_most_random_queries_and_keep_all_at_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints, random_queries = (
        rng.integers(2**64, size=size, dtype=np.uint64) for size in (40, 20_000)
    )
    index = HammingIndex(fingerprints, radius)
    assert len(index.in_question(random_queries)) < len(random_queries) / 20
    flip_masks = np.packbits(rng.random((4000, 64)).argsort(axis=1) < radius).view(
        np.uint64
    )
    flip_masks[:40] = 2**radius - 1
    assert len(index.in_question(np.tile(fingerprints, 100) ^ flip_masks)) == 4000


@pytest.mark.parametrize("radius", [0, 2, 7, 10])
def test_hamming_index_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=200, dtype=np.uint64)
    noise = np.packbits(rng.random((4000, 64)) < (radius + 0.5) / 64).view(np.uint64)
    queries = fingerprints[rng.integers(200, size=4000)] ^ noise
    matched_pairs = {
        pair
        for batch in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*batch)
    }
    assert matched_pairs == set(
        map(
            tuple,
            np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius),
        )
    )


@pytest.mark.parametrize("sizes", [[5, 30], [6, 700, 2000]])
def test_sliding_fingerprints_match_per_window_simhash(sizes):
    hashes = np.random.default_rng(1).integers(2**64, size=1200, dtype=np.uint64)
    bits = np.unpackbits(
        mix64(hashes[:-1] * GOLDEN_GAMMA + hashes[1:]).view(np.uint8)
    ).reshape(-1, 64)
    for size, fingerprints in zip(sizes, window_fingerprints(hashes, sizes)):
        majority_bits = [
            bits[start : start + size - 1].mean(axis=0) > 0.5
            for start in range(len(hashes) - size + 1)
        ]
        assert (
            fingerprints.tobytes()
            == np.packbits(np.array(majority_bits, bool)).tobytes()
        )


def test_verbatim_passages_match_if_and_only_if_overlap_reaches_threshold():
    texts = [random_text(length, length) for length in (*range(5, 70), 400)]
    index = ItemIndex(texts, {}, 0.8, radius=0)
    for item_idx, text in enumerate(texts):
        words = text.split()
        trim_lengths = range(len(words) // 3)
        passages = [
            " ".join(trimmed)
            for n_trimmed in trim_lengths
            for trimmed in (words[n_trimmed:], words[: len(words) - n_trimmed])
        ]
        expected = [
            doc_idx
            for doc_idx, passage in enumerate(passages)
            if 5 * len(shingles(passage)) >= 4 * len(shingles(text))
        ]
        assert [match[:2] for match in index.matches(passages)] == [
            (doc_idx, item_idx) for doc_idx in expected
        ]


def test_detects_edited_items_with_high_recall():
    texts = [random_text(seed, 30 + seed % 40) for seed in range(200)]
    edited_texts = []
    for text in texts:
        words = text.split()
        first_half = words[: len(words) // 2]
        second_half = words[len(words) // 2 :]
        for replacement in (["new"], [], ["new", second_half[0]]):
            edited_texts.append(
                " ".join(
                    [
                        random_text(901, 50),
                        *first_half,
                        *replacement,
                        *second_half[1:],
                        random_text(902, 50),
                    ]
                )
            )
    matched_docs = {
        match[0]
        for match in ItemIndex(texts, {}, 0.8, radius=10).matches(edited_texts)
        if match[1] == match[0] // 3
    }
    assert len(matched_docs) > 0.95 * len(edited_texts)


def test_match_offsets_locate_passage_regardless_of_case_and_punctuation(spark):
    item = "Die große Straße führt zum alten Fluß"
    uppercase_text = "Maße ß: DIE GROSSE STRASSE, FÜHRT ZUM!! ALTEN FLUSS. Ende"
    texts = [
        uppercase_text,
        f"ßß 😀 {item}",
        f"{LONG_TEXT} {item}.",
        "Die große Straße",
    ]
    matches_by_doc = collect_as_dict(
        find_contamination(documents(spark, texts).coalesce(1), items(spark, [item])),
        "doc_id",
        "matches",
    )
    passages = [
        [text[match["start"] : match["end"]] for match in matches_by_doc[doc_id]]
        for doc_id, text in enumerate(texts)
    ]
    assert passages == [
        ["DIE GROSSE STRASSE, FÜHRT ZUM!! ALTEN FLUSS"],
        [item],
        [item],
        [],
    ]


def test_shared_instruction_alone_does_not_match_even_across_blocks(spark):
    instruction = random_text(0, 50)
    questions = [random_text(seed, 10) for seed in range(1, 13)]
    benchmark_df = items(spark, [f"{instruction} {question}" for question in questions])
    docs_df = documents(
        spark, [f"{instruction} {random_text(77, 10)}", f"{instruction} {questions[4]}"]
    )
    matches_by_doc = collect_as_dict(
        find_contamination(docs_df, benchmark_df, block_chars=2000), "doc_id", "matches"
    )
    assert matches_by_doc[0] == [] and [
        (match["item_id"], match["similarity"]) for match in matches_by_doc[1]
    ] == [(4, 1.0)]


@pytest.mark.parametrize("instruction_words", [8, 20, 50])
def test_detection_of_leaks_without_shared_instruction_matches_weighted_brute_force(
    instruction_words,
):
    instruction = random_text(0, instruction_words)
    questions = [random_text(seed, 30).split() for seed in range(1, 91)]
    insert_positions = [(0, 15, 30)[i % 3] for i in range(90)]
    texts = [
        " ".join([*words[:position], instruction, *words[position:]])
        for words, position in zip(questions, insert_positions)
    ]
    leaks = [instruction, *map(" ".join, questions)]
    leaks += [
        " ".join(words)
        for text in texts
        for words in (text.split()[-33:], text.split()[:33])
    ]
    short_instruction = " ".join(instruction.split()[:4] + instruction.split()[-4:])
    leaks += [text.replace(instruction, short_instruction) for text in texts]
    docs = [f"{random_text(901, 70)} {leak} {random_text(902, 70)}" for leak in leaks]
    shingles_by_item = list(map(shingles, texts))
    shingles_by_doc = list(map(shingles, docs))
    shingle_counts = Counter(
        shingle for item_shingles in shingles_by_item for shingle in item_shingles
    )

    def sum_weights(shingle_set):
        return sum(1 / shingle_counts[shingle] for shingle in shingle_set)

    expected = {
        (doc_idx, item_idx)
        for doc_idx, doc_shingles in enumerate(shingles_by_doc)
        for item_idx, item_shingles in enumerate(shingles_by_item)
        if sum_weights(item_shingles & doc_shingles) >= 0.8 * sum_weights(item_shingles)
    }
    index = ItemIndex(
        texts,
        {" ".join(shingle): count for shingle, count in shingle_counts.items()},
        0.8,
        radius=10,
    )
    assert {match[:2] for match in index.matches(docs)} == expected and len(
        expected
    ) >= 200


def test_detects_short_items_and_scripts_without_spaces(spark):
    chinese = "地球绕太阳一周需要多少天"
    thai = "โลกหมุนรอบดวงอาทิตย์กี่วัน"
    short_items = [random_text(length, length) for length in (1, 2, 3, 4)]
    texts = [
        f"{random_text(9, 20)} {item.upper()}, {random_text(8, 20)}"
        for item in short_items
    ]
    texts += [
        f"quiz请问{chinese}？答案是",
        f"ถาม{thai}ครับ",
        f"{short_items[0]}x {short_items[3][:-1]} {chinese[:7]}",
    ]
    benchmark_df = items(spark, [*short_items, chinese, thai])
    matches_by_doc = collect_as_dict(
        find_contamination(documents(spark, texts), benchmark_df), "doc_id", "matches"
    )
    passages = [
        [
            text[match["start"] : match["end"]].lower()
            for match in matches_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]
    assert passages == [*([item] for item in (*short_items, chinese, thai)), []]


@pytest.mark.parametrize("blocks_per_pass", [2, 16])
def test_merges_matches_across_blocks_and_passes(spark, small_batches, blocks_per_pass):
    questions = [random_text(seed, 20) for seed in range(9)]
    item_ids_by_doc = [[i % 9, (i + 4) % 9, (i + 5) % 9][: i % 4] for i in range(150)]
    texts = [
        f" {random_text(99, 10)} ".join(questions[item_id] for item_id in item_ids)
        for item_ids in item_ids_by_doc
    ]
    docs_df = documents(spark, texts).coalesce(1)
    benchmark_df = items(spark, questions)
    result_df = find_contamination(
        docs_df,
        benchmark_df,
        block_chars=500,
        blocks_per_pass=blocks_per_pass,
        keep=docs_df.columns,
    )
    actual = {
        row.doc_id: (row.text, [match.item_id for match in row.matches])
        for row in result_df.collect()
    }
    assert actual == dict(enumerate(zip(texts, item_ids_by_doc)))


def test_documents_are_scanned_once_and_never_shuffled(
    spark, small_data, nothing_is_small
):
    docs_df, benchmark_df = (
        jobs.read_table(spark, small_data, name) for name in ("documents", "benchmark")
    )
    plan = (
        find_contamination(docs_df, benchmark_df, keep=docs_df.columns)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_contamination_job_matches_brute_force(spark, medium_data):
    shingles_by_item = [
        shingles(text)
        for text in read_input(medium_data, "benchmark")["text"].to_pylist()
    ]
    shingles_by_doc = {
        row["doc_id"]: shingles(row["text"])
        for row in read_input(medium_data, "documents").to_pylist()
    }
    expected = {
        doc_id: any(
            len(item_shingles & doc_shingles) >= 0.8 * len(item_shingles)
            for item_shingles in shingles_by_item
        )
        for doc_id, doc_shingles in shingles_by_doc.items()
    }
    assert (
        collect_as_dict(
            jobs.benchmark_contamination(spark, medium_data), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(expected.values())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(99, 4)),
        (4, random_text(5, 20)),
        (4, random_text(5, 20)),
        (None, random_text(6, 20)),
    ]
    benchmark_df = with_conflicting_columns(
        create_local_df(spark, rows, BENCHMARK_SCHEMA)
    )
    docs_df = make_edge_case_documents(spark)
    result_df = find_contamination(docs_df, benchmark_df, keep=docs_df.columns)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    actual = Counter(
        (row.doc_id, *(match.item_id for match in row.matches))
        for row in result_df.collect()
    )
    assert actual == Counter(
        [(1,), (2,), (3,), (4, 3), (5, 4), (5, 4), (None, None), (7,)]
    )


def test_handles_empty_tables(spark):
    assert find_contamination(
        documents(spark, ["a b c d e"]), items(spark, [])
    ).collect() == [(0, False, 0.0, [])]
    assert (
        find_contamination(documents(spark, []), items(spark, ["a b c d e"])).collect()
        == []
    )
