import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, length, sort_array

from roomtide.llm import jobs, repeats
from roomtide.llm.anchors import AnchorSelector, find_shared_fragments
from roomtide.llm.arrays import sizes_to_offsets
from roomtide.llm.repeats import SizeLimits, remove_repeated_spans
from roomtide.llm.suffix_array import suffix_arrays
from roomtide.sources.scratch import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import collect_as_dict, read_input

BYTES_STRATEGY = st.lists(st.sampled_from(b"\0ab\xff"), max_size=60).map(bytes)


def reference_remove_repeats(texts, window_bytes):
    """Return each text's removed spans and remaining bytes, using a set of all previously seen windows."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_bytes + 1):
            window = data[start : start + window_bytes]
            if window in seen:
                removed_mask[start : start + window_bytes] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        results.append((spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes()))
    return results


def run_repeat_removal(spark, texts, *args):
    results_by_id = collect_as_dict(
        remove_repeated_spans(documents(spark, texts).repartition(3), *args),
        "doc_id",
        ("removed", "kept"),
    )
    return [results_by_id[doc_id] for doc_id in range(len(texts))]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        BYTES_STRATEGY
        | st.binary(max_size=40)
        | st.builds(bytes.__mul__, BYTES_STRATEGY, st.integers(2, 5)),
        max_size=5,
    )
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    sizes = np.array([len(text) for text in texts], np.int64)
    expected = [
        offset + start
        for text, offset in zip(texts, sizes_to_offsets(sizes))
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), sizes).tolist()
        == expected
    )


@pytest.mark.parametrize("anchor_bytes", [1, 7, 20])
def test_each_window_is_in_one_fragment_and_equal_windows_share_anchor(anchor_bytes):
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=size)) for size in (20, 70_000, 21, 300)] + [
        b"a" * 200,
        b"abc" * 70,
    ]
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    selector = AnchorSelector(20, anchor_bytes)
    fragments = selector.fragments(
        selector.occurrences(np.frombuffer(data, np.uint8), offsets)
    )
    window_starts, anchor_by_window = [], {}
    for _, start, n_windows, anchor in zip(*fragments):
        window_starts += range(start, start + n_windows)
        assert all(
            anchor_by_window.setdefault(data[i : i + 20], anchor) == anchor
            for i in range(start, start + n_windows)
        )
    assert window_starts == [
        i for start, end in zip(offsets, offsets[1:]) for i in range(start, end - 19)
    ]
    assert fragments.n_windows.max() <= selector.reach


def test_emits_only_fragments_with_shared_anchor(spark):
    passage = random_text(0, 40)
    texts = [f"{random_text(seed, 2000)} {passage}".encode() for seed in (1, 2, 3)]
    rows = [(doc_id, 0, 0, len(text) - 99, text) for doc_id, text in enumerate(texts)]
    segments_df = create_local_df(
        spark, rows, "doc long, tie long, start long, n_windows long, bytes binary"
    )
    fragments = find_shared_fragments(segments_df, AnchorSelector(100, 34), 3).collect()
    assert (
        3 * (len(passage) - 99)
        <= sum(row.n_windows for row in fragments)
        <= 3 * len(passage)
    )
    assert all(texts[row.doc][row.start :].startswith(row.bytes) for row in fragments)


def test_repeat_requires_full_window_within_one_document(spark):
    passage = random_text(1, 40)[:100]
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"({passage[:99]})",
        passage[:50],
        passage[50:],
        "é" * 51,
    ]
    results = run_repeat_removal(spark, texts)
    assert results == reference_remove_repeats(texts, 100)
    assert results[1] == ([{"start": 1, "end": 101}], b"[]")
    assert [spans for spans, _ in results[2:]] == [
        [],
        [],
        [],
        [{"start": 2, "end": 102}],
    ]


def test_matches_reference_with_skewed_buckets_long_texts_and_low_fan_out(
    spark, small_batches, nothing_is_small
):
    rng, phrase = random.Random(2), random_text(3, 4)
    texts = [
        f"{random_text(seed, 5, 'ab')} {phrase} {random_text(-seed, 5, 'ab')}"
        for seed in range(1, 150)
    ]
    texts += [texts[7]] * 40 + [
        "".join(rng.choices("ab", k=3000)),
        "abc" * 200,
        "",
        None,
        "c" * 500,
    ]
    rng.shuffle(texts)
    small_limits = SizeLimits(
        stretch_windows=64, chunk_bytes=2000, bucket_fragments=3, fan_out=4
    )
    assert run_repeat_removal(
        spark, texts, 12, small_limits
    ) == reference_remove_repeats(texts, 12)


def test_handles_edge_case_rows(spark):
    rows = remove_repeated_spans(
        make_edge_case_documents(spark), keep=("doc_id", "start", "kept")
    ).collect()
    assert [field for field in rows[0].asDict()] == [
        "doc_id",
        "start",
        "removed",
        "kept",
    ]
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.start for row in rows} == {
        "in the way"
    }
    text_by_id = {row.doc_id: bytes(row.kept).decode() for row in rows}
    assert text_by_id == {
        1: "",
        2: "",
        3: " \t\n",
        4: LONG_TEXT,
        5: random_text(5, 30),
        None: random_text(6, 30),
        7: "x",
    }
    assert not any(row.removed for row in rows if row.doc_id != 7)


def test_null_ids_sort_last_and_duplicate_ids_keep_one_copy_of_shared_passage(spark):
    first = random_text(1, 40)
    second = random_text(2, 40)
    rows = [(None, first), (9, first), (3, f"{second}!"), (3, f"{second}?")]
    docs = create_local_df(
        spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    sizes_df = (
        remove_repeated_spans(docs)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(length("kept"))).alias("sizes"))
    )
    assert collect_as_dict(sizes_df, "doc_id", "sizes") == {
        None: [0],
        9: [len(first)],
        3: [1, len(second) + 1],
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_report_matches_reference_on_sample_corpus(spark, medium_data):
    table = read_input(medium_data, "documents").sort_by("doc_id")
    texts, expected = table["text"].to_pylist(), {}
    for doc_id, text, (spans, kept_bytes) in zip(
        table["doc_id"].to_pylist(), texts, reference_remove_repeats(texts, 100)
    ):
        n_bytes = len((text or "").encode())
        expected[doc_id] = (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
    report_df = jobs.repeat_report(spark, medium_data)
    assert (
        collect_as_dict(
            report_df, "doc_id", ("n_bytes", "n_removed", "n_spans", "kept_sha256")
        )
        == expected
    )
    assert sum(n_spans > 0 for _, _, n_spans, _ in expected.values()) > 50


def test_builds_suffix_arrays_only_for_partially_overlapping_fragments(monkeypatch):
    contents = [
        b"abcdefgh",
        b"abcdefgh",
        b"stuvwxyz",
        b"12cdefg3",
        b"abcdefgh",
        b"mnmnmnmn",
    ]
    position_columns = {
        "doc": range(6),
        "tie": [0] * 6,
        "start": [0] * 6,
        "n_windows": [5] * 6,
    }
    fragments = pa.record_batch(
        {**position_columns, "bytes": contents, "anchor": [7] * 5 + [9]}
    )
    recorded_inputs = []

    def suffix_arrays_spy(data, sizes):
        recorded_inputs.append(data.tobytes())
        return suffix_arrays(data, sizes)

    monkeypatch.setattr(repeats, "suffix_arrays", suffix_arrays_spy)
    runs = pa.Table.from_batches(
        repeats._search_buckets(4, iter([fragments]))
    ).to_pylist()
    actual = sorted((run["doc"], run["start"], run["n_windows"]) for run in runs)
    assert actual == [(1, 0, 5), (3, 2, 2), (4, 0, 5), (5, 2, 3)]
    assert recorded_inputs == [b"mnmnmnmnabcdefgh12cdefg3"]
