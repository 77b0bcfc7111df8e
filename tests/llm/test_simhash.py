import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from roomtide.llm import jobs
from roomtide.llm.simhash import (
    SegmentMasks,
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    find_near_duplicate_groups,
)
from roomtide.sources.scratch import create_local_df
from tests.llm.support import (
    reference_connected_components,
    documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import collect_as_dict, read_input

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count() <= distance
    ]
    return reference_connected_components(list(fingerprints), edges)


@given(st.text("aAbÉé \t\n\x0b\x1c ", max_size=60))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text) & UINT64_MASK == reference_fingerprint(text)


@given(st.text("aAbé \t\n", max_size=60), st.integers(1, 12))
def test_fingerprint_is_independent_of_chunk_size(text, chunk_size):
    with patch("roomtide.llm.simhash._BYTES_PER_STEP", chunk_size):
        assert fingerprint(text) & UINT64_MASK == reference_fingerprint(text)


def test_fingerprint_peak_memory_is_bounded_for_long_text():
    text = "lengthy wording " * 500_000
    tracemalloc.start()
    try:
        fingerprint(text)
        assert tracemalloc.get_traced_memory()[1] < 1.5 * len(text)
    finally:
        tracemalloc.stop()


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        fingerprint("One  twö\n")
        == spark.range(1).select(xxhash64(lit("one twö"))).first()[0]
    )


@pytest.mark.parametrize("distance", range(5))
def test_key_and_chain_filters_have_no_false_negatives(distance):
    segment_masks = SegmentMasks(distance)
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)],
        np.uint64,
    )
    is_candidate = np.zeros(len(flip_masks), bool)
    for start in range(segment_masks.size):
        shares_key = np.any(
            [
                flip_masks & np.uint64(mask) == 0
                for mask in segment_masks.key_masks(start)
            ],
            axis=0,
        )
        is_candidate |= shares_key & (
            np.bitwise_count(flip_masks[:, None] & segment_masks.chains()[:, start])
            <= segment_masks.budgets
        ).all(axis=1)
    assert is_candidate.all()


@pytest.mark.parametrize("distance", [0, 4, 7])
def test_groups_match_brute_force_with_skewed_buckets(spark, distance):
    rng = random.Random(distance)
    nodes = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 9)))
        nodes.append(rng.choice([nodes[0], rng.choice(nodes)]) ^ flip_mask)
    signed_nodes = {node - 2**63 for node in nodes}
    groups_df = group_fingerprints(
        create_local_df(spark, [(node,) for node in signed_nodes], "node long"),
        distance,
        block_rows=16,
    )
    assert collect_as_dict(groups_df, "node", "root") == brute_force_groups(
        {node: node for node in signed_nodes}, distance
    )


def test_document_duplicates_job_matches_brute_force(spark, small_data):
    rows = read_input(small_data, "documents").to_pylist()
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    groups = brute_force_groups(fingerprints, 4)
    actual = collect_as_dict(
        jobs.document_duplicates(spark, small_data),
        "doc_id",
        ("fingerprint", "component_id"),
    )
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    }
    assert len(set(groups.values())) < len(groups)


def test_groups_and_deduplicates_edge_case_documents(spark):
    docs_df = make_edge_case_documents(spark)
    expected = [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (5, 5), (None, None), (7, 7)]
    assert Counter(
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs_df).collect()
    ) == Counter(expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 4, 5, None, 7]
    )


def test_rows_with_null_or_duplicate_ids_are_distinguished_by_text(spark):
    first, second, third, fourth = (random_text(seed, 3000) for seed in range(4))
    rows = [
        (None, first + " end"),
        (9, first),
        (3, first.upper()),
        (None, second),
        (None, third),
        (3, fourth),
    ]
    deduped_rows = drop_near_duplicates(
        create_local_df(spark, rows, "doc_id long, text string")
    ).collect()
    assert Counter(map(tuple, deduped_rows)) == Counter(rows[2:])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_dropping_few_duplicates_avoids_shuffle(spark, nothing_is_small):
    deduped_df = drop_near_duplicates(
        documents(spark, [random_text(i % 40, 50) for i in range(50)])
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(40))
    assert (
        "Exchange hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("sieve_bytes", [8, 64])
def test_saturated_filters_do_not_change_result(spark, nothing_is_small, sieve_bytes):
    rows = [(i, random_text(i % 100, 50)) for i in range(200)]
    docs_df = create_local_df(spark, rows + rows[::7], "doc_id long, text string")
    deduped_df = drop_near_duplicates(docs_df, sieve_bytes=sieve_bytes)
    assert sorted(map(tuple, deduped_df.collect())) == rows[:100]


def test_documents_are_prefiltered_before_lookup_join(spark, nothing_is_small):
    rows = [(i, random_text(i % 40, 50)) for i in range(50)]
    deduped_df = drop_near_duplicates(
        create_local_df(spark, rows + rows[:1], "doc_id long, text string")
    )
    plan = deduped_df._jdf.queryExecution().optimizedPlan().toString()
    assert "ArrowEvalPython" in plan[plan.index("Join") :]
