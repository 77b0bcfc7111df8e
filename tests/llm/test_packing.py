import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomtide.llm import jobs
from roomtide.llm.packing import (
    EvolutionConfig,
    Island,
    assemble_sequences,
    pack_pieces,
)
from roomtide.llm.tokenization import TextEncoder, tokenize_into_pieces
from roomtide.sources.scratch import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import read_input


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_NAME, "word_bpe_49k.json"])
def encoder(request):
    return TextEncoder(
        Path(jobs.default_tokenizer_file())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )


def count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


FRAGMENTS = [*" \n\t\r\x1c\x85  .,'s!1é😀", "  ", "'ll", "the", "Word", "<|endoftext|>"]


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_splits_only_oversized_documents_with_remainder_first(spark):
    docs = documents(spark, [" a" * n_words for n_words in (2, 3, 4, 7)])
    rows = (
        tokenize_into_pieces(docs, jobs.default_tokenizer_file(), 4, 2)
        .drop("token_ids")
        .collect()
    )
    expected = [
        (0, 0, 0, 3),
        (1, 0, 0, 4),
        (2, 0, 0, 1),
        (2, 1, 1, 4),
        (3, 0, 0, 4),
        (3, 1, 4, 4),
    ]
    assert sorted(map(tuple, rows)) == expected


def test_crossover_injects_full_bin_and_best_fit_reinserts_displaced_pieces():
    island = Island(np.array([5, 4, 3, 3, 3, 2]), 10, np.random.default_rng(0))
    receiver = np.array([0, 0, 1, 1, 1, 2])
    donor = np.array([0, 1, 1, 1, 2, 3])
    child = island.crossover(receiver, donor)
    assert child.tolist() == [-1, 4, 4, 4, -1, 2]
    assert island.best_fit(child).tolist() == [0, 1, 1, 1, 0, 0]


def test_genetic_algorithm_uses_fewer_sequences_than_best_fit_decreasing(spark):
    lengths = np.random.default_rng(1).integers(250, 500, 240)
    baseline_count = (
        Island(lengths, 1000, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    pieces_df = create_local_df(
        spark, enumerate(lengths.tolist()), "piece_id long, length long"
    )
    rows = pack_pieces(pieces_df, 1000, EvolutionConfig(shard_pieces=120)).collect()
    assert sorted(row.piece_id for row in rows) == list(range(240))
    assert count_sequences(rows, 1000) < baseline_count


def brute_force_min_sequences(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = {
        (*loads[:i], *loads[i + 1 :], load + first)
        for i, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_sequences(rest, capacity, tuple(sorted(new_loads)))
        for new_loads in placements
        if max(new_loads) <= capacity
    )


@pytest.mark.parametrize(
    "lengths",
    [[5, 4, 3, 3, 3, 2], [7, 6, 5, 4, 4, 3, 3, 3, 3, 2], [6, 6, 6, 5, 5, 5, 4, 1]],
)
def test_small_inputs_match_brute_force_optimum(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces_df = create_local_df(spark, rows, "doc_id long, piece int, length long")
    assert count_sequences(
        pack_pieces(pieces_df, 10).collect(), 10
    ) == brute_force_min_sequences(lengths, 10)


def test_layout_covers_every_token_once_and_is_near_optimal(spark, small_data, encode):
    tokens_by_doc = {
        row["doc_id"]: encode(row["text"])
        for row in read_input(small_data, "documents").to_pylist()
    }
    rows = jobs.packing_layout(spark, small_data).orderBy("piece").collect()
    packed_counts = Counter()
    for row in rows:
        assert row.start == packed_counts[row.doc_id] and (
            row.piece == 0 or row.length == 1024
        )
        assert row.ids_crc32 == zlib.crc32(
            np.array(
                tokens_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
            )
        )
        packed_counts[row.doc_id] += row.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert count_sequences(rows, 1024) <= 1.03 * max(
        packed_counts.total() / 1024, sum(row.length > 512 for row in rows)
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, encode):
    pieces_df = jobs.tokenize_documents(make_edge_case_documents(spark))
    actual = defaultdict(Counter)
    for row in assemble_sequences(
        pack_pieces(with_conflicting_columns(pieces_df), 1024)
    ).collect():
        parts = np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:])
        for doc_id, token_ids in zip(row.doc_ids, parts, strict=True):
            actual[doc_id][tuple(token_ids.tolist())] += 1
    expected = defaultdict(Counter)
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_ids = encode(text)
        expected[doc_id].update(
            tuple(token_ids[max(end - 1024, 0) : end])
            for end in range(len(token_ids), 0, -1024)
        )
    assert actual == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(jobs.tokenize_documents(documents(spark, [])), 1024).collect() == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(create_local_df(spark, [(length,)], "length long"), 10)
