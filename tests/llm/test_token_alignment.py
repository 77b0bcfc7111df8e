from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roomtide.llm import jobs
from roomtide.llm.token_alignment import (
    Aligner,
    align_tokens,
    count_linked_pairs,
    score_links,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import collect_as_dict, read_input

# Bytes that a byte-level vocabulary maps to the character with the same code point.
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
EDGE_CASE_FRAGMENTS = [
    "a",
    "the",
    "ing",
    "'s",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    ".",
    ");",
    "é",
    "語",
    "🙂",
    "12",
    "<s>",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += ["<0x41>", "\0", "\xa0", " ", "�", "é"]


@pytest.fixture(scope="module")
def files():
    return jobs.default_tokenizer_file(), jobs.default_tokenizer_file(
        jobs.PIECE_MODEL_NAME
    )


@pytest.fixture(scope="module")
def aligner(files):
    return Aligner(
        Path(files[0]).read_text(encoding="utf-8"), Path(files[1]).read_bytes()
    )


@pytest.fixture(scope="module")
def groups_of(files):
    """Return a reference aligner that calls both tokenizer libraries directly and groups a text into pairs of ID lists."""
    tokenizer_a = Tokenizer.from_file(files[0])
    tokenizer_b = SentencePieceProcessor(model_file=files[1])
    tokenizer_a.encode_special_tokens = True
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {
        chr(256 + i): byte
        for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
    }

    def decode_piece(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        token_ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text or "")
        token_bytes = [
            bytes(map(char_to_byte.get, tokenizer_a.id_to_token(token_id)))
            for token_id in token_ids[0]
        ], list(map(decode_piece, token_ids[1]))
        if not text or any(
            b"".join(side) != f" {text}".encode() for side in token_bytes
        ):
            return []
        end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        groups = [([], []) for _ in shared_boundaries]
        for side in (0, 1):
            group_index = 0
            for token_id, end in zip(token_ids[side], end_offsets[side]):
                groups[group_index][side].append(token_id)
                group_index += end in shared_boundaries
        return groups

    return compute_groups


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_links(groups):
    links = Counter()
    for group in groups:
        for (a_id, n_a), (b_id, n_b) in product(
            *(Counter(side).items() for side in group)
        ):
            links[a_id, b_id] += n_a * n_b
    return links


def reference_alignment_stats(corpus):
    """Compute the expected STAT_COLUMNS values for each document from its alignment groups."""
    links_per_doc = [reference_links(groups) for groups in corpus]
    doc_freq = Counter(pair for doc_links in links_per_doc for pair in doc_links)
    max_doc_freq = defaultdict(int)
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    return [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            doc_links.total(),
            sum(
                n
                for pair, n in doc_links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(n * doc_freq[pair] for pair, n in doc_links.items()),
        )
        for groups, doc_links in zip(corpus, links_per_doc)
    ]


STAT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=30),
        min_size=1,
    )
)
def test_groups_and_links_match_reference_tokenizers(aligner, groups_of, texts):
    aligned_rows = pa.table(
        aligner.align(aligner.encode(pa.array(texts, pa.string())))
    ).to_pylist()
    for row, groups in zip(aligned_rows, map(groups_of, texts), strict=True):
        assert row["groups"] == written(groups)
        assert {
            (link["a_id"], link["b_id"]): link["n"] for link in row["links"]
        } == reference_links(groups)


def test_text_that_does_not_round_trip_has_no_tokens(spark, files):
    rows = align_tokens(
        documents(spark, ["plain", "the sign ▁ reads as a blank", "", None]), *files
    ).collect()
    counts = [
        (row.n_a, row.n_b, row.n_groups, row.n_links, len(row.links)) for row in rows
    ]
    assert counts == [(1,) * 5] + [(0,) * 5] * 3
    assert [row.groups for row in rows[1:]] == [""] * 3


def test_pairs_count_once_per_document_and_ties_are_all_marked_best(
    spark, files, groups_of
):
    texts = ["2024 2024 2024", "2024", "the"]
    pair_counts_df = count_linked_pairs(align_tokens(documents(spark, texts), *files))
    pairs = collect_as_dict(pair_counts_df, ("a_id", "b_id"), ("n_docs", "is_best"))
    year_links = reference_links(groups_of("2024"))
    article_links = reference_links(groups_of("the"))
    assert len(year_links) > 2 and pairs == dict.fromkeys(
        year_links, (2, True)
    ) | dict.fromkeys(article_links, (1, True))


def test_scores_edge_case_documents_without_broadcast(
    spark, files, groups_of, nothing_is_small
):
    corpus = [groups_of(text) for _, text, *_ in EDGE_CASE_ROWS]
    expected = [
        (row[0], written(groups), *stats)
        for row, groups, stats in zip(
            EDGE_CASE_ROWS, corpus, reference_alignment_stats(corpus)
        )
    ]
    scored_df = score_links(
        align_tokens(make_edge_case_documents(spark), *files), max_broadcast_pairs=0
    )
    assert Counter(
        map(tuple, scored_df.select("doc_id", "groups", *STAT_COLUMNS).collect())
    ) == Counter(expected)


def test_empty_input_returns_empty_result(spark, files):
    assert score_links(align_tokens(documents(spark, []), *files)).collect() == []


def test_alignment_report_matches_brute_force(
    spark, small_data, groups_of, small_batches
):
    table = read_input(small_data, "documents")
    corpus = [groups_of(text) for text in table["text"].to_pylist()]
    digests = [
        sha256(written(groups).encode()).hexdigest() if groups else ""
        for groups in corpus
    ]
    doc_ids = table["doc_id"].to_pylist()
    expected = {
        doc_id: (*stats, digest)
        for doc_id, stats, digest in zip(
            doc_ids, reference_alignment_stats(corpus), digests
        )
    }
    assert (
        collect_as_dict(
            jobs.alignment_report(spark, small_data),
            "doc_id",
            (*STAT_COLUMNS, "groups_sha256"),
        )
        == expected
    )
