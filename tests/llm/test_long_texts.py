"""Tests for processing long texts in chunks. All texts in this file are synthetic."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm import language_id, texts
from roomtide.llm.decontamination import ItemIndex
from roomtide.llm.quality import PASSAGE_WORDS, Passages
from roomtide.llm.toxicity import Sentences, CandidateSentences
from tests.llm.support import LONG_TEXT, random_text

TEXT_LISTS_STRATEGY = st.lists(
    st.text("abÉ東 .,\n", max_size=120), min_size=1, max_size=4
)
CUE_FEATURES = np.unique(Sentences.of(["blargh snorf"]).features)


@given(TEXT_LISTS_STRATEGY)
def test_chunks_are_bounded_and_reconstruct_input(input_texts):
    reconstructed = [None] * len(input_texts)
    with patch.object(texts, "PIECE_CHARS", 16):
        for batch in texts.split_into_pieces(input_texts):
            assert sum(map(len, batch.texts)) <= 18
            for chunk, text_index, offset in zip(*batch):
                assert offset == len(reconstructed[text_index] or "")
                reconstructed[text_index] = (reconstructed[text_index] or "") + chunk
    assert reconstructed == input_texts


@settings(deadline=None)
@given(TEXT_LISTS_STRATEGY, st.integers(1, 20))
def test_language_profiles_do_not_depend_on_chunk_size(input_texts, chunk_size):
    bundle_ids = np.arange(len(input_texts))
    expected = language_id.bundle_profiles(input_texts, bundle_ids)
    with patch.object(language_id, "PIECE_CHARS", chunk_size):
        assert np.array_equal(
            language_id.bundle_profiles(input_texts, bundle_ids), expected
        )


def test_candidate_sentences_do_not_depend_on_chunk_size(monkeypatch):
    long_text = ". ".join(
        random_text(i, 5) + " blargh" * (i % 7 == 0) + " Snorf" * (i % 11 == 0)
        for i in range(500)
    )
    input_texts = ["", long_text, "?" * 3000, "Blargh!"]
    expected = CandidateSentences.of(input_texts, CUE_FEATURES)
    monkeypatch.setattr(texts, "PIECE_CHARS", 800)
    assert all(
        map(np.array_equal, CandidateSentences.of(input_texts, CUE_FEATURES), expected)
    )
    assert len(expected.text) > 100 and expected.has_words.tolist() == [
        False,
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("size", [150, 333, 2000])
def test_items_match_across_chunk_boundaries(monkeypatch, size):
    items = [
        *(random_text(i, 20 + 10 * i) for i in range(8)),
        "".join(map(chr, range(0x4E00, 0x4F00))),
        "zq xv",
    ]
    text = " Straße ".join(
        f"{random_text(100 + i, 37)} {item}" for i, item in enumerate(items * 2)
    )
    index = ItemIndex(items, {}, 0.8, 10)
    expected = sorted(index.matches([text]))
    monkeypatch.setattr(texts, "PIECE_CHARS", size)
    assert sorted(index.matches([text])) == expected
    assert [text[start:end] for *_, start, end in expected] == [
        item for item in items for _ in range(2)
    ]


def test_passages_cover_multi_chunk_text():
    passages = Passages.of(["", LONG_TEXT, "one more"])
    assert len(texts.find_piece_bounds(LONG_TEXT)) > 2
    assert passages.sizes.tolist() == [1, len(passages.features) - 2, 1]
    passage_texts = [
        LONG_TEXT[start:end]
        for start, end in zip(passages.start[1:-1], passages.end[1:-1])
    ]
    assert "".join(passage_texts) == LONG_TEXT
    assert {len(passage.split()) for passage in passage_texts} <= {
        PASSAGE_WORDS - 1,
        PASSAGE_WORDS,
    }


TEXT_PROCESSORS = {
    "language": lambda text: language_id.bundle_profiles([text], np.arange(1)),
    "toxicity": lambda text: CandidateSentences.of([text], CUE_FEATURES),
    "quality": lambda text: Passages.of([text]),
    "decontamination": lambda text: ItemIndex(
        [random_text(1, 40)], {}, 0.8, 10
    ).matches([text]),
}


@pytest.mark.parametrize("reader", TEXT_PROCESSORS)
def test_peak_memory_stays_below_four_times_text_size(reader):
    text = " ".join([LONG_TEXT] * 20 + [random_text(1, 40)])
    tracemalloc.start()
    try:
        TEXT_PROCESSORS[reader](text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * len(text)
