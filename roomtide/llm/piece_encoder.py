"""SentencePiece encoder for text columns."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from roomtide.llm.arrays import flatten_binary_array
from roomtide.llm.tokenization import WordEncoder

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "\u2581"
# Prepended when encoding a word from within a text, to absorb the leading space that the model adds.
_TEXT_PREFIX = "\n"


class PieceEncoder(WordEncoder):
    """A SentencePiece encoder for texts that already start with the leading space the model would add.

    No token can span two bytes that are never adjacent in a vocabulary piece, so such positions are safe word
    boundaries. This fast path is used if the model is lossless: it has byte fallback and applies no normalisation.
    """

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        data, offsets = flatten_binary_array(self.spellings())
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        self.splits = np.ones((256, 256), bool)
        self.splits[data[inner_positions - 1], data[inner_positions]] = False
        has_byte_fallback = self.processor.is_byte(self.processor.piece_to_id("<0x00>"))
        probe = "  ".join(map(chr, range(1, 0xD800))) + " "
        preserves_text = self.processor.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARKER
        )
        super().__init__(
            np.diff(offsets),
            has_byte_fallback
            and preserves_text
            and self.splits[ord(_TEXT_PREFIX)].all(),
        )
        # Never split before a UTF-8 continuation byte.
        self.splits[:, 0x80:0xC0] = False

    def spellings(self) -> pa.Array:
        def token_to_bytes(token_id: int) -> bytes:
            piece = self.processor.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if self.processor.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )

        return pa.array(
            map(token_to_bytes, range(self.processor.vocab_size())), pa.binary()
        )

    def _encode_some(self, texts: list[str]) -> Iterable[list[int]]:
        if not self.by_word:
            return (self.processor.encode(text.removeprefix(" ")) for text in texts)
        n_prefix_tokens = len(self.processor.encode(_TEXT_PREFIX))
        return (
            self.processor.encode(_TEXT_PREFIX + text)[n_prefix_tokens:]
            for text in texts
        )

    def _word_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.splits.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _stay_apart(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_binary_array(words)
        return self.splits[data[offsets[1:-1] - 1], data[offsets[1:-1]]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # The model treats the marker as a space; replacing it keeps the text's byte length equal to its tokens'.
        return super().encode(pc.replace_substring(texts, SPACE_MARKER, " "))
