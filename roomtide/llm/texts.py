"""Utilities for passing texts to NumPy in size-bounded batches and tokenizing them into characters and words."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from roomtide.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, batch_slices, mix64

# Sized so that a slice's per-character arrays roughly fit in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 256
# Per-character arrays take about 50 times the size of the text, so longer texts are processed in pieces.
PIECE_CHARS = 1 << 19
SENTENCE_ENDS = ".!?\n\r。！？"

# Delimiters that can end a piece, in order of preference.
_PIECE_DELIMITERS = (SENTENCE_ENDS, string.whitespace, string.punctuation + "，、")


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int | None = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit their total ``text`` size. A text over the limit gets its own batch."""
    for batch in batches:
        for part in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes, max_rows
        ):
            yield batch[part]


def map_texts(
    docs: DataFrame,
    func: Callable[[list[str]], Sequence[Sequence]],
    result_schema: str,
    keep: Sequence[str],
    max_bytes: int = SLICE_BYTES,
    max_rows: int | None = SLICE_ROWS,
) -> DataFrame:
    """Apply ``func`` to batches of texts. Return the ``keep`` columns, then its output as ``result_schema`` (DDL)."""
    fields = StructType.fromDDL(result_schema).fields
    result_names = [field.name for field in fields]
    arrow_types = [to_arrow_type(field.dataType) for field in fields]
    passthrough_cols = [name for name in keep if name.lower() not in result_names]
    input_df = docs.select(
        sanitized_text().alias("text"),
        *(
            quoted_col(name).alias(f"kept{i}")
            for i, name in enumerate(passthrough_cols)
        ),
    )
    schema = StructType([*input_df.schema.fields[1:], *fields])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, max_bytes, max_rows):
            result_arrays = map(pa.array, func(batch["text"].to_pylist()), arrow_types)
            yield pa.record_batch(
                [*batch.columns[1:], *result_arrays], names=schema.names
            )

    return input_df.mapInArrow(process_batches, schema).toDF(
        *passthrough_cols, *result_names
    )


def find_piece_bounds(text: str) -> list[int]:
    """Return offsets, including the end, that split a text into similar-sized pieces of up to about ``PIECE_CHARS``.

    Each split moves back to a sentence boundary, or else a word boundary, if one is within ``PIECE_CHARS // 8``.
    """

    def snap_to_delimiter(offset: int) -> int:
        matches = (
            max(text.rfind(char, offset - PIECE_CHARS // 8, offset) for char in chars)
            for chars in _PIECE_DELIMITERS
        )
        return next((pos + 1 for pos in matches if pos >= 0), offset)

    n_pieces = -(-len(text) // PIECE_CHARS)
    return [
        0,
        *(snap_to_delimiter(len(text) * i // n_pieces) for i in range(1, n_pieces)),
        len(text),
    ]


class TextPieces(NamedTuple):
    """A batch of text pieces, with each piece's source text index (``owners``) and start offset (``origins``)."""

    texts: list[str]
    owners: np.ndarray
    origins: np.ndarray


def split_into_pieces(texts: Sequence[str]) -> Iterator[TextPieces]:
    """Split texts into pieces and yield them in order in size-bounded batches. An empty text is one empty piece."""
    spans = [
        (text_idx, *span)
        for text_idx, text in enumerate(texts)
        for span in pairwise(find_piece_bounds(text))
    ]
    text_indices, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
    for part in batch_slices(ends - starts, PIECE_CHARS):
        yield TextPieces(
            [texts[text_idx][start:end] for text_idx, start, end in spans[part]],
            text_indices[part],
            starts[part],
        )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)


class CodePointBuffer(NamedTuple):
    """The concatenated code points of several texts. Each text gets a trailing newline, included in its bounds."""

    points: np.ndarray
    bounds: np.ndarray
    alphabet: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> CodePointBuffer:
        points = code_points("\n".join([*texts, ""]))
        return cls(
            points,
            sizes_to_offsets([len(text) + 1 for text in texts]),
            np.flatnonzero(np.bincount(points)),
        )

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``func``, calling it once per distinct character."""
        lookup = np.zeros(self.alphabet.max(initial=0) + 1, dtype)
        lookup[self.alphabet] = [func(chr(point)) for point in self.alphabet]
        return lookup.take(self.points)


def folded(character: str, categories: str = "LMN") -> int:
    """Return the lowercase code point if in the Unicode ``categories`` (default: letter, mark, number), else 0."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in categories
        else 0
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a position-independent 64-bit polynomial hash of each span of symbols."""
    powers = np.cumprod(np.full(len(symbols) + 1, GOLDEN_GAMMA))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(symbols * powers[:-1])]
    )
    # Shift each span to the end of the array, then back to offset 0 with a single modular inverse.
    inverse_power = np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(symbols) - starts]
        * inverse_power
    )


class WordSpans(NamedTuple):
    """Runs of letters, marks and digits in a ``CodePointBuffer``. ``bounds`` holds each text's first word index."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, buffer: CodePointBuffer) -> WordSpans:
        symbols = buffer.mapped(folded, np.uint32)
        starts, ends = find_true_runs(symbols != 0)
        return cls(symbols, starts, ends, np.searchsorted(starts, buffer.bounds))

    def hashes(self) -> np.ndarray:
        return span_hashes(self.symbols, self.starts, self.ends)
