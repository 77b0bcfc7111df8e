r"""Format conversations of typed content parts as training text, using only native Spark expressions.

Each turn is rendered as ``<turn>ROLE<body>CONTENT</turn>`` followed by a newline. A visitor flattens its parts
in order: text is kept, while an image, audio or document part is replaced by a placeholder such as ``<image>``
and an attachment record with its URI and the number of tokens it will expand to.

Markers that occur in a text or role are escaped by inserting a backslash after the ``<``, even if backslashes
are already there. For example, ``</turn>`` becomes ``<\/turn>``. Nothing else is changed, content cannot
inject a marker, and the escaping is fully reversible.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from roomtide.llm.staging import stage
from roomtide.operators.numbering import number_rows
from roomtide.validation import require_range

# Well above what fits in a model's context window, and well below what would overload a task.
TURNS_PER_SECTION = 4096
TURN_START = "<turn>"
BODY_START = "<body>"
TURN_END = "</turn>\n"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_MARKER_LOOKAHEAD = r"(?=\\*+/?(?:turn|body|image|audio|document|attachment)>)"
_SECTION_COLUMNS = ("conv_id", "section", "n_sections")


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    values = {"type": lit("text"), "text": text}
    fields = [
        values.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    ]
    return array(struct(*fields))


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part. Adjust the token rates or override a method to suit a model.

    A missing or non-positive size defaults to the minimum: one tile, one token or one page. A part with a
    null type is treated as text, and a part of an unknown type as a generic one-token attachment.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        """Convert a part to a struct of ``kind``, ``text``, ``uri`` and ``n_tokens``."""
        kind = lower(coalesce(part["type"], lit("text")))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.attachment("attachment", part, lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        return self._flat("text", coalesce(part["text"], lit("")), lit(None), lit(0))

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            self._at_least_one(part[dim] / self.tile_pixels)
            for dim in ("width", "height")
        )
        return self.attachment("image", part, tiles_x * tiles_y * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        return self.attachment(
            "audio", part, self._at_least_one(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            "document", part, self._at_least_one(part["pages"]) * self.tokens_per_page
        )

    def attachment(self, kind: str, part: Column, n_tokens: Column) -> Column:
        return self._flat(kind, lit(f"<{kind}>"), part["uri"], n_tokens)

    @staticmethod
    def _at_least_one(amount: Column) -> Column:
        return when(amount.between(1, 2**31), ceil(amount)).otherwise(1)

    @staticmethod
    def _flat(kind: str, text: Column, uri: Column, n_tokens: Column) -> Column:
        fields = {
            "kind": lit(kind),
            "text": text,
            "uri": uri.cast("string"),
            "n_tokens": n_tokens.cast("long"),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used in a higher-order function."""
    return transform(array(value), func)[0]


def _build_segments(flat: Column) -> Column:
    """Merge adjacent text parts before escaping them, since a marker could span a part boundary."""

    def is_text(index: Column) -> Column:
        return get(flat, index)["kind"].eqNullSafe("text")

    def build_segment(starts: Column, start: Column, index: Column) -> Column:
        run = F.slice(
            flat, start + 1, coalesce(get(starts, index + 1), F.size(flat)) - start
        )
        merged = flat[start].withField("text", escape(array_join(run["text"], "")))
        return when(is_text(start), merged).otherwise(flat[start])

    run_starts = array_compact(
        transform(flat, lambda _, i: when(~(is_text(i) & is_text(i - 1)), i))
    )
    return _evaluate_once(
        run_starts,
        lambda starts: transform(
            starts, lambda start, i: build_segment(starts, start, i)
        ),
    )


def _add_segment_spans(segments: Column, start: Column, byte_start: Column) -> Column:
    """Add each segment's ``span`` in code points and bytes, given the offsets of the first segment."""

    def build_span(index: Column, text: Column) -> Column:
        preceding = F.slice(segments, 1, index)
        char_offset = aggregate(
            preceding, start, lambda acc, x: acc + length(x["text"])
        )
        byte_offset = aggregate(
            preceding, byte_start, lambda acc, x: acc + octet_length(x["text"])
        )
        return struct(
            char_offset.alias("start"),
            (char_offset + length(text)).alias("end"),
            byte_offset.alias("byte_start"),
            (byte_offset + octet_length(text)).alias("byte_end"),
        )

    return transform(
        segments,
        lambda segment, i: segment.withField("span", build_span(i, segment["text"])),
    )


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("head"), col("segments")]


def _assign_sections(rendered: DataFrame, turns_per_section: int) -> DataFrame:
    """Add ``section`` and ``n_sections``. Long conversations are sorted across tasks and split by row number."""
    n_sections = ceil(count("*") / turns_per_section).alias("n_sections")
    long_id = col("conv_id").alias("long_id")
    long_convs = stage(
        rendered.groupBy(long_id)
        .agg(n_sections)
        .filter("n_sections > 1")
        .select("long_id")
    )
    unsplit = rendered.withColumns(
        {"section": lit(0).cast("long"), "n_sections": lit(1).cast("long")}
    )
    if long_convs.isEmpty():
        return unsplit

    same_conv = col("conv_id").eqNullSafe(col("long_id"))
    # Materialize a unique id as a tiebreaker, so that even duplicate turns can be spread across tasks.
    turns = stage(
        rendered.join(long_convs, same_conv, "left_semi").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    numbered = number_rows(
        turns, [col("conv_id"), *_turn_order(), col("copy")], "number"
    )
    conv_stats = stage(
        numbered.groupBy(long_id).agg(F.min("number").alias("first"), n_sections)
    )
    section = floor((col("number") - col("first")) / turns_per_section).alias("section")
    split = numbered.join(conv_stats, same_conv).select(
        *rendered.columns, section, "n_sections"
    )
    return unsplit.join(long_convs, same_conv, "left_anti").unionByName(split)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_section: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (structs of ``PART_FIELDS``) as training text.

    The result has ``conv_id``, ``section`` (0-based), ``n_sections``, ``text``, ``loss_spans`` (the text parts of
    ``trained_role``), ``attachments`` (``kind``, ``uri``, ``n_tokens`` and the ``start`` of the placeholder) and
    ``attachment_tokens``. Each conversation produces one row per ``turns_per_section`` turns, counted by position
    regardless of their ``turn`` values. Concatenating the sections gives the full text.

    Duplicate rows are kept as separate turns. Turns are ordered by ``turn``, nulls last, then by role and content.
    A null role, text or parts array is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input returns an empty result.
    """
    require_range("turns_per_section", turns_per_section, 1, 1 << 20)
    flat = transform(coalesce("parts", array()), lambda part: visitor.visit(part))
    rendered = turns.select(
        "conv_id",
        "turn",
        col("role").eqNullSafe(trained_role).alias("trained"),
        concat(
            lit(TURN_START), escape(coalesce("role", lit(""))), lit(BODY_START)
        ).alias("head"),
        _evaluate_once(flat, _build_segments).alias("segments"),
    )

    text = concat("head", array_join("segments.text", ""), lit(TURN_END))
    preceding = (
        Window.partitionBy(*_SECTION_COLUMNS)
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sections = _assign_sections(rendered, turns_per_section)
    with_spans = sections.withColumns(
        {
            name: coalesce(F.sum(length_fn(text)).over(preceding), lit(0))
            + length_fn("head")
            for name, length_fn in (("start", length), ("byte_start", octet_length))
        }
    ).withColumn(
        "located", _add_segment_spans(col("segments"), col("start"), col("byte_start"))
    )

    def to_attachment(segment: Column) -> Column:
        fields = [segment[name].alias(name) for name in ("kind", "uri", "n_tokens")]
        return struct(*fields, segment["span"]["start"].alias("start"))

    loss_parts = F.filter(
        "located",
        lambda part: col("trained") & (part["kind"] == "text") & (part["text"] != ""),
    )
    turn_attachments = transform(
        F.filter("located", lambda part: part["kind"] != "text"), to_attachment
    )
    turn = struct(
        "start",
        text.alias("text"),
        loss_parts["span"].alias("loss"),
        turn_attachments.alias("attached"),
    )
    attachments = flatten("turns.attached")
    n_tokens = aggregate(
        attachments, lit(0).cast("long"), lambda acc, x: acc + x["n_tokens"]
    )
    return (
        with_spans.groupBy(*_SECTION_COLUMNS)
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            *_SECTION_COLUMNS,
            array_join("turns.text", "").alias("text"),
            flatten("turns.loss").alias("loss_spans"),
            attachments.alias("attachments"),
            n_tokens.alias("attachment_tokens"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into the unescaped ``role`` and ``text`` of each turn. Placeholders are preserved."""

    def parse_turn(head_and_body: Column) -> Column:
        role = substr(head_and_body[0], lit(len(TURN_START) + 1))
        return struct(
            unescape(role).alias("role"), unescape(head_and_body[1]).alias("text")
        )

    turns = F.filter(F.split(text, TURN_END), lambda turn: turn != "")
    return transform(
        transform(turns, lambda turn: F.split(turn, BODY_START, 2)), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract(data: Column, span: Column) -> Column:
        start = span["byte_start"] + 1
        size = span["byte_end"] - span["byte_start"]
        return unescape(
            substr(data, start.cast("int"), size.cast("int")).cast("string")
        )

    return _evaluate_once(
        text.cast("binary"),
        lambda data: array_join(transform(loss_spans, lambda s: extract(data, s)), ""),
    )
