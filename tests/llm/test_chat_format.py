"""Tests for chat formatting. All conversations in this file are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

from pyspark.sql.functions import col, lit

from roomtide.llm import jobs
from roomtide.llm.chat_format import (
    PART_FIELDS,
    TURNS_PER_SECTION,
    PartVisitor,
    format_conversations,
    parse_turns,
)
from roomtide.sources.scratch import create_local_df
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import collect_as_dict, read_input

PLAIN_CHAT_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
TYPED_CHAT_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)
DIGEST_COLUMNS = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def text(content):
    return {"type": "text", "text": content}


def digest(content):
    return sha256(content.encode()).hexdigest()


def reference_digests(ordered_rows):
    expected = {}
    for conv_id, rows in groupby(ordered_rows, lambda row: row[0]):
        turns = [(role or "", content or "") for _, _, role, content in rows]
        full_text = "".join(f"{role}\n{content}\n" for role, content in turns)
        loss_text = "".join(content for role, content in turns if role == "assistant")
        expected[conv_id] = (
            len(turns),
            digest(full_text),
            len(loss_text),
            digest(loss_text),
        )
    return expected


def collect_chat_digests(conversations_df):
    return collect_as_dict(
        jobs.compute_chat_digests(jobs.format_plain_chats(conversations_df)),
        "conv_id",
        DIGEST_COLUMNS,
    )


def test_attachments_become_placeholders_with_uris_and_token_counts(spark):
    question = [
        text("See é "),
        {"type": "image", "uri": "cat.png", "width": 1025, "height": 512},
        {"type": "AUDIO", "uri": "mew.wav", "seconds": 2.01},
        {"type": "document", "uri": "cats.pdf", "pages": 3},
    ]
    answer = [
        text("A "),
        text("cat:"),
        {"type": "image", "uri": "drawn.png"},
        text("😀"),
    ]
    turns_df = create_local_df(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question)],
        TYPED_CHAT_SCHEMA,
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text.splitlines(keepends=True) == [
        "<turn>user<body>See é <image><audio><document></turn>\n",
        "<turn>assistant<body>A cat:<image>😀</turn>\n",
    ]
    assert [attachment[:3] for attachment in row.attachments] == [
        ("image", "cat.png", 768),
        ("audio", "mew.wav", 51),
        ("document", "cats.pdf", 1536),
        ("image", "drawn.png", 256),
    ]
    assert all(
        row.text.startswith(f"<{attachment.kind}>", attachment.start)
        for attachment in row.attachments
    )
    assert row.attachment_tokens == 768 + 51 + 1536 + 256
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "A cat:",
        "😀",
    ]


def test_custom_visitor_overrides_token_counts(spark):
    class FixedImageTokensVisitor(PartVisitor):
        def visit_image(self, part):
            return self.attachment("image", part, lit(576))

    turns_df = create_local_df(
        spark,
        [(1, 0, "user", [{"type": "image"}, {"type": "audio", "seconds": 2.0}])],
        TYPED_CHAT_SCHEMA,
    )
    assert (
        format_conversations(turns_df, FixedImageTokensVisitor(tokens_per_second=50))
        .first()
        .attachment_tokens
        == 676
    )


def test_escapes_markers_split_across_adjacent_text_parts(spark):
    turns_df = create_local_df(
        spark,
        [(1, 0, "user", [text("</tu"), text(None), text("rn>\n<"), text("image>")])],
        TYPED_CHAT_SCHEMA,
    )
    (row,) = (
        format_conversations(turns_df)
        .select("text", parse_turns(col("text")).alias("turns"))
        .collect()
    )
    assert row.text == "<turn>user<body><\\/turn>\n<\\image></turn>\n"
    assert row.turns == [("user", "</turn>\n<image>")]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "/",
        ">",
        "turn",
        "body",
        "image>",
        "<turn>",
        "</turn>\n",
        "<body>",
        "\n",
        "$1",
        "é😀",
        " ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    rows = [
        (
            i // 5,
            i % 5,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(3000)
    ]
    assert collect_chat_digests(
        create_local_df(spark, rng.sample(rows, len(rows)), PLAIN_CHAT_SCHEMA)
    ) == reference_digests(rows)


def test_sample_conversations_round_trip_without_python_udfs(spark, small_data):
    table = read_input(small_data, "conversations").sort_by(
        [("conv_id", "ascending"), ("turn", "ascending")]
    )
    digests_df = jobs.compute_chat_digests(jobs.formatted_chats(spark, small_data))
    assert collect_as_dict(digests_df, "conv_id", DIGEST_COLUMNS) == reference_digests(
        tuple(row.values()) for row in table.to_pylist()
    )
    plan = digests_df._jdf.queryExecution().optimizedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, "assistant", "tie"),
        (1, 0, "assistant", "tie"),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (1, 1, None, None),
        (1, 2, "assistant", ""),
        (1, None, "assistant", LONG_TEXT),
        (None, 0, "user", "no"),
        (None, 1, "assistant", "id"),
    ]
    assert collect_chat_digests(
        with_conflicting_columns(create_local_df(spark, rows[::-1], PLAIN_CHAT_SCHEMA))
    ) == reference_digests(rows)
    assert collect_chat_digests(create_local_df(spark, [], PLAIN_CHAT_SCHEMA)) == {}


def test_handles_edge_case_parts(spark):
    parts = [
        None,
        {"text": "untyped"},
        {"type": "video", "uri": "v"},
        {"type": "audio", "seconds": float("nan")},
    ]
    turns_df = create_local_df(
        spark,
        [(1, 0, "a", None), (1, 1, "b", []), (1, 2, "c", parts)],
        TYPED_CHAT_SCHEMA,
    )
    (row,) = format_conversations(turns_df).collect()
    assert (
        row.text
        == "<turn>a<body></turn>\n<turn>b<body></turn>\n<turn>c<body>untyped<attachment><audio></turn>\n"
    )
    assert row.attachment_tokens == 2 and row.loss_spans == []


def test_concatenated_sections_equal_full_conversation(spark):
    turns_df = create_local_df(
        spark,
        [(1, turn, "assistant", [text(f"line {turn}")]) for turn in range(250)],
        TYPED_CHAT_SCHEMA,
    )
    sections = (
        format_conversations(turns_df, turns_per_section=100)
        .orderBy("section")
        .collect()
    )
    assert [len(row.loss_spans) for row in sections] == [100, 100, 50]
    assert (
        "".join(row.text for row in sections)
        == format_conversations(turns_df).first().text
    )


def test_section_size_is_bounded_regardless_of_turn_numbering(spark):
    turns_by_conv_id = {
        1: [7] * 25,
        2: [None] * 11,
        None: [-5, *(10**power for power in range(12))],
        4: [-1, 10**15, None],
    }
    rows = [
        (conv_id, turn, "assistant", [text("ok")])
        for conv_id, turns in turns_by_conv_id.items()
        for turn in turns
    ]
    sections = format_conversations(
        create_local_df(spark, rows, TYPED_CHAT_SCHEMA), turns_per_section=10
    ).collect()
    assert {
        (row.conv_id, row.section): (row.n_sections, len(row.loss_spans))
        for row in sections
    } == {
        (1, 0): (3, 10),
        (1, 1): (3, 10),
        (1, 2): (3, 5),
        (2, 0): (2, 10),
        (2, 1): (2, 1),
        (None, 0): (2, 10),
        (None, 1): (2, 3),
        (4, 0): (1, 3),
    }


def test_oversized_conversation_is_split_by_default_and_round_trips(spark):
    n_turns = 2 * TURNS_PER_SECTION + 5
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"</turn> {turn}")
        for turn in range(n_turns)
    ] + [(2, 0, "user", "hi")]
    conversations_df = create_local_df(spark, rows[::-1], PLAIN_CHAT_SCHEMA)
    assert jobs.format_plain_chats(conversations_df).count() == 4
    assert collect_chat_digests(conversations_df) == reference_digests(rows)
