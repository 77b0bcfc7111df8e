"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic or published test values."""

import re
import time
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm import jobs
from roomtide.llm.pii import BASE_KINDS, detect_pii, find_spans, mask_pii, mask_spans
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import read_input


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn_check(text):
    weighted_digits = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(text)))
    ]
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and passes_luhn_check(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii_matches(text):
    return [(span.kind, text[span.start : span.end]) for span in find_spans(text)]


FRAGMENTS = [
    *"@.-+ (_aé😀\n",
    *"b.c 1 25 256 007 1.2 3.4.5 4111111111111111 x@y.z".split(),
    "+1 555 0100",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_kinds_match_reference_rules(text):
    assert [
        span[:3] for span in find_spans(text) if span.kind in BASE_KINDS
    ] == reference_base_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("to BE68 5390 0754 7034 ASAP", [("iban", "BE68 5390 0754 7034")]),
        ("DE89370400440532013001", []),
        ("4111 1111 1111 1111 12 2030", [("pan", "4111 1111 1111 1111")]),
        ("4111 1111 1111 1112", []),
        ("078-05-1120", [("ssn", "078-05-1120")]),
        ("000-05-1120", []),
        ("order 078-05-1120", []),
        ("routing 123456780", [("routing", "123456780")]),
        ("routing 123456781 or just 123456780 far away".replace(" or ", " " * 50), []),
        ("call (202) 555-0143", [("localphone", "(202) 555-0143")]),
        ("rows 202 555 0143", []),
        ("call +1 202 555 0143", [("phone", "+1 202 555 0143")]),
        (
            "+1 (202) 555-0143 4111111111111111",
            [("tel", "+1 (202) 555-0143"), ("pan", "4111111111111111")],
        ),
        ("from 2001:db8::7 at 10:30:15", [("ipv6", "2001:db8::7")]),
        ('api_key = "0a1b2c3d4e5f60718293"', [("secret", "0a1b2c3d4e5f60718293")]),
        ("commit: 0a1b2c3d4e5f60718293", []),
    ],
)
def test_extended_kinds_depend_on_validators_and_context(text, expected):
    assert find_pii_matches(text) == expected


def test_context_adjusts_base_kind_score_without_dropping_span():
    scores = [
        find_spans(f"{word} 192.0.2.1")[0].score
        for word in ("version", "the", "server")
    ]
    assert scores == [0.3, 0.6, 0.9]


def test_overlapping_spans_are_masked_once():
    text = "😀 192.0.2.1@example.org, +1 202 555 0143."
    assert mask_spans(text, find_spans(text)) == "😀 [EMAIL], [PHONE]."


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "@a.b ", "+1", "=a", "ABCD:"]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    assert find_pii_matches(unit * 200_000 + "\nlast@example.org")[-1] == (
        "email",
        "last@example.org",
    )
    assert time.process_time() - start_time < 10


def test_report_matches_reference_rules(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_input(medium_data, "documents").to_pylist()
    }
    rows = jobs.personal_data_report(spark, medium_data).collect()
    assert len(rows) == len(texts) and all(
        any(row[f"n_{kind}"] for row in rows) for kind in BASE_KINDS
    )
    for row in rows:
        spans = reference_base_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert Counter({kind: row[f"n_{kind}"] for kind in BASE_KINDS}) == Counter(
            span[0] for span in spans
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert [row.spans for row in detect_pii(docs).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    expected = [
        (doc_id, text or "", len(text or "")) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter(
        map(tuple, mask_pii(docs, keep=["doc_id", "text"]).collect())
    ) == Counter(expected)
    assert detect_pii(documents(spark, [])).collect() == []
