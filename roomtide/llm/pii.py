"""Detection and masking of personally identifiable information (PII).

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm them, and
context words raise or lower their score. Validated e-mail addresses, IPv4 addresses, card numbers and international
phone numbers (the base kinds) are always reported; other kinds only if their score meets the threshold.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

from pyspark.sql import DataFrame

from roomtide.llm.texts import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"

_CONTEXT_CHARS = 40
_CONTEXT_SCORE_ADJUSTMENT = 0.3
# Context words that suggest a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku ticket tracking version".split()
)

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT_RUN_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_CARD_PATTERN = re.compile(
    r"(?<![0-9])(?=([2-6][0-9]{3}(?:[0-9]{9,15}|([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4}))(?![0-9]))"
)
# Matches a phone number by its digit grouping, for cases where more digits follow it.
_PHONE_PATTERN = re.compile(
    r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])"
)
_IBAN_PATTERN = re.compile(
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
)
_ASSIGNED_VALUE_PATTERN = re.compile(
    r"""[=:] {0,2}["']?([A-Za-z0-9_+/-]{12,}+={0,2})"""
)
# Every PII kind contains one of these characters, so texts without any can be skipped.
_PREFILTER_PATTERN = re.compile(r"[0-9@]")

CandidateFinder = Callable[[str], Iterable[tuple[int, int]]]


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """The candidate finder, validator, base score and context words for one kind of PII."""

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    context_words: str


def _make_regex_finder(pattern: str | re.Pattern, group: int = 0) -> CandidateFinder:
    compiled = re.compile(pattern)
    return lambda text: (match.span(group) for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield e-mail spans. Scanning outwards from each @ takes linear time, even on long runs of letters with no @."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, min_start


def _find_embedded_cards(text: str) -> Iterator[tuple[int, int]]:
    """Yield card-formatted spans within digit runs that are not valid cards, such as a card followed by its expiry."""
    for run in _DIGIT_RUN_PATTERN.finditer(text):
        if not _is_card(run[0]):
            yield from (
                match.span(1) for match in _CARD_PATTERN.finditer(text, *run.span())
            )


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield a candidate ending at each group, since a grouped IBAN match may include a following word or number."""
    for match in _IBAN_PATTERN.finditer(text):
        yield from (
            (match.start(), match.start() + group.end())
            for group in re.finditer(r"\w+", match[0])
        )


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def passes_luhn(found: str) -> bool:
    reversed_digits = [int(digit) for digit in reversed(_extract_digits(found))]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


def passes_mod97(found: str) -> bool:
    iban = found.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def _is_card(found: str) -> bool:
    return 14 <= len(_extract_digits(found)) <= 19 and passes_luhn(found)


def _is_phone(found: str) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15


def _is_ipv4(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(found: str) -> bool:
    try:
        IPv6Address(found)
    except AddressValueError:
        return False
    return bool(_extract_digits(found))


def _is_social_security_number(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(found: str) -> bool:
    return (
        sum(weight * int(digit) for weight, digit in zip((3, 7, 1) * 3, found)) % 10
        == 0
    )


def _looks_random(found: str) -> bool:
    return 0 < len(_extract_digits(found)) < len(found) and len(set(found)) >= 8


_CARD_CONTEXT_WORDS = "amex card credit cvv debit expiry mastercard payment visa"
_PHONE_CONTEXT_WORDS = "call cell fax mobile phone tel telephone"
_NETWORK_CONTEXT_WORDS = "address client host ip login server"
_SECRET_CONTEXT_WORDS = (
    "api apikey auth bearer credential key passwd password secret token"
)

RECOGNIZERS = (
    Recognizer("email", _find_emails, bool, 0.8, "contact email mail write"),
    Recognizer(
        "ip",
        _make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        _NETWORK_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        _make_regex_finder(_DIGIT_RUN_PATTERN),
        _is_card,
        0.7,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer("iban", _find_ibans, passes_mod97, 0.8, "account bank iban transfer"),
    Recognizer("pan", _find_embedded_cards, passes_luhn, 0.55, _CARD_CONTEXT_WORDS),
    Recognizer(
        "tel", _make_regex_finder(_PHONE_PATTERN), _is_phone, 0.55, _PHONE_CONTEXT_WORDS
    ),
    Recognizer(
        "ssn",
        _make_regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.5,
        "security social ssn",
    ),
    Recognizer(
        "routing",
        _make_regex_finder(r"[0-9](?<!\w.)[0-9]{8}\b"),
        _is_routing_number,
        0.3,
        "aba bank routing wire",
    ),
    Recognizer(
        "localphone",
        _make_regex_finder(
            r"[(0-9](?<![\w+.-].)[0-9]{2,3}(?:\) ?|[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        ),
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        _make_regex_finder(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        _NETWORK_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        _make_regex_finder(_ASSIGNED_VALUE_PATTERN, 1),
        _looks_random,
        0.3,
        _SECRET_CONTEXT_WORDS,
    ),
)


def _score_span(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - _CONTEXT_CHARS, 0) : start]} {text[end : end + _CONTEXT_CHARS]}"
    words = set(re.findall(r"[^\W\d_]+", context.lower()))
    evidence = bool(words.intersection(recognizer.context_words.split())) - bool(
        words & _NEGATIVE_CONTEXT_WORDS
    )
    return round(min(recognizer.score + _CONTEXT_SCORE_ADJUSTMENT * evidence, 1.0), 2)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a text, sorted by start offset and then by ``RECOGNIZERS`` order.

    Base kinds may overlap each other. A span of any other kind is dropped if earlier matches fully cover it.
    """
    if not _PREFILTER_PATTERN.search(text):
        return []
    spans, covered = [], bytearray(len(text))
    for recognizer in RECOGNIZERS:
        for start, end in recognizer.propose(text):
            if not recognizer.confirm(text[start:end]):
                continue
            score = _score_span(recognizer, text, start, end)
            if recognizer.kind in BASE_KINDS or (
                score >= min_score and 0 in covered[start:end]
            ):
                spans.append(Span(recognizer.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a tag such as [EMAIL]. Overlapping spans are merged under the first span's tag."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def detect_pii(
    docs: DataFrame, min_score: float = MIN_SCORE, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``spans`` from ``find_spans``, without a shuffle. Null or empty texts have no spans."""
    return map_texts(
        docs,
        lambda texts: [[find_spans(text, min_score) for text in texts]],
        f"spans {SPANS_TYPE}",
        keep,
    )


def mask_pii(
    docs: DataFrame, min_score: float = MIN_SCORE, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``text`` with detected PII masked, and its new length ``n_chars``. Null texts become empty."""

    def mask_batch(texts: list[str]) -> tuple[list[str], list[int]]:
        masked = [mask_spans(text, find_spans(text, min_score)) for text in texts]
        return masked, [len(text) for text in masked]

    return map_texts(docs, mask_batch, "text string, n_chars long", keep)
