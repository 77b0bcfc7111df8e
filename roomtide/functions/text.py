"""Expressions for normalising, hashing and tokenising free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    substring,
)

from roomtide.functions.numeric import fill_null

TEXT_KEY_LENGTH = 20


def normalise_text(text: Column) -> Column:
    """Lowercase the text and trim surrounding whitespace. Null is treated as an empty string."""
    return lower(btrim(fill_null(text, ""), lit(" \t\r\n")))


def text_key(text: Column) -> Column:
    """Return a short hash key for the text, ignoring case and surrounding whitespace."""
    return substring(md5(normalise_text(text)), 1, TEXT_KEY_LENGTH)


def words(text: Column) -> Column:
    """Tokenise the lowercased text into runs of Unicode letters, preserving order."""
    return regexp_extract_all(lower(fill_null(text, "")), lit(r"\p{L}+"), 0)


def strip_code_fences(text: Column) -> Column:
    """Remove the Markdown code fences that chat models put around JSON."""
    return regexp_replace(text, "```(json)?", "")
