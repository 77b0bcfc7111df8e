"""Strictly typed access to semi-structured JSON. Fields of the wrong type return null and are never coerced."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    md5,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value. Spark only supports this as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_one_json_value(text: Column) -> Column:
    """Check that the text is exactly one JSON value, ignoring surrounding whitespace.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is parsed
    as the first element of an array followed by a sentinel: the text's own digest, which the text cannot forge.
    """
    sentinel = md5(text)
    parsed_array = try_parse_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    )
    return coalesce(
        try_variant_get(parsed_array, "$[1]", "string") == sentinel, lit(False)
    )


def is_single_json_object(text: Column) -> Column:
    return is_one_json_value(text) & text.rlike(r"\A\s*\{")


def is_object(value: Column) -> Column:
    return schema_of_variant(value).startswith("OBJECT")


def _get_typed_value(
    value: Column, path: str, type_pattern: str, sql_type: str
) -> Column:
    actual_type = schema_of_variant(try_variant_get(value, path, "variant"))
    return when(
        actual_type.rlike(rf"\A(?:{type_pattern})"),
        try_variant_get(value, path, sql_type),
    )


def text_at(value: Column, path: str = "$") -> Column:
    return _get_typed_value(value, path, "STRING", "string")


def number_at(value: Column, path: str = "$") -> Column:
    return _get_typed_value(value, path, "BIGINT|DECIMAL|DOUBLE", "double")


def flag_at(value: Column, path: str = "$") -> Column:
    return _get_typed_value(value, path, "BOOLEAN", "boolean")


def get_json_array(value: Column, *paths: str) -> Column:
    """Return the first array found at any of ``paths``, or an empty array if there is none."""
    return coalesce(
        *(try_variant_get(value, path, "array<variant>") for path in paths), array()
    )
