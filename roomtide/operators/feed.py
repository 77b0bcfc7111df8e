"""Validate and parse the external booking export, whose fields are all strings, into bookings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    lit,
    posexplode,
    transform,
    trim,
    unix_date,
    weekofyear,
    when,
    year,
)

from roomtide.functions.dates import date_from_parts
from roomtide.functions.numeric import any_of, case_when, fill_null
from roomtide.operators import cleaning
from roomtide.operators.numbering import number_by_keys
from roomtide.sources.schemas import BOOKINGS, FEED_RAW_COLUMNS

# Export origins in priority order, and the line count that an origin must exceed to be considered complete.
ORIGINS = ("cache", "mirror", "hub")
MIN_LINES = 1000

LINE_KEYS = ("line_id", "hotel_id", "origin")
NULL_TOKENS = ("", "NULL", "NA")
USED_FIELDS = tuple(
    name for name in FEED_RAW_COLUMNS if name not in ("agent", "company")
)
OPTIONAL_FIELDS = (
    "children",
    "meal",
    "country",
    "market_segment",
    "distribution_channel",
    "days_in_waiting_list",
    "adr",
)
DECIMAL_FIELDS = ("children", "days_in_waiting_list", "adr")
INTEGER_FIELDS = (
    "is_canceled",
    "lead_time",
    "arrival_date_year",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    "babies",
    "is_repeated_guest",
    "previous_cancellations",
    "previous_bookings_not_canceled",
    "booking_changes",
    "required_car_parking_spaces",
    "total_of_special_requests",
)
_FIELD_TYPES = {
    **dict.fromkeys(DECIMAL_FIELDS, "double"),
    **dict.fromkeys(INTEGER_FIELDS, "int"),
}
_NUMBER_PATTERNS = {"double": r"-?[0-9]{1,9}(?:\.[0-9]+)?", "int": r"-?[0-9]{1,6}"}

# Dates in the export are this many years earlier than the business dates they represent.
DATE_SHIFT_YEARS = 7
FEED_FILL_VALUES = {"children": 0.0, "country": "UNK", "meal": "Undefined"}
FEED_SOURCE, HOUSE_SOURCE = "real", "synthetic"
_MAX_DAY_SENTINEL = 2**31


def _is_blank(name: str) -> Column:
    return fill_null(trim(name), "").isin(*NULL_TOKENS)


def _parse_field(name: str) -> Column:
    value = (
        col(name).try_cast(_FIELD_TYPES[name]) if name in _FIELD_TYPES else trim(name)
    )
    return when(~_is_blank(name), value) if name in OPTIONAL_FIELDS else value


def _are_valid_numbers(names: Sequence[str], null_tokens: Sequence[str] = ()) -> Column:
    """Check that each field matches its numeric pattern or one of ``null_tokens``, ignoring surrounding spaces.

    A single regex over the concatenated fields is several times faster than one per field. A value containing
    the delimiter changes the field count, so it correctly fails validation.
    """
    patterns = (
        f" *+(?:{'|'.join([_NUMBER_PATTERNS[_FIELD_TYPES[name]], *null_tokens])}) *+"
        for name in names
    )
    return array_join(array(*names), ",", null_replacement="").rlike(
        rf"\A{','.join(patterns)}\z"
    )


def rejection_reason() -> Column:
    """Return the reason a raw line fails validation, or null if it is valid."""
    required_string_fields = [
        name for name in USED_FIELDS if name not in (*OPTIONAL_FIELDS, *INTEGER_FIELDS)
    ]
    return case_when(
        [
            (trim("hotel") == "hotel", "header"),
            (~_are_valid_numbers(list(_FIELD_TYPES), NULL_TOKENS), "bad_number"),
            (
                ~_are_valid_numbers(INTEGER_FIELDS)
                | any_of(map(_is_blank, required_string_fields)),
                "missing",
            ),
            (~_parse_field("is_canceled").isin(0, 1), "bad_flag"),
        ]
    )


def parse_valid_lines(valid_df: DataFrame) -> DataFrame:
    """Trim and cast the fields of lines that have already passed validation."""
    return valid_df.select(
        *LINE_KEYS, *(_parse_field(name).alias(name) for name in USED_FIELDS)
    )


def accepted_lines(feed: DataFrame) -> DataFrame:
    """Return the valid lines of a batch or streaming feed, parsed into typed columns."""
    return parse_valid_lines(feed.filter(rejection_reason().isNull()))


def rejected_lines(feed: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw fields and a rejection ``reason``."""
    # With a plain filter, Spark would inline this long expression into the scan loop, which is slow when few rows
    # pass. The explode blocks predicate pushdown, since the filter cannot be moved past the generator.
    validated_df = feed.withColumn("reason", explode(array(rejection_reason())))
    return validated_df.filter(col("reason").isNotNull())


def union_line_outcomes(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union the accepted and quarantined lines, returning one outcome row per line."""
    accepted_outcomes = accepted.select(
        *LINE_KEYS, lit(True).alias("accepted"), "lead_time", "adr"
    )
    rejected_outcomes = rejected.select(
        *LINE_KEYS, lit(False).alias("accepted"), "reason"
    )
    return rejected_outcomes.unionByName(accepted_outcomes, allowMissingColumns=True)


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count lines by hotel, origin and outcome (accepted, or the rejection reason)."""
    return outcomes.groupBy(
        "hotel_id", "origin", fill_null("reason", "accepted").alias("outcome")
    ).agg(
        count("*").alias("n_lines"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )


def select_origin(
    feed: DataFrame, origins: Sequence[str] = ORIGINS, min_lines: int = MIN_LINES
) -> DataFrame:
    """Return one row per candidate origin, marking the first with more than ``min_lines`` lines as ``chosen``."""
    counts = feed.agg(
        array(*(count_if(col("origin") == origin) for origin in origins)).alias("sizes")
    )
    first_usable = array_position(
        transform("sizes", lambda size: size > min_lines), True
    )
    priority = col("place") + 1
    return counts.select(
        first_usable.alias("first_usable"),
        posexplode("sizes").alias("place", "n_lines"),
    ).select(
        element_at(lit(list(origins)), priority).alias("origin"),
        priority.alias("priority"),
        "n_lines",
        (col("n_lines") > min_lines).alias("usable"),
        (priority == col("first_usable")).alias("chosen"),
    )


def normalise(lines: DataFrame) -> DataFrame:
    """Conform accepted lines to the bookings schema, still keyed by ``line_id``."""
    raw_arrival_date = date_from_parts(
        col("arrival_date_year"),
        col("arrival_date_month"),
        col("arrival_date_day_of_month"),
    )
    shifted_df = lines.withColumn(
        "arrival_date", add_months(raw_arrival_date, 12 * DATE_SHIFT_YEARS)
    )
    enriched_df = cleaning.with_totals(
        cleaning.fill_nulls(shifted_df, FEED_FILL_VALUES)
    ).withColumns(
        {
            "arrival_date_year": year("arrival_date"),
            "arrival_date_week": weekofyear("arrival_date"),
            "revenue": cleaning.stay_revenue(col("adr"), col("total_stay")),
            "source": lit(FEED_SOURCE),
        }
    )
    booking_cols = [name for name in BOOKINGS.names if name in enriched_df.columns]
    return cleaning.repair_rates(enriched_df).select("line_id", *booking_cols)


def assign_booking_ids(feed_df: DataFrame) -> DataFrame:
    """Turn loaded feed rows into a standalone bookings table by assigning IDs 1..N in ``line_id`` order."""
    return number_by_keys(feed_df, col("line_id") >= 0, col("line_id"), "booking_id")


def blend(existing_df: DataFrame | None, feed_df: DataFrame) -> DataFrame:
    """Replace the existing table's feed rows with ``feed_df``, repair rates and reassign IDs by arrival date.

    Only columns present in both inputs are kept. The operation is idempotent.
    """
    merged_df = feed_df.withColumn("old_booking_id", lit(None).cast("long"))
    if existing_df is not None:
        retained_df = existing_df.withColumns(
            {
                "source": fill_null("source", HOUSE_SOURCE),
                "old_booking_id": col("booking_id"),
            }
        )
        retained_df = retained_df.filter(col("source") != FEED_SOURCE).withColumn(
            "line_id", lit(None).cast("long")
        )
        common_cols = [
            name for name in merged_df.columns if name in retained_df.columns
        ]
        merged_df = merged_df.select(*common_cols).unionByName(
            retained_df.select(*common_cols)
        )
    # Sort by arrival date, nulls last; within a day, retained rows by their old ID, then new rows by line ID.
    is_new = col("line_id").isNotNull().cast("int")
    sort_key = 2 * fill_null(unix_date("arrival_date"), _MAX_DAY_SENTINEL) + is_new
    repaired_df = cleaning.repair_rates(merged_df).drop("repaired")
    return number_by_keys(
        repaired_df, sort_key, coalesce("old_booking_id", "line_id"), "booking_id"
    )
