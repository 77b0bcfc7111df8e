"""Repair invalid values, impute nulls and trim outliers in bookings.

Table-wide medians and bounds are computed first and added to the query plan as literals, so the rows
pass through a single projection and the bounds are pushed down to the scan as filters.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit, when

from roomtide.concurrency import run_concurrently
from roomtide.functions.numeric import sum_columns, fill_null
from roomtide.operators.quantiles import column_medians, column_quantiles
from roomtide.sources.scratch import cached

# Nightly rates above the first limit are data entry errors; the replacement median uses rates below the second.
MAX_POSSIBLE_ADR = 5000
MAX_TYPICAL_ADR = 1000

# Bounds that a booking must satisfy to be used for model training.
MODEL_ADR_RANGE = (0, 2000)
MODEL_LEAD_TIME_RANGE = (0, 700)
TRIM_QUANTILES = (0.05, 0.95)

# Billed amounts are rounded to the cent, so differences up to this size are ignored.
BILLING_TOLERANCE = 0.011

IMPUTED_NUMERIC_COLUMNS = ("children", "adr", "days_in_waiting_list")
IMPUTED_CATEGORICAL_COLUMNS = ("meal", "country")
FALLBACK_CATEGORY = "BB"


def total_nights() -> Column:
    return col("stays_in_weekend_nights") + col("stays_in_week_nights")


def total_guests() -> Column:
    return col("adults") + col("children") + col("babies")


def stay_revenue(adr: Column, billed_nights: Column) -> Column:
    """Return the rate multiplied by billed nights, or 0 for a cancelled booking."""
    return when(col("is_canceled") == 1, 0.0).otherwise(adr * billed_nights)


def is_invalid_rate(adr: Column) -> Column:
    """Return true if the rate is zero, negative or above ``MAX_POSSIBLE_ADR``. Null rates are not flagged."""
    return adr.isNotNull() & ((adr <= 0) | (adr > MAX_POSSIBLE_ADR))


def with_totals(bookings: DataFrame) -> DataFrame:
    return bookings.withColumns(
        {"total_stay": total_nights(), "total_guests": total_guests()}
    )


def fill_nulls(rows: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace nulls in each given column with its fill value. A value of None leaves the column unchanged."""
    return rows.withColumns(
        {name: fill_null(name, value) for name, value in fill_values.items()}
    )


def most_frequent(rows: DataFrame, column: str) -> Any:
    """Return the mode of a column's non-null values (the smallest on ties), or None if there are none."""
    counts = rows.filter(col(column).isNotNull()).groupBy(column).count()
    top_row = counts.orderBy(desc("count"), column).first()
    return top_row[column] if top_row else None


def repair_rates(bookings: DataFrame) -> DataFrame:
    """Replace invalid rates with the median typical rate, recompute their revenue and flag them as ``repaired``."""
    adr = col("adr")
    with cached(
        bookings.filter((adr > 0) & (adr < MAX_TYPICAL_ADR)).groupBy("adr").count()
    ) as adr_counts:
        median = lit(
            column_medians(adr_counts, "adr", weight=col("count"))["adr"]
        ).cast("double")
    is_invalid = is_invalid_rate(adr)
    return bookings.withColumns(
        {
            "adr": when(is_invalid, median).otherwise(adr),
            "revenue": when(
                is_invalid, stay_revenue(median, col("total_stay"))
            ).otherwise(col("revenue")),
            "repaired": is_invalid,
        }
    )


def audit_revenue(bookings: DataFrame) -> DataFrame:
    """Reconcile each hotel's billed revenue against the two billing rules.

    The plain rule is rate times nights. The minimum rule bills at least one night and imputes a null rate with
    the median of all rates.
    """
    median = column_medians(bookings, "adr")["adr"]
    billed_revenue = col("revenue")
    plain_revenue = stay_revenue(col("adr"), total_nights())
    minimum_revenue = stay_revenue(
        fill_null("adr", median), greatest(total_nights(), lit(1))
    )

    def matches(expected_revenue: Column) -> Column:
        return fill_null(
            F.abs(billed_revenue - expected_revenue) <= BILLING_TOLERANCE, False
        )

    return bookings.groupBy("hotel_id").agg(
        count("*").alias("n_bookings"),
        fill_null(F.sum(billed_revenue), 0.0).alias("billed_revenue"),
        fill_null(F.sum(plain_revenue), 0.0).alias("plain_revenue"),
        fill_null(F.sum(minimum_revenue), 0.0).alias("minimum_revenue"),
        count_if(F.abs(plain_revenue - minimum_revenue) > BILLING_TOLERANCE).alias(
            "rules_differ"
        ),
        count_if(
            billed_revenue.isNotNull()
            & ~matches(plain_revenue)
            & ~matches(minimum_revenue)
        ).alias("unexplained"),
    )


def _fit_cleaning_rules(bookings: DataFrame) -> tuple[dict[str, float | None], Column]:
    """Return the numeric fill values and the filter condition to apply to imputed bookings.

    A single scan builds a frequency table of the few columns involved; all quantiles are computed from that table.
    """
    valid_lead_time = col("lead_time").between(*MODEL_LEAD_TIME_RANGE)
    frequencies = bookings.groupBy(
        *IMPUTED_NUMERIC_COLUMNS, "adults", "babies", valid_lead_time.alias("timely")
    ).count()
    with cached(frequencies) as counts:
        medians = column_medians(counts, "children", "adr", weight=col("count"))
        fill_values = {
            "children": medians["children"] or 0.0,
            "adr": medians["adr"],
            "days_in_waiting_list": 0.0,
        }
        imputed_df = fill_nulls(counts.filter("timely"), fill_values)
        is_valid = col("adr").between(*MODEL_ADR_RANGE) & (total_guests() > 0)
        for column in ("adr", "days_in_waiting_list"):
            low, high = column_quantiles(
                imputed_df.filter(is_valid), [column], TRIM_QUANTILES, col("count")
            )[column]
            is_valid &= col(column).between(lit(low), lit(high))
    return fill_values, valid_lead_time & is_valid


class CleaningRules(NamedTuple):
    """Fill values and a filter condition fitted on a set of bookings, to apply to the same or new data."""

    fills: dict[str, Any]
    passes: Column

    @classmethod
    def of(cls, bookings: DataFrame) -> CleaningRules:
        (numeric_fills, is_valid), country_mode = run_concurrently(
            bookings.sparkSession,
            partial(_fit_cleaning_rules, bookings),
            partial(most_frequent, bookings, "country"),
        )
        return cls(
            numeric_fills | {"country": country_mode, "meal": "Undefined"}, is_valid
        )

    def fill(self, bookings: DataFrame) -> DataFrame:
        return with_totals(fill_nulls(bookings, self.fills))

    def clean(self, bookings: DataFrame) -> DataFrame:
        return self.fill(bookings).filter(self.passes)


def clean_bookings(bookings: DataFrame) -> DataFrame:
    """Prepare bookings for model training by imputing nulls, dropping invalid rows and trimming outliers.

    Rows are filtered to the 5%-95% quantile range (inclusive), first by rate and then by days on the waiting list.
    """
    return CleaningRules.of(bookings).clean(bookings)


def impute_bookings(bookings: DataFrame) -> DataFrame:
    """Impute numeric columns with the median and categorical columns with the mode.

    All rows are kept, and ``n_filled`` counts the imputed values in each.
    """
    medians, *modes = run_concurrently(
        bookings.sparkSession,
        partial(column_medians, bookings, *IMPUTED_NUMERIC_COLUMNS),
        *(
            partial(most_frequent, bookings, name)
            for name in IMPUTED_CATEGORICAL_COLUMNS
        ),
    )
    fill_values = medians | {
        name: FALLBACK_CATEGORY if mode is None else mode
        for name, mode in zip(IMPUTED_CATEGORICAL_COLUMNS, modes)
    }
    n_filled = sum_columns(
        col(name).isNull().cast("int")
        for name, value in fill_values.items()
        if value is not None
    )
    return fill_nulls(bookings.withColumn("n_filled", n_filled), fill_values)
