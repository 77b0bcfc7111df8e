"""Profile the bookings table: missing values, outliers, yearly cancellation rates and single-pass sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from roomtide.functions.numeric import above, below, case_when
from roomtide.functions.reshape import explode_cases
from roomtide.operators.quality import graded_columns
from roomtide.operators.quantiles import grouped_quantiles, with_bin
from roomtide.sources.scratch import materialize

MEASURES = ("adr", "lead_time", "days_in_waiting_list")
MISSING_VALUE_DIMENSIONS = ("market_segment", "deposit_type")
MISSING_VALUE_COLUMNS = ("children", "country", "meal", "adr", "days_in_waiting_list")
OUTLIER_IQR_MULTIPLIER = 3

# The quantile sketch's rank error is at most 1/10,000 of the rows; the HyperLogLog error is about 0.6%.
QUANTILE_ACCURACY = 10_000
DISTINCT_SKETCH_BITS = 15


def missing_by_column(bookings: DataFrame) -> DataFrame:
    """Count the nulls in each booking attribute per hotel."""
    columns = graded_columns(bookings)
    non_null_counts = bookings.groupBy("hotel_id").agg(
        count("*").alias("n"), *(count(name).alias(name) for name in columns)
    )
    null_stats = {
        name: {"n_rows": col("n"), "n_missing": col("n") - col(name)}
        for name in columns
    }
    return non_null_counts.select(
        "hotel_id", explode_cases("column_name", null_stats)
    ).withColumn("missing_pct", 100 * col("n_missing") / col("n_rows"))


def missing_by_segment(bookings: DataFrame) -> DataFrame:
    """Compare each segment's null rate with the overall rate. A large difference indicates non-random missingness."""
    count_columns = ("n", *MISSING_VALUE_COLUMNS)
    null_counts = bookings.groupBy(*MISSING_VALUE_DIMENSIONS).agg(
        count("*").alias("n"),
        *(count_if(col(name).isNull()).alias(name) for name in MISSING_VALUE_COLUMNS),
    )
    overall_rates = null_counts.agg(
        struct(
            *((F.sum(name) / F.sum("n")).alias(name) for name in MISSING_VALUE_COLUMNS)
        )
    ).scalar()
    segments = (
        null_counts.select(
            explode_cases(
                "dimension",
                {name: {"segment": col(name)} for name in MISSING_VALUE_DIMENSIONS},
            ),
            *count_columns,
        )
        .filter(col("segment").isNotNull())
        .groupBy("dimension", "segment")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn("overall", overall_rates)
    )
    null_stats = {
        name: {
            "n_rows": col("n"),
            "n_missing": col(name),
            "missing_share": col(name) / col("n"),
            "overall_share": col("overall")[name],
        }
        for name in MISSING_VALUE_COLUMNS
    }
    return segments.select(
        "dimension", "segment", explode_cases("column_name", null_stats)
    )


def count_extreme_outliers(
    bookings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute exact quartiles per hotel and measure, and count the values more than 3 IQRs outside them.

    Values are classified a bin at a time, and only bins that straddle an outlier fence are expanded to individual
    values. This avoids shuffling all of a large hotel's values into one task.
    """
    keys = ["hotel_id", "measure"]
    value = col("value")
    values = bookings.unpivot(
        "hotel_id", [col(name).cast("double") for name in measures], "measure", "value"
    )
    counts = materialize(values.groupBy(*keys, "value").agg(count(value).alias("n")))
    quartiles = grouped_quantiles(
        counts.filter(value.isNotNull()), keys, {"q1": 0.25, "q3": 0.75}
    )

    def outlier_sign(column: Column) -> Column:
        margin = OUTLIER_IQR_MULTIPLIER * (col("q3") - col("q1"))
        return case_when(
            [
                (below(column, col("q1") - margin), -1),
                (above(column, col("q3") + margin), 1),
            ],
            0,
        )

    bins = (
        with_bin(counts)
        .groupBy(*keys, "band")
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sum("n").alias("size"),
        )
        .join(quartiles, keys, "left")
        .withColumn("is_open", outlier_sign(col("low")) != outlier_sign(col("high")))
    )
    frequency = coalesce("n", "size")
    return (
        bins.join(
            with_bin(counts).withColumn("is_open", lit(True)),
            [*keys, "band", "is_open"],
            "left",
        )
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("n_values"),
            F.max("q1").alias("q1"),
            F.max("q3").alias("q3"),
            F.sum(frequency * F.abs(outlier_sign(coalesce(value, "low")))).alias(
                "n_outliers"
            ),
        )
    )


def cancel_rate_by_year(
    bookings: DataFrame, base_year: int, comparison_year: int
) -> DataFrame:
    """Compute each hotel's yearly cancellation rate and its absolute drift between two given years."""
    yearly_rates = (
        bookings.filter(col("arrival_date_year").isNotNull())
        .groupBy("hotel_id", "arrival_date_year")
        .agg(count("*").alias("n_bookings"), avg("is_canceled").alias("cancel_rate"))
    )

    def rate_for_year(year: int) -> Column:
        rate = when(col("arrival_date_year") == year, col("cancel_rate"))
        return F.max(rate).over(Window.partitionBy("hotel_id"))

    return yearly_rates.withColumn(
        "drift_score", F.abs(rate_for_year(base_year) - rate_for_year(comparison_year))
    )


def approx_quantiles(
    bookings: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of each measure in a single pass, using a mergeable sketch per column."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = bookings.agg(
        *(count(name).alias(f"n_{name}") for name in MEASURES),
        *(
            percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
            for name in MEASURES
        ),
    )
    measures = {
        name: {
            "n_values": col(f"n_{name}"),
            "estimates": col(name).cast("array<double>"),
        }
        for name in MEASURES
    }
    return (
        sketches.select(explode_cases("measure", measures))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "pct"))
        .select(
            "measure", "pct", "n_values", get("estimates", "place").alias("estimate")
        )
    )


def approx_distinct_counts(bookings: DataFrame) -> DataFrame:
    """Estimate distinct counts per hotel. ``n_contents`` far below ``n_rows`` indicates a duplicate load."""
    # xxhash64 skips nulls, so null flags are hashed too to distinguish which column is null.
    content_columns = [
        col(name) for name in graded_columns(bookings) if name != "booking_id"
    ]
    # The HLL sketch ignores empty strings, so single columns are hashed as well.
    hashes = {
        "n_countries": when(col("country").isNotNull(), xxhash64("country")),
        "n_segments": when(
            col("market_segment").isNotNull(), xxhash64("market_segment")
        ),
        "n_contents": xxhash64(
            *content_columns, *(column.isNull() for column in content_columns)
        ),
    }
    return (
        bookings.withColumns(hashes)
        .groupBy("hotel_id")
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_sketch_agg(name, DISTINCT_SKETCH_BITS)).alias(
                    name
                )
                for name in hashes
            ),
        )
    )
