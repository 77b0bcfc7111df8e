"""Data quality grading for bookings, with the quality gate and acceptance checks based on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    map_from_arrays,
    map_from_entries,
    max_by,
    min_by,
    sort_array,
    struct,
    transform_values,
    try_divide,
    when,
    year,
)

from roomtide.functions.numeric import sum_columns, case_when, lookup, fill_null
from roomtide.functions.reshape import explode_cases
from roomtide.operators.signals import SIGNALS
from roomtide.sources.schemas import BOOKINGS
from roomtide.validation import require_choice

# Exclusive upper bounds on the missing percentage and drift score for each grade.
GRADE_LIMITS = {"A": (3, 0.05), "B": (8, 0.10), "C": (15, 0.20)}
FAILING_GRADE = "D"
GRADES = (*GRADE_LIMITS, FAILING_GRADE)
MINIMUM_GRADE = "C"

# Maps each outlier count to its source column and the threshold that a value must exceed.
OUTLIER_THRESHOLDS = {
    "lead_time_extreme": ("lead_time", 600),
    "adr_extreme": ("adr", 1000),
    "stay_extreme": ("total_stay", 30),
}

REPORT_DETAILS = ("missing_pct", "cancel_rate_by_year")
REPORT_SCHEMA = """
    total_rows bigint, total_missing_pct double, drift_score double, grade string,
    lead_time_extreme bigint, adr_extreme bigint, stay_extreme bigint, real_share double, synthetic_share double,
    date_min date, date_max date, cancellation_rate double, avg_adr double, avg_lead_time double,
    n_countries bigint, n_segments bigint, missing_pct map<string,double>, cancel_rate_by_year map<string,double>
"""
_PUBLISHED_DECIMALS = {
    "total_missing_pct": 2,
    "real_share": 4,
    "synthetic_share": 4,
    "cancellation_rate": 4,
    "avg_adr": 2,
    "avg_lead_time": 1,
}


def graded_columns(bookings: DataFrame) -> list[str]:
    """Return the booking attributes present in the table. Metadata columns are excluded from grading."""
    return [
        name
        for name in BOOKINGS.names
        if name in bookings.columns and name not in ("hotel_id", "loaded_at")
    ]


def passing_grades(minimum_grade: str = MINIMUM_GRADE) -> tuple[str, ...]:
    return GRADES[: GRADES.index(minimum_grade) + 1]


def _yearly_totals(
    bookings: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pre-aggregate bookings by ``keys`` and arrival year in a single pass, for rollup by ``_grade_aggregates``."""
    return bookings.groupBy(*keys, year("arrival_date").alias("year")).agg(
        count("*").alias("n"),
        avg("is_canceled").alias("cancel_rate"),
        *(count(name).alias(f"filled_{name}") for name in graded_columns(bookings)),
        *extra_aggs,
    )


def _missing_pct(columns: Sequence[str]) -> Column:
    n_cells = F.sum("n") * len(columns)
    return (
        100
        * (n_cells - F.sum(sum_columns(col(f"filled_{name}") for name in columns)))
        / n_cells
    )


def _drift_score() -> Column:
    drift = F.abs(max_by("cancel_rate", "year") - min_by("cancel_rate", "year"))
    # The inner round removes floating-point error that could make an exact half round down.
    return F.round(F.round(drift, 12), 4)


def grade(missing_pct: Column) -> Column:
    """Return an aggregate that grades rows on ``missing_pct`` and the drift in ``cancel_rate`` by ``year``."""
    rules = (
        ((missing_pct < missing_limit) & (_drift_score() < drift_limit), name)
        for name, (missing_limit, drift_limit) in GRADE_LIMITS.items()
    )
    return case_when(rules, FAILING_GRADE)


def _grade_aggregates(columns: Sequence[str]) -> list[Column]:
    missing_pct = _missing_pct(columns)
    return [
        fill_null(F.sum("n"), 0).alias("total_rows"),
        missing_pct.alias("total_missing_pct"),
        _drift_score().alias("drift_score"),
        grade(missing_pct).alias("grade"),
    ]


def quality_report(bookings: DataFrame) -> DataFrame:
    """Profile and grade the whole table, returning one unrounded row that matches ``REPORT_SCHEMA``.

    The drift score is the absolute change in cancellation rate between the first and last arrival years. The bookings
    are scanned once and pre-aggregated by year, country and segment.
    """
    columns = graded_columns(bookings)
    mean_columns = {
        "cancellation_rate": "is_canceled",
        "avg_adr": "adr",
        "avg_lead_time": "lead_time",
    }
    totals = _yearly_totals(
        bookings,
        ["country", "market_segment"],
        *(
            count_if(col(column) > threshold).alias(name)
            for name, (column, threshold) in OUTLIER_THRESHOLDS.items()
        ),
        *(F.sum(column).alias(f"sum_{column}") for column in mean_columns.values()),
        count_if(col("source") == "real").alias("n_real"),
        F.min("arrival_date").alias("date_min"),
        F.max("arrival_date").alias("date_max"),
    )
    yearly_sums = (
        F.sum(name).over(Window.partitionBy("year"))
        for name in ("sum_is_canceled", "filled_is_canceled")
    )
    totals_with_rate = totals.withColumn("cancel_rate", try_divide(*yearly_sums))

    real_share = F.sum("n_real") / F.sum("n")
    yearly_rate = when(
        col("year").isNotNull(), struct(col("year").cast("string"), "cancel_rate")
    )
    return totals_with_rate.agg(
        *_grade_aggregates(columns),
        *(fill_null(F.sum(name), 0).alias(name) for name in OUTLIER_THRESHOLDS),
        real_share.alias("real_share"),
        (1 - real_share).alias("synthetic_share"),
        F.min("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"),
        *(
            try_divide(F.sum(f"sum_{column}"), F.sum(f"filled_{column}")).alias(name)
            for name, column in mean_columns.items()
        ),
        count_distinct("country").alias("n_countries"),
        count_distinct("market_segment").alias("n_segments"),
        map_from_arrays(
            lit(columns), array(*(_missing_pct([name]) for name in columns))
        ).alias("missing_pct"),
        map_from_entries(sort_array(collect_set(yearly_rate))).alias(
            "cancel_rate_by_year"
        ),
    )


def round_report(report: DataFrame) -> DataFrame:
    """Round the quality report's metrics for display."""
    return report.withColumns(
        {
            **{
                name: F.round(name, decimals)
                for name, decimals in _PUBLISHED_DECIMALS.items()
            },
            "missing_pct": transform_values(
                "missing_pct", lambda _, percent: F.round(percent, 2)
            ),
            "cancel_rate_by_year": transform_values(
                "cancel_rate_by_year", lambda _, rate: F.round(rate, 3)
            ),
        }
    )


def hotel_grades(bookings: DataFrame) -> DataFrame:
    """Grade each hotel that has bookings, using only its own rows."""
    return (
        _yearly_totals(bookings, ["hotel_id"])
        .groupBy("hotel_id")
        .agg(*_grade_aggregates(graded_columns(bookings)))
    )


def hotel_gate(
    bookings: DataFrame, hotels: DataFrame, minimum_grade: str = MINIMUM_GRADE
) -> DataFrame:
    """Flag whether each hotel passes the quality gate for training. Hotels without bookings get the failing grade."""
    require_choice("minimum_grade", minimum_grade, GRADES)
    graded = hotel_grades(bookings).join(hotels.select("hotel_id"), "hotel_id", "full")
    graded = graded.fillna({"total_rows": 0, "grade": FAILING_GRADE})
    return graded.withColumn(
        "passed", col("grade").isin(*passing_grades(minimum_grade))
    )


def acceptance_checks(bookings: DataFrame, readings: DataFrame) -> DataFrame:
    """Run the pre-release data checks, returning one row per check. Failures are reported, not raised."""
    metrics = _yearly_totals(
        bookings,
        [],
        F.sum("is_canceled").alias("n_canceled"),
        count_if(col("adr") < 0).alias("n_negative"),
        F.min("arrival_date").alias("date_min"),
        F.max("arrival_date").alias("date_max"),
    ).agg(
        *_grade_aggregates(graded_columns(bookings)),
        (F.sum("n_canceled") / F.sum("n")).alias("cancel_share"),
        datediff(F.max("date_max"), F.min("date_min")).alias("days"),
        fill_null(F.sum("n_negative"), 0).alias("n_negative"),
        readings.agg(sum_columns((count(name) > 0).cast("int") for name in SIGNALS))
        .scalar()
        .alias("n_signals"),
    )
    grade_rank = lookup(
        col("grade"), {grade: rank for rank, grade in enumerate(GRADES)}
    )
    checks = {
        "row_count": (col("total_rows"), lambda n_rows: n_rows >= 10_000),
        "cancel_rate": (col("cancel_share"), lambda rate: rate.between(0.10, 0.60)),
        "date_span": (col("days"), lambda days: days >= 365),
        "negative_adr": (col("n_negative"), lambda n_rows: n_rows == 0),
        "missing_pct": (col("total_missing_pct"), lambda percent: percent < 20),
        "grade": (grade_rank, lambda rank: rank <= GRADES.index(MINIMUM_GRADE)),
        "regressors": (col("n_signals"), lambda n_signals: n_signals == len(SIGNALS)),
    }
    return metrics.select(
        explode_cases(
            "check_name",
            {
                name: {
                    "observed": observed.cast("double"),
                    "passed": fill_null(predicate(observed), False),
                }
                for name, (observed, predicate) in checks.items()
            },
        )
    )
