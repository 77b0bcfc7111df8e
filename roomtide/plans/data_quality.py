"""Data profiling and quality grading jobs for the booking table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.operators import cleaning, profiling, quality
from roomtide.sources.workspace import Workspace

__all__ = [
    "quality_report",
    "hotel_quality_gate",
    "data_acceptance_checks",
    "missing_by_column",
    "missing_by_segment",
    "outlier_counts_iqr",
    "cancel_rate_by_year",
    "revenue_rule_audit",
    "approx_booking_quantiles",
    "approx_distinct_profile",
]

QUALITY_REPORT = "data_quality"


def publish_quality_report(
    workspace: Workspace, bookings: DataFrame, name: str = QUALITY_REPORT
) -> DataFrame:
    """Write the quality report as a full-precision table and as rounded JSON, and return the full-precision one."""
    report = workspace.table(name).replace(quality.quality_report(bookings))
    workspace.report(name).replace(quality.round_report(report))
    return report


def quality_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Profile and grade the whole booking table, and write the report that gates model training."""
    workspace = Workspace(spark, data_dir, store_dir)
    return publish_quality_report(workspace, workspace.bookings()).drop(
        *quality.REPORT_DETAILS
    )


def hotel_quality_gate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    minimum_grade: str = quality.MINIMUM_GRADE,
) -> DataFrame:
    """Grade each hotel's bookings and flag whether they pass the quality gate for training."""
    workspace = Workspace(spark, data_dir, store_dir)
    return quality.hotel_gate(
        workspace.bookings(), workspace.input("hotels"), minimum_grade
    )


def data_acceptance_checks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the seven checks that bookings and external signals must pass before release."""
    workspace = Workspace(spark, data_dir, store_dir)
    return quality.acceptance_checks(
        workspace.bookings(), workspace.input("external_regs")
    )


def missing_by_column(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report missing values per booking column and hotel."""
    return profiling.missing_by_column(Workspace(spark, data_dir, store_dir).bookings())


def missing_by_segment(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find missing values that correlate with a market segment or deposit type."""
    return profiling.missing_by_segment(
        Workspace(spark, data_dir, store_dir).bookings()
    )


def outlier_counts_iqr(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count each hotel's extreme outliers in rate, lead time and waiting time using the IQR rule."""
    return profiling.count_extreme_outliers(
        Workspace(spark, data_dir, store_dir).bookings()
    )


def cancel_rate_by_year(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    base_year: int = 2019,
    compared_year: int = 2023,
) -> DataFrame:
    """Compute each hotel's cancellation rate by year, and its drift between two years."""
    return profiling.cancel_rate_by_year(
        Workspace(spark, data_dir, store_dir).bookings(), base_year, compared_year
    )


def revenue_rule_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile each hotel's billed revenue against the revenue expected under the two billing rules."""
    return cleaning.audit_revenue(Workspace(spark, data_dir, store_dir).bookings())


def approx_booking_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the medians and cleaning thresholds of the booking table in a single pass."""
    return profiling.approx_quantiles(Workspace(spark, data_dir, store_dir).bookings())


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each hotel's distinct counts of countries, segments and booking contents to detect duplicate loads."""
    return profiling.approx_distinct_counts(
        Workspace(spark, data_dir, store_dir).bookings()
    )
