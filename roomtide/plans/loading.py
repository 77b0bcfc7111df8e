"""Ingestion and export jobs: the external booking feed, the main table, and booking and review CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roomtide.operators import feed, kpi_reports
from roomtide.plans.data_quality import publish_quality_report
from roomtide.plans.kpi_store import (
    get_kpi_date_range,
    read_stored_coverage,
    read_stored_kpis,
)
from roomtide.plans.kpis import daily_kpis_build
from roomtide.sources import csv_files, schemas
from roomtide.sources.workspace import MAIN_BOOKINGS_TABLE, Workspace
from roomtide.validation import require_choice

__all__ = [
    "feed_validate",
    "feed_source_select",
    "load_feed",
    "load_feed_separate",
    "load_feed_replace",
    "load_feed_blend",
    "feed_restatement",
    "bookings_csv_load",
    "reviews_csv_load",
]

log = logging.getLogger(__name__)

LOAD_MODES = ("blend", "replace", "separate")
REQUIRED_BOOKING_COLUMNS = (
    "booking_id",
    "arrival_date",
    "hotel",
    "is_canceled",
    "adr",
    "lead_time",
)
_STAY_COLUMNS = (
    "hotel_id",
    "arrival_date",
    "is_canceled",
    "adr",
    "total_stay",
    "revenue",
    "source",
)


def _validate_and_quarantine(
    workspace: Workspace, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to a typed table and invalid lines to quarantine, and return both as stored.

    Validation runs only once per line: any line that is not quarantined is valid.
    """
    rejected = workspace.table("feed_quarantine").replace(feed.rejected_lines(lines))
    valid_lines = lines.join(rejected.select("line_id"), "line_id", "left_anti")
    return (
        workspace.table("feed_accepted").replace(feed.parse_valid_lines(valid_lines)),
        rejected,
    )


def feed_validate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the valid lines of the booking feed, quarantine the rest and return each line's validation result."""
    workspace = Workspace(spark, data_dir, store_dir)
    return feed.union_line_outcomes(
        *_validate_and_quarantine(workspace, workspace.input("booking_feed"))
    )


def feed_source_select(
    spark: SparkSession, data_dir: str, *, min_lines: int = feed.MIN_LINES
) -> DataFrame:
    """Select the first booking feed source with enough lines to be considered complete."""
    return feed.select_origin(
        Workspace(spark, data_dir).input("booking_feed"), min_lines=min_lines
    )


def load_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    mode: str = "blend",
    min_lines: int = feed.MIN_LINES,
) -> DataFrame:
    """Load the booking feed, publish a quality report and return the written table.

    ``blend`` replaces the main table's previous feed rows with the new ones, ``replace`` overwrites the
    whole main table, and ``separate`` writes to a separate table. If no feed source is usable, nothing
    is written and an empty DataFrame is returned.
    """
    require_choice("mode", mode, LOAD_MODES)
    workspace = Workspace(spark, data_dir, store_dir)
    lines = workspace.input("booking_feed")
    selected_source = (
        feed.select_origin(lines, min_lines=min_lines).filter("chosen").first()
    )
    if selected_source is None:
        log.warning(
            "No copy of the booking export has more than %d lines; nothing was loaded",
            min_lines,
        )
        null_id = lit(None).cast("long")
        return spark.createDataFrame([], schemas.BOOKINGS).withColumns(
            {"old_booking_id": null_id, "line_id": null_id}
        )

    accepted, _ = _validate_and_quarantine(
        workspace, lines.filter(col("origin") == selected_source.origin)
    )
    feed_bookings = feed.normalise(accepted)
    if mode == "separate":
        stored = workspace.table("feed_bookings").replace(feed_bookings)
        publish_quality_report(workspace, stored, "feed_quality")
        return stored

    if mode == "replace":
        bookings = feed.assign_booking_ids(feed_bookings)
    else:
        bookings = feed.blend(
            workspace.bookings() if workspace.has_bookings() else None, feed_bookings
        )
    stored = workspace.store_bookings(bookings)
    publish_quality_report(workspace, stored)
    return stored


def load_feed_separate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the feed into a separate table and return the columns derived by the loader."""
    return load_feed(spark, data_dir, store_dir, mode="separate").select(
        "line_id",
        "hotel_id",
        "arrival_date",
        "arrival_date_year",
        "arrival_date_week",
        "is_canceled",
        "children",
        "country",
        "meal",
        "adr",
        "total_stay",
        "total_guests",
        "revenue",
        "source",
    )


def load_feed_replace(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the main table with the feed and return the booking id assigned to each line."""
    return load_feed(spark, data_dir, store_dir, mode="replace").select(
        "booking_id", "line_id", *_STAY_COLUMNS
    )


def load_feed_blend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the main table and return the lineage of each renumbered booking."""
    blended = load_feed(spark, data_dir, store_dir, mode="blend")
    return blended.select("booking_id", "old_booking_id", "line_id", *_STAY_COLUMNS)


def feed_restatement(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_lines: int = feed.MIN_LINES,
) -> DataFrame:
    """Merge the feed, rebuild the stored KPIs if stale, and compare each hotel's monthly KPIs before and after."""
    workspace = Workspace(spark, data_dir, store_dir)
    first_day, last_day = get_kpi_date_range(workspace)

    def get_or_rebuild_kpis() -> DataFrame:
        coverage = read_stored_coverage(workspace)
        if coverage is None or coverage.bookings != workspace.bookings_version():
            daily_kpis_build(
                spark,
                data_dir,
                workspace.store_dir,
                first_day=first_day,
                last_day=last_day,
            )
        return read_stored_kpis(workspace)

    if not workspace.has_table(MAIN_BOOKINGS_TABLE):
        workspace.table(MAIN_BOOKINGS_TABLE).replace(workspace.input("bookings"))
    previous_kpis = get_or_rebuild_kpis()
    load_feed(spark, data_dir, workspace.store_dir, mode="blend", min_lines=min_lines)
    return kpi_reports.compare_monthly_kpis(previous_kpis, get_or_rebuild_kpis())


def bookings_csv_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export all booking columns to CSV and read the main columns back unchanged."""
    workspace = Workspace(spark, data_dir, store_dir)
    folder = csv_files.export_csv(
        workspace.bookings(REQUIRED_BOOKING_COLUMNS), workspace.export("bookings")
    )
    return csv_files.read_csv(
        spark, folder, schemas.BOOKINGS, REQUIRED_BOOKING_COLUMNS
    ).select(
        "booking_id",
        "hotel_id",
        "arrival_date",
        "is_canceled",
        "lead_time",
        "children",
        "country",
        "distribution_channel",
        "adr",
        "revenue",
        "source",
        "loaded_at",
    )


def reviews_csv_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export guest reviews to CSV and read them back with their free text intact."""
    workspace = Workspace(spark, data_dir, store_dir)
    folder = csv_files.export_csv(
        workspace.input("reviews"), workspace.export("reviews")
    )
    return csv_files.read_csv(spark, folder, schemas.REVIEWS)
