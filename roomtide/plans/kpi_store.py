"""Storage for the daily KPI table: monthly partitions, incremental refresh and staleness checks on read."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from roomtide.concurrency import run_concurrently
from roomtide.defaults import HISTORY_END, HISTORY_START
from roomtide.operators import daily_kpis, standings
from roomtide.operators.grouping import sum_by_key
from roomtide.sources.scratch import materialize
from roomtide.sources.store import CHANGE, WHOLE, PartitionedTable, VersionedFolder
from roomtide.sources.workspace import Workspace, content_digest

log = logging.getLogger(__name__)

KPI_TABLE = "daily_kpis"
STANDINGS_TABLE = "hotel_standings"
SUMMARIES = "daily_kpi_summaries"
MONTH_PARTITION_COLUMN = "year_month"


class Coverage(NamedTuple):
    """Date range and input digests of a stored version. Its string form is the version's write id."""

    first_day: date
    last_day: date
    capacities: str
    bookings: str

    @classmethod
    def of(cls, folder: VersionedFolder) -> Coverage | None:
        parts = (folder.current_write_id() or "").split("_")
        return (
            cls(*map(date.fromisoformat, parts[:2]), *parts[2:])
            if len(parts) == len(cls._fields)
            else None
        )

    def __str__(self) -> str:
        return "_".join(map(str, self))


def compute_coverage(
    workspace: Workspace, first_day: date, last_day: date, bookings: str | None = None
) -> Coverage:
    digests = run_concurrently(
        workspace.spark,
        lambda: content_digest(
            workspace.input("hotels").select("hotel_id", "capacity")
        ),
        lambda: bookings or workspace.bookings_version(),
    )
    return Coverage(first_day, last_day, *digests)


def get_kpi_table(workspace: Workspace) -> PartitionedTable:
    return PartitionedTable(
        workspace.spark, workspace.table(KPI_TABLE).path, MONTH_PARTITION_COLUMN
    )


def read_stored_coverage(workspace: Workspace) -> Coverage | None:
    return (
        Coverage.of(get_kpi_table(workspace))
        if workspace.has_table(KPI_TABLE)
        else None
    )


def get_kpi_date_range(workspace: Workspace) -> tuple[date, date]:
    """Return the first and last day of the stored table, falling back to the default date range."""
    return (read_stored_coverage(workspace) or (HISTORY_START, HISTORY_END))[:2]


def _is_up_to_date(workspace: Workspace, last_day: date) -> bool:
    stored = read_stored_coverage(workspace)
    if stored is None:
        return False
    if not workspace.has_bookings():
        return True
    if stored.last_day >= last_day and stored == compute_coverage(
        workspace, stored.first_day, stored.last_day
    ):
        return True
    log.warning(
        "The stored KPI table is out of date and is not used; daily_kpis_refresh brings it up to date"
    )
    return False


def read_stored_kpis(
    workspace: Workspace, first_day: date = date.min, last_day: date = date.max
) -> DataFrame:
    """Read the month partitions that overlap the date range, without checking for staleness."""
    first_month, last_month = (
        100 * day.year + day.month for day in (first_day, last_day)
    )
    return (
        get_kpi_table(workspace)
        .read()
        .filter(col(MONTH_PARTITION_COLUMN).between(first_month, last_month))
        .drop(MONTH_PARTITION_COLUMN)
    )


def read_kpis(
    workspace: Workspace, last_day: date | None = None, days: int | None = None
) -> DataFrame:
    """Read KPI rows through ``last_day`` (default: the end of ``get_kpi_date_range``), optionally the last ``days``.

    KPIs are recomputed from bookings if the table is missing, ends too early, or its inputs have changed.
    """
    first_day, default_last_day = get_kpi_date_range(workspace)
    last_day = last_day or default_last_day
    start = last_day - timedelta(days - 1) if days else first_day
    if _is_up_to_date(workspace, last_day):
        return read_stored_kpis(workspace, start, last_day).filter(
            col("ds").between(start, last_day)
        )
    bookings = workspace.bookings_arriving(first_day, last_day)
    kpis = daily_kpis.from_bookings(
        bookings, workspace.input("hotels"), first_day, last_day
    )
    return kpis.filter(col("ds") >= start) if days else kpis


def read_kpi_history(workspace: Workspace, min_last_day: date) -> DataFrame:
    """Read the full KPI history, extending it to ``min_last_day`` if it ends earlier."""
    return read_kpis(workspace, max(get_kpi_date_range(workspace)[1], min_last_day))


def read_kpis_and_standings(
    workspace: Workspace, last_day: date, days: int
) -> tuple[DataFrame, DataFrame]:
    """Read recent KPIs and hotel standings from the store if up to date, else compute both from one aggregate."""
    if _is_up_to_date(workspace, last_day) and Coverage.of(
        workspace.table(STANDINGS_TABLE)
    ) == read_stored_coverage(workspace):
        start = last_day - timedelta(days - 1)
        kpis = read_stored_kpis(workspace, start, last_day).filter(
            col("ds").between(start, last_day)
        )
        return kpis, workspace.table(STANDINGS_TABLE).read()
    bookings, (first_day, _) = workspace.bookings(), get_kpi_date_range(workspace)
    facts = materialize(standings.aggregate_daily_facts(bookings))
    kpis = daily_kpis.from_summaries(
        facts.filter(col("ds").between(first_day, last_day)),
        daily_kpis.rate_counts(
            daily_kpis.filter_by_arrival_date(bookings, first_day, last_day)
        ),
        workspace.input("hotels"),
        last_day,
    )
    return kpis.filter(
        col("ds") > last_day - timedelta(days)
    ), standings.hotel_standings(facts)


def _with_month_partition(kpis: DataFrame) -> DataFrame:
    return kpis.withColumn(MONTH_PARTITION_COLUMN, 100 * col("year") + col("month"))


def overwrite_kpis(
    workspace: Workspace, bookings: DataFrame, coverage: Coverage
) -> None:
    """Overwrite the whole table with KPIs computed from ``bookings``."""
    kpis = daily_kpis.from_bookings(
        bookings, workspace.input("hotels"), coverage.first_day, coverage.last_day
    )
    get_kpi_table(workspace).replace(_with_month_partition(kpis), str(coverage))


def write_standings(workspace: Workspace, facts: DataFrame, coverage: Coverage) -> None:
    workspace.table(STANDINGS_TABLE).replace(
        standings.hotel_standings(facts), str(coverage)
    )


def _upsert_daily_kpis(
    workspace: Workspace, updates: DataFrame, coverage: Coverage
) -> None:
    """Upsert KPI rows, rewriting only the month partitions that contain new or changed rows."""
    table = get_kpi_table(workspace)
    changed = materialize(
        _with_month_partition(
            daily_kpis.get_changed_rows(updates, read_stored_kpis(workspace))
        )
    )
    months = [
        row[MONTH_PARTITION_COLUMN]
        for row in changed.select(MONTH_PARTITION_COLUMN).distinct().collect()
    ]
    unchanged = (
        table.read()
        .filter(col(MONTH_PARTITION_COLUMN).isin(months))
        .join(changed, list(daily_kpis.KEYS), "left_anti")
    )
    table.replace(
        unchanged.unionByName(changed), str(coverage), only_their_partitions=True
    )


def _read_summaries(
    workspace: Workspace, folders: list[str], dataset: str
) -> DataFrame:
    return workspace.spark.read.parquet(*(f"{folder}/{dataset}" for folder in folders))


def _list_valid_summaries(
    workspace: Workspace, current_files: DataFrame, target: Coverage
) -> list[str]:
    """List the reusable summary folders, or none if any of their source files was modified or deleted."""
    summaries = workspace.table(SUMMARIES)
    summary_coverage = Coverage.of(summaries)
    if (
        summary_coverage is None
        or summary_coverage.first_day != target.first_day
        or summary_coverage.last_day > target.last_day
    ):
        return []
    folders = [version.path for version in summaries.live_versions()]
    return (
        folders
        if _read_summaries(workspace, folders, "files")
        .subtract(current_files)
        .isEmpty()
        else []
    )


def _write_summaries(
    workspace: Workspace, new_files: DataFrame, target: Coverage, folder: str
) -> None:
    bookings = workspace.bookings_in([row.path for row in new_files.collect()])
    # A rate counts towards the hotel's median once the table covers its arrival, so only future dates need separate groups.
    counts_from = greatest("arrival_date", lit(target.last_day)).alias("counts_from")
    datasets = {
        "files": new_files,
        "days": standings.aggregate_daily_facts(bookings),
        "rates": daily_kpis.rate_counts(
            bookings.filter(col("arrival_date") >= target.first_day), counts_from
        ),
    }
    run_concurrently(
        workspace.spark,
        *(
            partial(df.write.parquet, f"{folder}/{name}")
            for name, df in datasets.items()
        ),
    )


def update_kpis(workspace: Workspace, last_day: date) -> None:
    """Incrementally update the stored KPI table and standings, reading only unprocessed booking files.

    Each batch of files is aggregated once, and committed with its summaries only after the table is written.
    Every booking is therefore counted exactly once, even if it arrives late or an update is interrupted. If
    the only change is appended bookings, only the affected hotels are recomputed.
    """
    stored = read_stored_coverage(workspace)
    summaries = workspace.table(SUMMARIES)
    if last_day < stored.last_day:
        raise ValueError(
            f"last_day must not lie before {stored.last_day}, which the KPI table already covers"
        )
    current_files = materialize(workspace.booking_files())
    target = compute_coverage(
        workspace, stored.first_day, last_day, content_digest(current_files)
    )
    valid_folders = _list_valid_summaries(workspace, current_files, target)
    new_files = (
        current_files.subtract(_read_summaries(workspace, valid_folders, "files"))
        if valid_folders
        else current_files
    )
    is_append_only = valid_folders and stored == Coverage.of(
        summaries
    ) == target._replace(bookings=stored.bookings)

    with summaries.new_version(
        CHANGE if valid_folders else WHOLE, str(target)
    ) as folder:
        _write_summaries(workspace, new_files, target, folder)
        facts, rates = (
            _read_summaries(workspace, [*valid_folders, folder], dataset)
            for dataset in ("days", "rates")
        )
        write_standings(workspace, sum_by_key(facts, *daily_kpis.KEYS), target)
        if is_append_only:
            affected_hotels = (
                _read_summaries(workspace, [folder], "days")
                .select("hotel_id")
                .distinct()
            )
            facts, rates = (
                df.join(affected_hotels, "hotel_id", "left_semi")
                for df in (facts, rates)
            )
        daily_totals = sum_by_key(
            facts.filter(col("ds").between(target.first_day, last_day)),
            *daily_kpis.KEYS,
        )
        rate_counts = sum_by_key(
            rates.filter(col("counts_from") <= last_day).drop("counts_from"),
            "hotel_id",
            "value",
        )
        updated_kpis = daily_kpis.from_summaries(
            daily_totals, rate_counts, workspace.input("hotels"), last_day
        )
        if (
            is_append_only
            or read_stored_kpis(workspace)
            .join(updated_kpis, list(daily_kpis.KEYS), "left_anti")
            .isEmpty()
        ):
            _upsert_daily_kpis(workspace, updated_kpis, target)
        else:
            get_kpi_table(workspace).replace(
                _with_month_partition(updated_kpis), str(target)
            )
