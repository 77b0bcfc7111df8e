from datetime import date

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from roomtide.sources.store import StoredTable
from roomtide.sources.workspace import Workspace
from roomtide.streaming.day_close import LATE_TABLE, day_close_state, stream_day_close
from tests.support import (
    assert_same_rows,
    run_cross_check_sql,
    deliver,
    collect_as_dict,
    read_input,
    utc,
)


def test_recovers_from_failures_and_keeps_only_open_days_in_state(
    spark, small_data, data_dir, store_dir, monkeypatch
):
    bookings = read_input(small_data, "bookings")
    is_early = pc.field("loaded_at") < utc(2024, 3, 9, 12)
    early_bookings = bookings.filter(is_early)
    for file_indices in np.array_split(
        np.random.default_rng(1).permutation(early_bookings.num_rows), 3
    ):
        deliver(data_dir, bookings=early_bookings.take(file_indices))
    original_append = StoredTable.append
    failed_paths = set()

    def fail_first_append_per_table(table, rows, write_id):
        if table.path not in failed_paths:
            failed_paths.add(table.path)
            raise RuntimeError("stopped")
        original_append(table, rows, write_id)

    monkeypatch.setattr(StoredTable, "append", fail_first_append_per_table)
    for expected_error in (StreamingQueryException, RuntimeError):
        with pytest.raises(expected_error, match="stopped"):
            stream_day_close(spark, data_dir, store_dir, days_per_batch=1500)
    deliver(data_dir, bookings=bookings.filter(~is_early))
    closed_days = stream_day_close(
        spark, data_dir, store_dir, days_per_batch=400
    ).toArrow()
    assert_same_rows(closed_days, run_cross_check_sql("stream_day_close", small_data))

    late_bookings = collect_as_dict(
        Workspace(spark, data_dir, store_dir).table(LATE_TABLE).read(),
        "booking_id",
        "ds",
    )
    assert len(late_bookings) == pc.sum(closed_days["late_bookings"]).as_py() > 0
    batches = day_close_state(spark, data_dir, store_dir).orderBy("batch_id").collect()
    assert (
        batches[-1].open_days
        <= 2 * 15
        < max(batch.open_days for batch in batches)
        < closed_days.num_rows
    )
    assert batches[-1].closed_days == batches[-2].open_days - batches[-1].open_days


def test_day_closes_exactly_at_midnight_and_late_data_does_not_change_totals(
    spark, data_dir, store_dir
):
    # Daylight saving time ends on 6 April in the session time zone.
    day = date(2024, 4, 5)

    def ingest_and_get_totals(*load_times, arrival_date=day):
        deliver(
            data_dir,
            bookings=[
                {"arrival_date": arrival_date, "loaded_at": loaded_at}
                for loaded_at in load_times
            ],
        )
        return collect_as_dict(
            stream_day_close(spark, data_dir, store_dir),
            "ds",
            ("total_bookings", "revenue", "late_bookings"),
        )

    just_before_close = utc(2024, 4, 6, 23, 59, 59, 999_999)
    assert ingest_and_get_totals(utc(2030, 1, 1), arrival_date=None) == {}
    assert ingest_and_get_totals(utc(2024, 1, 1), just_before_close) == {}
    assert ingest_and_get_totals(just_before_close, utc(2024, 4, 7)) == {
        day: (3, 600.0, 1)
    }
    assert ingest_and_get_totals(utc(2024, 4, 6)) == {day: (3, 600.0, 2)}
