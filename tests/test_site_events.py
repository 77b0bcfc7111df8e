from datetime import date, timedelta

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from roomtide.sources.store import StoredTable
from roomtide.sources.workspace import Workspace
from roomtide.streaming.site_events import (
    VISITS_LEDGER,
    site_activity_state,
    stream_site_activity,
    stream_site_visits,
    visits,
)
from tests.support import (
    assert_same_rows,
    run_cross_check_sql,
    deliver,
    make_input_df,
    collect_as_dict,
    read_input,
    utc,
)

NOON = utc(2024, 4, 6, 12)


def make_event(event_id, ts, **fields):
    return {"event_id": event_id, "ts": ts, **fields}


def test_site_activity_tolerates_failures_and_duplicates_and_evicts_state(
    spark, small_data, data_dir, store_dir, monkeypatch
):
    events = read_input(small_data, "events").sort_by("ts")
    half = events.num_rows // 2
    deliver(data_dir, events=events.take(np.random.default_rng(1).permutation(half)))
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
            stream_site_activity(spark, data_dir, store_dir, days_per_batch=1000)
    deliver(data_dir, events=events.slice(half - 10))
    totals_df = stream_site_activity(spark, data_dir, store_dir, days_per_batch=1000)
    assert_same_rows(totals_df, run_cross_check_sql("stream_site_activity", small_data))

    batches = (
        site_activity_state(spark, data_dir, store_dir).orderBy("batch_id").collect()
    )
    dedup_state_rows = events.filter(
        pc.field("ts") > pc.max(events["ts"]).as_py() - timedelta(2)
    ).num_rows
    open_windows = 3 * len(events["event_type"].unique())
    assert (
        dedup_state_rows
        < batches[-1].rows_held
        <= dedup_state_rows + open_windows
        < half
        < batches[-2].rows_held
    )
    assert batches[-1].rows_evicted == batches[-2].rows_held - batches[-1].rows_held


def test_late_events_are_counted_separately_and_finalized_totals_do_not_change(
    spark, data_dir, store_dir
):
    def ingest_and_get_totals(*events):
        deliver(data_dir, events=events)
        totals_df = stream_site_activity(
            spark, data_dir, store_dir, days_per_batch=1000
        )
        return collect_as_dict(
            totals_df,
            ("ds", "event_type"),
            ("n_events", "total_value", "late_events", "late_value"),
        )

    null_event = make_event(
        1, utc(2024, 4, 4), event_type=None, value=None, user_id=None
    )
    initial_totals = ingest_and_get_totals(
        null_event, make_event(2, None), make_event(3, utc(2024, 4, 7, 23))
    )
    assert initial_totals == {(date(2024, 4, 4), "unknown"): (1, 0.0, 0, 0.0)}
    just_late = make_event(4, utc(2024, 4, 5, 23, 59, 59, 999_999))
    just_in_time = make_event(5, utc(2024, 4, 6))
    assert ingest_and_get_totals(
        {**null_event, "event_id": 6},
        just_late,
        just_late,
        just_in_time,
        make_event(7, utc(2024, 4, 9)),
    ) == {
        (date(2024, 4, 4), "unknown"): (1, 0.0, 1, 0.0),
        (date(2024, 4, 5), "view"): (0, 0.0, 1, 10.0),
        (date(2024, 4, 6), "view"): (1, 10.0, 0, 0.0),
    }


def test_out_of_order_event_merges_two_open_visits(spark, data_dir, store_dir):
    deliver(
        data_dir,
        events=[
            make_event(1, NOON),
            make_event(2, NOON + timedelta(minutes=50), event_type="purchase"),
        ],
    )
    assert stream_site_visits(spark, data_dir, store_dir, days_per_batch=1000).isEmpty()
    out_of_order_event = make_event(3, NOON + timedelta(minutes=25))
    late_event = make_event(4, NOON - timedelta(2))
    deliver(
        data_dir,
        events=[
            make_event(1, NOON),
            out_of_order_event,
            late_event,
            make_event(5, NOON + timedelta(3)),
        ],
    )
    visits_df = stream_site_visits(spark, data_dir, store_dir, days_per_batch=1000)
    assert collect_as_dict(
        visits_df, "started_at", ("n_events", "last_type", "purchase_value")
    ) == {NOON: (3, "purchase", 10.0)}
    assert [
        row.event_id
        for row in VISITS_LEDGER.late(Workspace(spark, data_dir, store_dir)).collect()
    ] == [4]


def test_session_gap_is_inclusive_and_visits_split_at_midnight(spark):
    timestamps = [
        NOON,
        utc(2024, 4, 6, 12, 30),
        utc(2024, 4, 6, 13, 0, 0, 1),
        utc(2024, 4, 6, 23, 59),
        utc(2024, 4, 7),
    ]
    events_df = make_input_df(
        spark,
        "events",
        [*({"ts": ts} for ts in timestamps), {"ts": NOON, "user_id": None}],
    )
    assert collect_as_dict(visits(events_df), "started_at", "n_events") == {
        NOON: 2,
        **dict.fromkeys(timestamps[2:], 1),
    }
