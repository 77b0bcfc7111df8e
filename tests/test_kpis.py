import re
from datetime import date

import pytest

from roomtide.operators import business_mix, daily_kpis, kpi_reports
from roomtide.plans import briefings, kpi_store, kpis, loading
from roomtide.sources import files
from roomtide.sources.store import PartitionedTable
from roomtide.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    deliver,
    make_input_df,
    collect_as_dict,
    make_table,
    utc,
)


def december(day):
    return date(2024, 12, day)


def compute_kpis(spark, bookings, hotels=({},)):
    return daily_kpis.from_bookings(
        make_input_df(spark, "bookings", bookings),
        make_input_df(spark, "hotels", hotels),
    )


def test_adr_is_interpolated_then_forward_filled_on_days_without_bookings(spark):
    kpis_df = compute_kpis(
        spark,
        [
            {"arrival_date": december(27), "adr": 10.0},
            {"arrival_date": december(30), "adr": 16.0},
        ],
    )
    assert collect_as_dict(
        kpis_df, "ds", ("total_bookings", "avg_adr", "occupancy_rate")
    ) == {
        december(27): (1, 10.0, 0.25),
        december(28): (0, 12.0, 0.0),
        december(29): (0, 14.0, 0.0),
        december(30): (1, 16.0, 0.25),
        december(31): (0, 16.0, 0.0),
    }


def test_null_adr_is_imputed_with_hotel_median(spark):
    rates = [(1, 10.0), (1, 20.0), (1, 90.0), (1, None), (2, None)]
    kpis_df = compute_kpis(
        spark,
        [
            {"hotel_id": hotel_id, "adr": adr, "arrival_date": december(31)}
            for hotel_id, adr in rates
        ],
    )
    assert collect_as_dict(
        kpis_df, "hotel_id", ("avg_adr", "missing_rate", "occupancy_rate")
    ) == {
        1: (35.0, 0.25, 1.0),
        2: (None, 1.0, 1 / 120),
    }
    assert collect_as_dict(
        kpi_reports.summarise(kpis_df), "hotel_id", "adr_status"
    ) == {1: "red", 2: None}


@pytest.mark.parametrize(
    ("adr", "direction"), [(103.0, "up"), (102.0, "flat"), (97.0, "down")]
)
def test_trend_is_flat_unless_change_exceeds_two_percent(spark, adr, direction):
    kpis_df = compute_kpis(
        spark,
        [
            {"arrival_date": december(day), "adr": adr if day > 24 else 100.0}
            for day in range(18, 32)
        ],
    )
    trends = collect_as_dict(
        kpi_reports.period_trends(kpis_df), "kpi", ("delta_pct", "direction")
    )
    assert trends["adr"] == (pytest.approx(adr - 100), direction)
    assert trends["cancel_rate"] == (0.0, "flat")
    assert (
        collect_as_dict(kpi_reports.period_trends(kpis_df, 8), "kpi", "direction")[
            "adr"
        ]
        == "flat"
    )


def test_build_raises_on_missing_booking_column(spark, data_dir):
    deliver(
        data_dir, bookings=make_table("bookings", [{}]).drop_columns("adr"), hotels=[{}]
    )
    with pytest.raises(ValueError, match="adr"):
        kpis.daily_kpis_build(spark, data_dir)


def assert_stored_kpis_match_rebuild(workspace):
    rebuilt_df = daily_kpis.from_bookings(
        workspace.bookings(), workspace.input("hotels")
    )
    assert_same_rows(kpi_store.read_stored_kpis(workspace), rebuilt_df)


@pytest.mark.parametrize("stops_after_writing", [False, True])
def test_interrupted_refresh_is_retryable_and_rewrites_only_changed_partitions(
    spark, data_dir, store_dir, monkeypatch, stops_after_writing
):
    workspace = Workspace(spark, data_dir, store_dir)
    arrival_dates = [
        date(2024, 10, 5),
        date(2024, 11, 10),
        date(2024, 11, 14),
        december(31),
    ]
    deliver(
        data_dir,
        hotels=[{}],
        bookings=[{"arrival_date": day} for day in arrival_dates] + [{"hotel_id": 2}],
    )
    kpis.daily_kpis_refresh(spark, data_dir, store_dir)
    deliver(
        data_dir,
        bookings=[{"booking_id": 9, "arrival_date": date(2024, 11, 12), "adr": 60.0}],
    )
    original_replace = PartitionedTable.replace
    table = kpi_store.get_kpi_table(workspace)
    n_versions = len(table.versions())

    def interrupt_replace(*args, **kwargs):
        if stops_after_writing:
            original_replace(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "replace", interrupt_replace)
        kpi_store.update_kpis(workspace, december(31))

    kpi_store.update_kpis(workspace, december(31))
    assert_stored_kpis_match_rebuild(workspace)
    written_paths = [
        path
        for version in table.versions()[n_versions:]
        for path in files.glob(spark, f"{version.path}/*=*")
    ]
    assert [path.rpartition("/")[2] for path in written_paths] == ["year_month=202411"]
    assert (
        spark.read.parquet(
            f"{workspace.table(kpi_store.SUMMARIES).current()}/days"
        ).count()
        == 1
    )


def test_refresh_includes_new_bookings_regardless_of_load_time(
    spark, data_dir, store_dir
):
    deliver(data_dir, hotels=[{}], bookings=[{}])
    kpis.daily_kpis_refresh(spark, data_dir, store_dir)
    deliver(
        data_dir,
        bookings=[
            {"booking_id": 2},
            {"booking_id": 3, "adr": None, "loaded_at": utc(2020, 1, 1)},
        ],
    )
    for expected_added in (2, 0):
        refreshed_df = kpis.daily_kpis_refresh(spark, data_dir, store_dir)
        assert collect_as_dict(
            refreshed_df, "ds", ("total_bookings", "added_bookings")
        )[december(20)] == (3, expected_added)
    assert_stored_kpis_match_rebuild(Workspace(spark, data_dir, store_dir))


def test_stale_kpi_table_is_bypassed_after_feed_load_until_refreshed(
    spark, data_dir, store_dir, caplog
):
    deliver(
        data_dir,
        hotels=[{}],
        bookings=[{"hotel_id": 2}],
        booking_feed=[{"arrival_date_year": "2017"}] * 2,
    )
    kpis.daily_kpis_refresh(spark, data_dir, store_dir)
    loading.load_feed(spark, data_dir, store_dir, mode="replace", min_lines=1)
    assert [
        row.hotel_id for row in kpis.kpi_summary(spark, data_dir, store_dir).collect()
    ] == [1]
    assert "out of date" in caplog.text
    kpis.daily_kpis_refresh(spark, data_dir, store_dir)
    assert_stored_kpis_match_rebuild(Workspace(spark, data_dir, store_dir))
    assert all(
        "daily_kpis" in path
        for path in kpis.kpi_summary(spark, data_dir, store_dir).inputFiles()
    )


def test_later_report_date_includes_later_bookings(spark, data_dir, store_dir):
    deliver(
        data_dir,
        hotels=[{}],
        bookings=[{}, {"arrival_date": date(2025, 2, 26), "revenue": 70.0}],
    )
    kpis.daily_kpis_build(spark, data_dir, store_dir)
    for store in (None, store_dir):
        assert (
            briefings.morning_briefing(spark, data_dir, store, today=date(2025, 3, 1))
            .first()
            .n_bookings
            == 1
        )
    assert (
        kpis.kpi_summary(spark, data_dir, last_day=date(2025, 2, 28))
        .first()
        .total_revenue
        == 70.0
    )


def test_refresh_includes_advance_bookings_once_arrival_date_is_reached(
    spark, data_dir, store_dir
):
    advance_booking = {
        "arrival_date": date(2025, 1, 2),
        "adr": 300.0,
        "loaded_at": utc(2024, 1, 1),
    }
    deliver(data_dir, hotels=[{}], bookings=[{}, {"adr": None}, advance_booking])
    for last_day in (december(31), date(2025, 1, 3)):
        refreshed_df = kpis.daily_kpis_refresh(
            spark, data_dir, store_dir, last_day=last_day
        )
    kpis_by_date = collect_as_dict(
        refreshed_df, "ds", ("avg_adr", "added_bookings", "is_new")
    )
    assert (kpis_by_date[december(20)], kpis_by_date[date(2025, 1, 2)]) == (
        (150.0, 0, False),
        (300.0, 1, True),
    )
    with pytest.raises(ValueError, match="already covers"):
        kpis.daily_kpis_refresh(spark, data_dir, store_dir)


def test_reports_prune_kpi_partitions_and_do_not_read_bookings(
    spark, small_data, store_dir, capsys, monkeypatch
):
    kpis.daily_kpis_build(spark, small_data, store_dir)
    summary_df = kpis.kpi_summary(spark, small_data, store_dir)
    assert all(store_dir in path for path in summary_df.inputFiles())
    summary_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(ds,2024-12-02)" in plan
    assert re.search(r"PartitionFilters: .*year_month.* >= 202412", plan)
    assert_same_rows(summary_df, kpis.kpi_summary(spark, small_data))

    expected_df = briefings.morning_briefing(spark, small_data)
    monkeypatch.delattr(Workspace, "bookings")
    assert_same_rows(
        briefings.morning_briefing(spark, small_data, store_dir), expected_df
    )


def test_channel_mix_breaks_ties_by_name_and_requires_a_fulfilled_booking(spark):
    bookings = [
        {"distribution_channel": channel}
        for channel in ("direct", "Undefined", "TA/TO", None)
    ]
    bookings += [
        {"distribution_channel": channel, "is_canceled": 1}
        for channel in ("GDS", "TA/TO")
    ]
    bookings += [
        {"distribution_channel": "Corporate", "arrival_date": date(2024, 6, 22)}
    ]
    mix_df = business_mix.channel_mix(make_input_df(spark, "bookings", bookings))
    assert collect_as_dict(
        mix_df, "rank_no", ("label", "net_revenue", "cancellation_rate")
    ) == {
        1: ("Other", 176.0, 0.0),
        2: ("direct", 176.0, 0.0),
        3: ("Online Travel Agency (OTA)", 164.0, 0.5),
    }


def test_heatmap_fills_empty_cells_with_zero(spark):
    cancel_rates = collect_as_dict(
        business_mix.cancellation_heatmap(
            make_input_df(spark, "bookings", [{"is_canceled": 1}])
        ),
        ("day_name", "month_name"),
        "cancel_rate",
    )
    assert cancel_rates.pop(("Friday", "December")) == 1.0
    assert list(cancel_rates.values()) == [0.0] * 83
