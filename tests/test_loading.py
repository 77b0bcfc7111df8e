from datetime import date
from pathlib import Path

import pytest

from roomtide.operators import feed
from roomtide.plans import loading
from roomtide.plans.data_quality import approx_distinct_profile
from roomtide.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    corrupt_parquet_files,
    deliver,
    make_input_df,
    collect_as_dict,
)

# Synthetic feed values, most deliberately malformed, each paired with its expected rejection reason (None if valid).
VALIDATION_CASES = [
    ({}, None),
    (
        {
            "adr": " 99.50 ",
            "is_canceled": "01",
            "children": "NA",
            "meal": "",
            "agent": "junk",
        },
        None,
    ),
    ({"arrival_date_month": "February", "arrival_date_day_of_month": "30"}, None),
    ({"hotel": " hotel", "adr": "adr"}, "header"),
    ({"adr": "1e3"}, "bad_number"),
    ({"adr": "12."}, "bad_number"),
    ({"adr": "na"}, "bad_number"),
    ({"lead_time": "1234567", "hotel": None}, "bad_number"),
    ({"lead_time": "7\n"}, "bad_number"),
    ({"lead_time": "\t7"}, "bad_number"),
    ({"lead_time": "٧"}, "bad_number"),
    ({"lead_time": "1 2"}, "bad_number"),
    ({"lead_time": "1,2"}, "bad_number"),
    ({"adults": "2.0"}, "bad_number"),
    ({"adults": " NULL ", "is_canceled": "2"}, "missing"),
    ({"deposit_type": None}, "missing"),
    ({"is_canceled": "-1"}, "bad_flag"),
]


def test_validation_reports_first_matching_rejection_reason(spark, data_dir, store_dir):
    deliver(data_dir, booking_feed=[fields for fields, _ in VALIDATION_CASES])
    validated_df = loading.feed_validate(spark, data_dir, store_dir)
    assert collect_as_dict(validated_df, "line_id", "reason") == {
        i: reason for i, (_, reason) in enumerate(VALIDATION_CASES, start=1)
    }

    workspace = Workspace(spark, data_dir, store_dir)
    accepted_rows = collect_as_dict(
        workspace.table("feed_accepted").read(),
        "line_id",
        ("adr", "is_canceled", "meal"),
    )
    assert accepted_rows[2] == (99.5, 1, None)
    assert (
        collect_as_dict(workspace.table("feed_quarantine").read(), "line_id", "hotel")[
            4
        ]
        == " hotel"
    )


def test_selects_first_origin_with_enough_lines(spark):
    origins = ["cache"] * 2 + ["hub", "mirror", "Cache"] * 3
    feed_df = make_input_df(
        spark, "booking_feed", [{"origin": origin} for origin in origins]
    )
    assert collect_as_dict(
        feed.select_origin(feed_df, min_lines=2), "origin", ("usable", "chosen")
    ) == {
        "cache": (False, False),
        "mirror": (True, True),
        "hub": (True, False),
    }


def test_normalise_shifts_dates_seven_years_and_imputes_outlier_rates(spark):
    lines = [
        {
            "arrival_date_month": "February",
            "arrival_date_day_of_month": "29",
            "adr": "80",
        },
        {
            "arrival_date_month": "February",
            "arrival_date_day_of_month": "30",
            "adr": "5000.01",
        },
        {
            "arrival_date_year": "2017",
            "arrival_date_month": "December",
            "arrival_date_day_of_month": "30",
            "adr": "NA",
        },
        {"adr": "5000", "is_canceled": "1"},
        {"adr": "90"},
    ]
    normalised_df = feed.normalise(
        feed.accepted_lines(make_input_df(spark, "booking_feed", lines))
    )
    assert collect_as_dict(
        normalised_df,
        "line_id",
        ("arrival_date", "arrival_date_week", "adr", "revenue"),
    ) == {
        1: (date(2023, 2, 28), 9, 80.0, 160.0),
        2: (None, None, 85.0, 170.0),
        3: (date(2024, 12, 30), 1, None, None),
        4: (date(2023, 3, 5), 9, 5000.0, 0.0),
        5: (date(2023, 3, 5), 9, 90.0, 180.0),
    }


@pytest.mark.parametrize("mode", ["blend", "replace"])
def test_load_feed_is_idempotent(spark, small_data, store_dir, mode):
    first_df, second_df = (
        loading.load_feed(spark, small_data, store_dir, mode=mode) for _ in range(2)
    )
    assert_same_rows(second_df.drop("old_booking_id"), first_df.drop("old_booking_id"))
    workspace = Workspace(spark, small_data, store_dir)
    assert (
        workspace.report("data_quality").read().first().total_rows
        == workspace.bookings().count()
        == first_df.count()
    )


def test_separate_mode_does_not_write_bookings_table(spark, small_data, store_dir):
    loaded_df = loading.load_feed(spark, small_data, store_dir, mode="separate")
    workspace = Workspace(spark, small_data, store_dir)
    assert not workspace.has_table("bookings") and not workspace.has_table(
        "data_quality"
    )
    assert (
        workspace.report("feed_quality").read().first().total_rows == loaded_df.count()
    )


def test_blend_returns_only_feed_rows_when_bookings_table_is_missing(spark, data_dir):
    deliver(data_dir, booking_feed=[{"arrival_date_year": "2017"}, {}])
    blended_df = loading.load_feed(spark, data_dir, min_lines=1)
    assert collect_as_dict(blended_df, "booking_id", ("line_id", "old_booking_id")) == {
        1: (2, None),
        2: (1, None),
    }


def test_load_writes_nothing_without_usable_origin(spark, data_dir, store_dir, caplog):
    deliver(data_dir, booking_feed=[{}], bookings=[{}])
    assert loading.load_feed_blend(spark, data_dir, store_dir).isEmpty()
    assert not Path(store_dir).exists()
    assert "nothing was loaded" in caplog.text


def test_profile_detects_duplicate_rows_in_stored_table(spark, data_dir, store_dir):
    deliver(data_dir, booking_feed=[{"lead_time": str(i % 2)} for i in range(100)])
    loading.load_feed(spark, data_dir, store_dir, min_lines=1)
    profile = approx_distinct_profile(spark, data_dir, store_dir).first()
    assert (profile.n_rows, profile.n_contents) == (100, 2)


def test_feed_restatement_updates_stored_kpis_only_once(spark, data_dir, store_dir):
    line = {
        "arrival_date_year": "2017",
        "arrival_date_month": "December",
        "arrival_date_day_of_month": "30",
    }
    bookings = [{"arrival_date": date(2024, 12, 31)}, {"hotel_id": 2, "source": "real"}]
    deliver(data_dir, hotels=[{}], bookings=bookings, booking_feed=[line] * 2)
    restated_rows = loading.feed_restatement(
        spark, data_dir, store_dir, min_lines=1
    ).collect()
    assert {row.hotel_id: row[2:] for row in restated_rows} == {
        1: (1, 3, 200, 600, 0.25, 0.375, 100, 100, 1),
        2: pytest.approx((1, 0, 200, 0, 1 / 120 / 12, None, 100, None, 12)),
    }
    rerun_df = loading.feed_restatement(spark, data_dir, store_dir, min_lines=1)
    assert collect_as_dict(rerun_df, "hotel_id", "days_changed") == {1: 0}


def test_blended_table_is_partitioned_by_month_and_pruned_on_read(
    spark, data_dir, store_dir
):
    arrival_dates = [date(2024, 12, 31), date(2024, 12, 1), date(2024, 11, 30), None]
    deliver(
        data_dir,
        bookings=[{"arrival_date": day} for day in arrival_dates],
        booking_feed=[{}] * 2,
    )
    blended_df = loading.load_feed(spark, data_dir, store_dir, min_lines=1)
    workspace = Workspace(spark, data_dir, store_dir)
    partition_dirs = {
        path.name[-6:]: path
        for path in Path(store_dir).glob("tables/bookings/*/arrival_month=2*")
    }
    assert partition_dirs.keys() == {"202303", "202411", "202412"}
    assert (
        "arrival_month" not in blended_df.columns
        and workspace.bookings().columns == blended_df.columns
    )
    assert collect_as_dict(blended_df, "booking_id", "old_booking_id") == {
        1: None,
        2: None,
        3: 3,
        4: 2,
        5: 1,
        6: 4,
    }
    assert_same_rows(
        workspace.bookings_in(
            [row.path for row in workspace.booking_files().collect()]
        ),
        blended_df,
    )

    corrupt_parquet_files(partition_dirs["202411"])
    december_df = workspace.bookings_arriving(date(2024, 12, 2), date(2025, 1, 1))
    assert collect_as_dict(december_df, "booking_id", "arrival_date") == {
        5: date(2024, 12, 31)
    }
