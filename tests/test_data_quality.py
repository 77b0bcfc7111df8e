import json
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from roomtide.operators import cleaning, profiling, quality
from roomtide.plans import data_quality
from roomtide.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    deliver,
    make_input_df,
    collect_as_dict,
    read_input,
    to_pandas,
)


def make_yearly_bookings(year, n_cancelled, n_total, **fields):
    return [
        {
            "arrival_date": date(year, 6, 1),
            "is_canceled": int(i < n_cancelled),
            **fields,
        }
        for i in range(n_total)
    ]


def test_grade_drops_with_drift_and_thresholds_are_exclusive(spark):
    bookings = [{"hotel_id": 9, "arrival_date": None}]
    for hotel_id, recent_cancellations in ((1, 0), (2, 1), (3, 2), (4, 4)):
        bookings += make_yearly_bookings(
            2020, 0, 20, hotel_id=hotel_id
        ) + make_yearly_bookings(2021, 9, 9, hotel_id=hotel_id)
        bookings += make_yearly_bookings(
            2024, recent_cancellations, 20, hotel_id=hotel_id
        )
    grades_df = quality.hotel_gate(
        make_input_df(spark, "bookings", bookings),
        make_input_df(spark, "hotels", [{"hotel_id": 5}]),
    )
    assert collect_as_dict(
        grades_df, "hotel_id", ("drift_score", "grade", "passed")
    ) == {
        1: (0.0, "A", True),
        2: (0.05, "B", True),
        3: (0.1, "C", True),
        4: (0.2, "D", False),
        5: (None, "D", False),
        9: (None, "D", False),
    }


def test_json_report_is_rounded_and_can_be_read_back(spark, data_dir, store_dir):
    deliver(
        data_dir,
        bookings=make_yearly_bookings(2023, 1, 3)
        + make_yearly_bookings(2024, 1, 4, country=None),
    )
    assert data_quality.quality_report(
        spark, data_dir, store_dir
    ).first().cancellation_rate == pytest.approx(2 / 7)

    report_json = json.loads(
        next(Path(store_dir, "reports").rglob("part-*.json")).read_text()
    )
    assert report_json["cancellation_rate"] == 0.2857
    assert report_json["cancel_rate_by_year"] == {"2023": 0.333, "2024": 0.25}
    assert (
        report_json["missing_pct"]["country"] == 57.14
        and len(report_json["missing_pct"]) == 32
    )
    report_row = (
        Workspace(spark, data_dir, store_dir)
        .report("data_quality")
        .read(quality.REPORT_SCHEMA)
        .first()
    )
    assert (report_row.grade, report_row.date_max) == ("B", date(2024, 6, 1))


def test_repair_rates_is_idempotent(spark):
    bookings_df = make_input_df(
        spark,
        "bookings",
        [{"adr": adr} for adr in (0.0, -6.38, 5000.01, 5000.0, 1000.0, 80.0, None)],
    )
    repaired_df = cleaning.repair_rates(bookings_df)
    assert [row.adr for row in repaired_df.collect()] == [
        80.0,
        80.0,
        80.0,
        5000.0,
        1000.0,
        80.0,
        None,
    ]
    assert_same_rows(
        cleaning.repair_rates(repaired_df).drop("repaired"),
        repaired_df.drop("repaired"),
    )


def test_imputation_breaks_ties_and_handles_all_null_columns(spark):
    rows = [
        {"country": country, "meal": None, "children": None}
        for country in ("gbr", "USA", None)
    ]
    imputed_df = cleaning.impute_bookings(make_input_df(spark, "bookings", rows))
    assert collect_as_dict(
        imputed_df, "booking_id", ("country", "meal", "children", "n_filled")
    )[3] == ("USA", "BB", None, 2)


def test_cleaning_drops_all_rows_when_all_rates_are_null(spark):
    assert cleaning.clean_bookings(
        make_input_df(spark, "bookings", [{"adr": None, "country": None}])
    ).isEmpty()


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    rates = (-20.001, -20, 10, 12, 15, 17, 20, 50, 50.001)
    bookings_df = make_input_df(
        spark, "bookings", [{"adr": adr, "days_in_waiting_list": None} for adr in rates]
    )
    outlier_stats = collect_as_dict(
        profiling.count_extreme_outliers(bookings_df),
        "measure",
        ("n_values", "q1", "q3", "n_outliers"),
    )
    assert outlier_stats["adr"] == (9, 10.0, 20.0, 2)
    assert outlier_stats["days_in_waiting_list"] == (0, None, None, 0)


def test_approx_quantiles_are_within_rank_error_bound(spark, medium_data):
    bookings = read_input(medium_data, "bookings")
    estimates = data_quality.approx_booking_quantiles(spark, medium_data).collect()
    assert len(estimates) == 15
    for row in estimates:
        values = np.sort(bookings[row.measure].drop_null().to_numpy())
        ranks = np.flatnonzero(values == row.estimate) + 1
        assert row.n_values == len(values)
        assert (
            np.abs(ranks - len(values) * row.pct / 100).min() <= 0.001 * len(values) + 1
        )


def test_approx_stats_of_all_null_column_are_null_or_zero(spark):
    bookings_df = make_input_df(
        spark, "bookings", [{"adr": None, "country": None, "market_segment": ""}]
    )
    estimates = collect_as_dict(
        profiling.approx_quantiles(bookings_df),
        ("measure", "pct"),
        ("n_values", "estimate"),
    )
    assert estimates["adr", 50] == (0, None)
    assert profiling.approx_distinct_counts(bookings_df).first()[1:] == (1, 0, 1, 1)


def test_approx_distinct_counts_are_within_five_percent(spark, medium_data):
    bookings = (
        read_input(medium_data, "bookings")
        .to_pandas()
        .drop(columns=["booking_id", "loaded_at"])
    )
    exact = (
        bookings.drop_duplicates()
        .groupby("hotel_id")
        .agg(
            n_countries=("country", "nunique"),
            n_segments=("market_segment", "nunique"),
            n_contents=("hotel", "size"),
        )
    )
    estimated = (
        to_pandas(data_quality.approx_distinct_profile(spark, medium_data))
        .set_index("hotel_id")
        .sort_index()
    )
    assert (
        (estimated[exact.columns] - exact).abs() <= np.maximum(0.05 * exact, 2)
    ).all(axis=None)


def test_distinct_counts_detect_duplicate_load_and_respect_null_position(spark):
    rows = [{"meal": None, "country": "BB"}, {"meal": "BB", "country": None}] * 2
    profile = profiling.approx_distinct_counts(
        make_input_df(spark, "bookings", rows)
    ).first()
    assert (profile.n_rows, profile.n_contents) == (4, 2)
