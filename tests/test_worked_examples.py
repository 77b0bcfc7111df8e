"""Test jobs on small synthetic inputs against hand-computed values. Most cases cover a tie, a null and a boundary."""

from datetime import date, timedelta
from math import atan, pi, sqrt
from statistics import NormalDist

import pytest
from pytest import approx

from roomtide.catalog import get_jobs
from roomtide.operators.signals import SIGNALS
from tests.support import deliver, collect_as_dict, utc

LAST_DAY = date(2024, 12, 31)
DEFAULT_ARRIVAL_DATE = date(2024, 12, 20)


@pytest.fixture
def run(spark, data_dir):
    def run_job(name, **tables):
        deliver(data_dir, **tables)
        return get_jobs()[name](spark, data_dir)

    return run_job


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def days_before_last_day(days):
    return LAST_DAY - timedelta(days)


def test_cleaning_imputes_nulls_then_drops_invalid_rows_then_trims_outliers(run):
    bookings = rows(
        "adr lead_time adults children country days_in_waiting_list",
        (10.0, 0, 2, 0.0, "PRT", 0.0),
        (50.0, 0, 2, 1.0, "PRT", None),
        (60.0, 700, 2, None, None, 0.0),
        (None, 5, 1, 1.0, "ESP", 0.0),
        (80.0, 5, 2, 0.0, "ESP", 40.0),
        (2000.0, 5, 2, 1.0, None, 0.0),
        (70.0, 701, 2, 1.0, None, 0.0),
        (70.0, 5, 0, 0.0, None, 0.0),
        (2001.0, 5, 2, 0.0, None, 0.0),
    )
    bookings[1]["meal"] = None
    # ADR is trimmed to 20..1520, then the remaining waiting times (0, 0, 0, 40) are trimmed to 0..34.
    checked_columns = (
        "adr",
        "children",
        "country",
        "meal",
        "days_in_waiting_list",
        "total_guests",
    )
    assert collect_as_dict(
        run("bookings_clean", bookings=bookings), "booking_id", checked_columns
    ) == {
        2: (50.0, 1.0, "PRT", "Undefined", 0.0, 3.0),
        3: (60.0, 0.5, "ESP", "BB", 0.0, 2.5),
        4: (70.0, 1.0, "ESP", "BB", 0.0, 2.0),
    }


def test_revenue_rules_differ_on_zero_night_stays(run):
    bookings = rows(
        "adr stays_in_weekend_nights stays_in_week_nights is_canceled revenue",
        (100.0, 1, 1, 0, 200.01),
        (100.0, 1, 1, 0, 200.02),
        (40.0, 0, 0, 0, 40.0),
        (None, 0, 3, 0, None),
        (20.0, 1, 1, 1, 0.0),
    )
    assert tuple(run("revenue_rule_audit", bookings=bookings).first()) == approx(
        (1, 5, 440.03, 400, 650, 1, 1)
    )


def test_only_nulls_count_as_missing(run):
    records = [
        ("Groups", None, 0.0),
        ("Groups", "", None),
        (None, None, 1.0),
        ("groups", "BB", 1.0),
    ]
    result = run(
        "missing_by_column", bookings=rows("market_segment meal adr", *records)
    )
    by_column = collect_as_dict(
        result, "column_name", ("n_rows", "n_missing", "missing_pct")
    )
    assert len(by_column) == 32
    expected_missing = {
        "meal": (4, 2, 50.0),
        "adr": (4, 1, 25.0),
        "market_segment": (4, 1, 25.0),
    }
    assert {
        name: stats for name, stats in by_column.items() if stats[1]
    } == expected_missing

    result = run("missing_by_segment")
    by_segment = collect_as_dict(
        result, ("segment", "column_name"), ("n_rows", "missing_share", "overall_share")
    )
    assert len(by_segment) == 15
    assert by_segment["Groups", "adr"] == (2, 0.5, 0.25)
    assert (by_segment["groups", "meal"], by_segment["No Deposit", "meal"]) == (
        (1, 0.0, 0.5),
        (4, 0.5, 0.5),
    )


def test_cancel_rate_drift_compares_2019_with_2023(run):
    records = [
        (1, 2019, 1),
        (1, 2019, 0),
        (1, 2023, 0),
        (1, 2024, 1),
        (1, None, 1),
        (2, 2023, 1),
    ]
    result = run(
        "cancel_rate_by_year",
        bookings=rows("hotel_id arrival_date_year is_canceled", *records),
    )
    assert collect_as_dict(
        result,
        ("hotel_id", "arrival_date_year"),
        ("n_bookings", "cancel_rate", "drift_score"),
    ) == {
        (1, 2019): (2, 0.5, 0.5),
        (1, 2023): (1, 0.0, 0.5),
        (1, 2024): (1, 1.0, 0.5),
        (2, 2023): (1, 1.0, None),
    }


def test_acceptance_check_thresholds_are_inclusive(run):
    bookings = [
        {"arrival_date": date(2024, 1, 1), "is_canceled": 1},
        {"arrival_date": LAST_DAY, "adr": -1.0},
    ]
    bookings += [{"adr": 0.0, "meal": None}] * 8
    result = run(
        "data_acceptance_checks",
        bookings=bookings,
        external_regs=[dict.fromkeys(SIGNALS[1:], 1)],
    )
    assert collect_as_dict(result, "check_name", ("observed", "passed")) == {
        "row_count": (10, False),
        "cancel_rate": (0.1, True),
        "date_span": (365, True),
        "negative_adr": (1, False),
        "missing_pct": (2.5, True),
        "grade": (0, True),
        "regressors": (7, False),
    }


def test_take_rate_covers_fulfilled_bookings_in_last_180_days(run):
    bookings = rows(
        "hotel_id distribution_channel revenue is_canceled arrival_date",
        (1, "TA/TO", 100.0, 0, days_before_last_day(180)),
        (1, "TA/TO", 900.0, 0, days_before_last_day(181)),
        (1, "Direct", 300.0, 0, days_before_last_day(1)),
        (1, "GDS", 900.0, 1, LAST_DAY),
        (1, None, 900.0, 0, LAST_DAY),
        (2, "GDS", None, 0, LAST_DAY),
    )
    result = sorted(map(tuple, run("channel_mix_summary", bookings=bookings).collect()))
    assert result == [approx((1, 2, 400, 18, 382, 0.045)), (2, 1, 0, 0, 0, 0)]


def test_top_ten_countries_rank_by_revenue_rounded_to_cents_then_by_name(run):
    bookings = [
        {"country": country, "revenue": 100 + i / 10_000}
        for i, country in enumerate("ABCDEFGHIJ")
    ]
    bookings += rows(
        "country revenue arrival_date",
        ("Z", 101.0, DEFAULT_ARRIVAL_DATE - timedelta(365)),
        ("Z", None, DEFAULT_ARRIVAL_DATE),
        ("Y", 900.0, DEFAULT_ARRIVAL_DATE - timedelta(366)),
        (None, 900.0, DEFAULT_ARRIVAL_DATE),
    )
    ranked = run("guest_mix_countries", bookings=bookings).orderBy("rank_no").collect()
    assert "".join(row.country for row in ranked) == "ZABCDEFGHI" and tuple(
        ranked[0]
    ) == (1, "Z", 2, 101.0, 1)


def test_repeat_share_includes_bookings_with_null_segment(run):
    bookings = rows(
        "market_segment revenue adr is_repeated_guest is_canceled",
        ("Groups", 50.0, None, 0, 0),
        ("Direct", 50.0, 10.0, 0, 0),
        ("Direct", None, 30.0, 0, 0),
        (None, 900.0, 10.0, 1, 0),
        ("Direct", 900.0, 10.0, 1, 1),
    )
    result = sorted(map(tuple, run("guest_mix_segments", bookings=bookings).collect()))
    assert result == [
        (1, "Direct", 2, 50.0, 20.0, 1, 0.25),
        (1, "Groups", 1, 50.0, None, 2, 0.25),
    ]


def test_cancellation_matrix_has_row_per_weekday_and_column_per_month(run):
    arrivals = [
        (DEFAULT_ARRIVAL_DATE, 1),
        (date(2024, 12, 27), 0),
        (date(2024, 11, 30), 1),
        (None, 1),
    ]
    matrix = run(
        "no_show_matrix", bookings=rows("arrival_date is_canceled", *arrivals)
    ).collect()
    cells = {
        (row.day_name, month): rate
        for row in matrix
        for month, rate in list(row.asDict().items())[2:]
    }
    assert len(cells) == 84
    nonzero_cells = {cell: rate for cell, rate in cells.items() if rate != 0}
    assert nonzero_cells == {("Friday", "december"): 0.5, ("Saturday", "november"): 1.0}


def test_rolling_means_exclude_days_before_lookback_window(run):
    bookings = rows(
        "arrival_date revenue",
        (days_before_last_day(181), 900.0),
        (days_before_last_day(180), 70.0),
        (days_before_last_day(179), None),
    )
    trend = collect_as_dict(
        run("revenue_trend", bookings=bookings, hotels=[{}]),
        "ds",
        ("revenue_smooth", "occupancy_smooth"),
    )
    assert len(trend) == 181
    expected = [(70, 0.25), (35, 0.25), approx((10, 0.5 / 7)), approx((0, 0.25 / 7))]
    assert [
        trend[days_before_last_day(days)] for days in (180, 179, 174, 173)
    ] == expected


def test_holiday_demand_baseline_includes_days_without_bookings(run):
    bookings = rows(
        "arrival_date adr revenue",
        (date(2024, 12, 24), 30.0, 70.0),
        (date(2024, 12, 25), 100.0, None),
    )
    result = run("holiday_demand", bookings=bookings, hotels=[{}])
    assert collect_as_dict(
        result, "is_holiday", ("n_days", "avg_occupancy", "avg_adr", "avg_revenue")
    ) == {
        True: (1, 0.25, 100.0, 0.0),
        False: approx((7, 0.25 / 7, 90, 10)),
    }


def test_forecast_frame_splits_at_cutoff_and_scales_regressors_per_series(run):
    days = [date(2024, 6, 29), date(2024, 6, 30), date(2024, 7, 1)]
    regressors = [
        {"ds": day, "temperature_c": degrees, "cpi_yoy": 2.0}
        for day, degrees in zip(days, (10.0, 15.0, 30.0))
    ]
    bookings = rows("arrival_date revenue", *zip(days, (0.0, 5.0, 6.0)))
    result = run(
        "forecast_frame", bookings=bookings, hotels=[{}], external_regs=regressors
    ).filter("metric != 'adr'")
    assert collect_as_dict(
        result,
        ("metric", "ds"),
        ("y", "split", "temperature_c", "cpi_yoy", "search_trend"),
    ) == {
        ("occupancy", days[0]): (0.25, "train", 0.0, 0.0, None),
        ("occupancy", days[1]): (0.25, "train", 0.25, 0.0, None),
        ("occupancy", days[2]): (0.25, "test", 1.0, 0.0, None),
        ("revenue", days[1]): (5.0, "train", 0.0, 0.0, None),
        ("revenue", days[2]): (6.0, "test", 1.0, 0.0, None),
    }


def test_outlook_appends_latest_forecast_run_to_recent_actuals(run):
    forecast_log = [
        {"run_id": 2, "ds": LAST_DAY + timedelta(horizon), "yhat": float(horizon)}
        for horizon in (*range(92), 1)
    ]
    forecast_log += [
        {"run_id": 1, "ds": date(2025, 1, 1)},
        {"run_id": 3, "ds": date(2025, 1, 1), "yhat": None},
    ]
    bookings = [{"arrival_date": days_before_last_day(days)} for days in range(31)]
    result = run(
        "forecast_outlook", bookings=bookings, hotels=[{}], forecast_log=forecast_log
    ).filter("metric = 'occupancy'")
    assert collect_as_dict(
        result, "ds", ("kind", "amount", "avg_next_30", "avg_next_90")
    ) == {
        **{
            days_before_last_day(days): ("actual", 0.25, None, None)
            for days in range(30)
        },
        **{
            LAST_DAY + timedelta(horizon): ("forecast", horizon, 15.5, 45.5)
            for horizon in range(1, 91)
        },
    }


def test_paired_t_test_compares_two_latest_runs_on_overlapping_days(run):
    forecasts = {1: (5.0, 5.0, 5.0), 2: (120.0, 140.0, 150.0), 3: (110.0, 90.0, None)}
    forecast_log = [
        {
            "run_id": run_id,
            "metric": "adr",
            "ds": days_before_last_day(days),
            "yhat": yhat,
        }
        for run_id, predictions in forecasts.items()
        for days, yhat in enumerate(predictions)
    ]
    (row,) = run(
        "forecast_paired_test", bookings=[{}], hotels=[{}], forecast_log=forecast_log
    ).collect()
    # The errors differ by 0.1 and 0.3, and with one degree of freedom t follows the Cauchy distribution.
    assert tuple(row) == approx(
        (1, "adr", 3, 2, 2, 0.2, 2.0, round(1 - 2 * atan(2) / pi, 6), False)
    )


def test_weekly_plan_overbooks_up_to_risk_limit(run):
    scores = [
        {"booking_id": booking_id, "cancel_prob": 0.5}
        for booking_id in (*range(1, 17), 18)
    ]
    scores = [
        {"booking_id": 1, "cancel_prob": 0.9},
        *scores,
        *rows("booking_id cancel_prob", (2, -1.0), (17, None)),
    ]
    bookings = [{}] * 14 + [
        {"arrival_date": day}
        for day in (date(2024, 12, 16), date(2024, 12, 22), LAST_DAY, None)
    ]
    (row,) = run(
        "weekly_overbooking_plan", bookings=bookings, hotels=[{}], score_log=scores
    ).collect()
    # Cancellations have mean 8 and standard deviation 2. The walk risk is 2.3% with four extra rooms, 6.7% with five.
    walk_risk = round(NormalDist().cdf(-2), 4)
    assert tuple(row) == (
        1,
        date(2024, 12, 16),
        16,
        28,
        8.0,
        True,
        4,
        walk_risk,
        24 * 200 - 4 * 500,
    )


@pytest.fixture
def scored_bookings(data_dir):
    """Write bookings and scores whose F1 peaks at 6/7 for all thresholds from 0.36 to 0.40."""
    outcomes = [
        (0.35, 0, 100.0),
        (0.40, 1, None),
        (0.56, 0, 50.0),
        (0.60, 1, 5000.0),
        (0.61, 1, 5001.0),
    ]
    scores = [
        {"booking_id": booking_id, "cancel_prob": score}
        for booking_id, (score, *_) in enumerate(outcomes, start=1)
    ]
    scores = [
        {"booking_id": 1, "cancel_prob": 0.99},
        *scores,
        {"booking_id": 2, "cancel_prob": None},
    ]
    deliver(
        data_dir,
        score_log=scores,
        bookings=[{"is_canceled": label, "adr": adr} for _, label, adr in outcomes],
    )


@pytest.mark.usefixtures("scored_bookings")
def test_classification_report_uses_lowest_threshold_with_best_f1(run):
    report = run("classification_report").collect()
    assert {tuple(row)[2:8] for row in report} == {(36, 3, 1, 0, 1, 0.8)}
    assert {row.row_name: tuple(row)[8:] for row in report} == {
        "canceled": approx((0.75, 1, 6 / 7, 3)),
        "not_canceled": approx((1, 0.5, 2 / 3, 2)),
        "macro": approx((0.875, 0.75, 16 / 21, 5)),
        "weighted": approx((0.85, 0.8, 82 / 105, 5)),
    }


@pytest.mark.usefixtures("scored_bookings")
def test_score_on_boundary_falls_in_lower_risk_band(run):
    assert collect_as_dict(
        run("risk_bands"),
        "cancel_prob",
        ("threshold", "risk_level", "action", "display_band"),
    ) == {
        0.35: (0.36, "LOW", "none", "green"),
        0.40: (0.36, "MODERATE", "confirmation_call", "amber"),
        0.56: (0.36, "MODERATE", "confirmation_call", "amber"),
        0.60: (0.36, "HIGH", "deposit_or_overbook", "amber"),
        0.61: (0.36, "HIGH", "deposit_or_overbook", "red"),
    }


@pytest.mark.usefixtures("scored_bookings")
def test_bookings_with_null_or_invalid_adr_add_no_revenue_at_risk(run):
    weekly_rows = run("revenue_at_risk").collect()
    assert {row.week_start for row in weekly_rows} == {date(2024, 12, 16)}
    assert {row.risk_level: tuple(row)[3:] for row in weekly_rows} == {
        "LOW": approx((1, 200, 0.35, 70, 0, 0)),
        "MODERATE": approx((2, 100, 0.96, 56, 1, 0)),
        "HIGH": approx((2, 10_000, 1.21, 6000, 2, 10_000)),
    }


def test_affinity_rule_thresholds_are_inclusive(run):
    family_request = {"hotel": "City Hotel", "babies": 1, "country": "JPN"}
    family_request |= {"total_of_special_requests": 2, "meal": "FB", "total_stay": 5}
    requests = [
        {},
        family_request,
        {"hotel": "City Hotel", "adr": 150.0, "country": "jpn", "is_repeated_guest": 1},
    ]
    affinities = collect_as_dict(
        run("service_affinity", booking_requests=requests),
        ("request_id", "service"),
        "affinity",
    )
    assert len(affinities) == 30
    assert {key: value for key, value in affinities.items() if value} == {
        (1, "spa_treatment"): 0.8,
        (1, "couples_package"): 0.7,
        (1, "wine_welcome"): 0.65,
        (2, "family_package"): 0.85,
        (2, "kids_club"): 0.75,
        (2, "airport_transfer"): 0.7,
        (2, "room_upgrade"): 0.6,
        (2, "restaurant_reservation"): 0.5,
        (2, "late_checkout"): 0.55,
        (3, "wine_welcome"): 0.65,
    }


LEXICON = rows("term polarity", ("lovely", 0.7), ("fair", 0.1), ("grim", -0.5))


def test_streamed_bookings_count_as_late_from_second_day_after_arrival(run):
    bookings = rows(
        "arrival_date is_canceled adr revenue loaded_at",
        (DEFAULT_ARRIVAL_DATE, 0, 80.0, 160.0, utc(2024, 12, 21, 23, 59)),
        (DEFAULT_ARRIVAL_DATE, 1, None, None, utc(2024, 12, 22)),
        (LAST_DAY, 0, None, None, utc(2024, 1, 1)),
        (None, 0, 1.0, 1.0, utc(2024, 1, 1)),
    )
    result = sorted(
        map(tuple, run("stream_daily_bookings", bookings=bookings).collect())
    )
    assert result == [
        (1, DEFAULT_ARRIVAL_DATE, 2, 1, 0.5, 160.0, 80.0, 1),
        (1, LAST_DAY, 1, 0, 0.0, 0.0, None, 0),
    ]


def test_feed_ingest_assigns_one_outcome_per_line(run):
    lines = [
        {},
        {"hotel": "hotel"},
        {"adr": "NULL"},
        {"adr": "cheap"},
        {"adults": None},
        {"is_canceled": "2"},
        {},
    ]
    result = run("stream_feed_ingest", booking_feed=lines)
    assert collect_as_dict(
        result, "outcome", ("n_lines", "first_line_id", "last_line_id")
    ) == {
        "accepted": (3, 1, 7),
        "header": (1, 2, 2),
        "bad_number": (1, 4, 4),
        "missing": (1, 5, 5),
        "bad_flag": (1, 6, 6),
    }


def test_streamed_reviews_are_grouped_by_utc_week(run):
    sunday = utc(2024, 12, 1, 23, 59)
    monday = utc(2024, 12, 2)
    records = [
        (1, "grim", sunday),
        *[(2, "Lovely!", monday)] * 2,
        (3, "fair", monday),
        (4, None, monday),
    ]
    result = run(
        "stream_review_sentiment",
        reviews=rows("review_id text received_at", *records),
        lexicon=LEXICON,
    )
    assert {row.week_start: tuple(row)[2:] for row in result.collect()} == {
        date(2024, 11, 25): (1, 0, 0, 1, -0.5),
        date(2024, 12, 2): approx((3, 1, 2, 0, 0.8 / 3)),
    }


def test_overbooking_backtest_evaluates_plan_against_actual_cancellations(run):
    scores = [
        {"booking_id": booking_id, "cancel_prob": 0.5} for booking_id in range(1, 33)
    ]
    bookings = [{"is_canceled": int(i < 3)} for i in range(16)]
    bookings += [
        {"is_canceled": int(i < 6), "arrival_date": LAST_DAY} for i in range(16)
    ]
    (row,) = run(
        "overbooking_backtest", bookings=bookings, hotels=[{}], score_log=scores
    ).collect()
    # Both weeks overbook by four rooms: one week walks a guest, the other leaves two rooms empty.
    assert tuple(row) == (
        1,
        2,
        8,
        1,
        2,
        0.5,
        2 * 2800,
        4100 + 4200,
        4100 - 3500 + 4200 - 1400,
    )


def test_distillation_gap_compares_offline_labels_with_each_paid_engine(run):
    training_examples = [
        '{"text": "lovely fair", "label": "Positive"}',
        '{"text": "grim", "label": "Negative"}',
    ] * 3
    llm_labels = [
        (1, "Positive"),
        (2, "Positive"),
        (3, "Negative"),
        (4, "positive"),
        (99, "Neutral"),
    ]
    replies = [
        {"task": "teacher", "review_id": None, "body": body}
        for body in training_examples
    ]
    replies += [
        {"task": "llm", "review_id": review_id, "body": f'{{"label": "{label}"}}'}
        for review_id, label in llm_labels
    ]
    reviews = [{"text": text} for text in ("lovely", "fair", "grim", "grim")]
    result = run(
        "distillation_gap", reviews=reviews, model_replies=replies, lexicon=LEXICON
    ).collect()
    assert len(result) == 18
    assert {row[:3]: row[3:5] for row in result if any(row[3:5])} == {
        ("llm", "Positive", "Positive"): (1, 2),
        ("llm", "Positive", "Neutral"): (1, 0),
        ("llm", "Negative", "Negative"): (1, 1),
    }
    metrics_by_engine = {row.paid_engine: row[5:] for row in result}
    assert metrics_by_engine == {
        "hosted": (None,) * 4,
        "llm": approx((2 / 3, 1, 5 / 9, 2 / 3)),
    }
