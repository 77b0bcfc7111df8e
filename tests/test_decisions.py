"""Tests for pricing, overbooking levels, briefings and retraining decisions against hand-calculated results."""

from datetime import date, timedelta

import pytest

from roomtide.operators import classifier_metrics, pricing, risk
from roomtide.plans import briefings, monitoring, overbooking_plans, prices
from roomtide.sources.scratch import create_local_df
from roomtide.sources.workspace import Workspace
from tests.support import deliver, make_input_df, collect_as_dict, utc

TODAY = date(2025, 1, 1)


def make_forecast_rows(start_date, values, **fields):
    return [
        {"ds": start_date + timedelta(days=offset), "yhat": yhat, **fields}
        for offset, yhat in enumerate(values)
    ]


def test_high_demand_raises_all_tier_prices(spark, data_dir):
    deliver(
        data_dir,
        hotels=[{}],
        bookings=[],
        external_regs=[],
        forecast_log=make_forecast_rows(TODAY, [0.8] * 60),
    )
    rate = prices.price_recommendation(spark, data_dir).first()
    assert rate[1:6] == pytest.approx((1.2308, 120, 131.08, 9.23, 26.86), abs=0.005)
    assert rate.strategy == "YIELD MAXIMISATION"

    tier_prices = prices.room_tier_prices(spark, data_dir).collect()
    assert [row.price for row in tier_prices] == pytest.approx(
        [131.08, 163.85, 203.17, 275.26, 419.45, 852.00], abs=0.005
    )
    assert (tier_prices[0].valid_from, tier_prices[0].valid_to) == (
        "01 Jan 2025",
        "31 Jan 2025",
    )
    for substring in (
        "80.0%",
        "65.0%",
        "1.23",
        "120.00",
        "131.08",
        "increase",
        "+26.86",
    ):
        assert substring in tier_prices[0].reasoning


def test_demand_index_falls_back_to_last_days_of_expired_forecast(spark, data_dir):
    deliver(
        data_dir,
        hotels=[{}],
        bookings=[],
        forecast_log=make_forecast_rows(TODAY, [0.1] * 30 + [1.7] * 30),
    )
    demand = prices.demand_index(spark, data_dir, today=date(2025, 6, 1)).first()
    assert (demand.is_fallback, demand.period_start, demand.forecast_occupancy) == (
        True,
        date(2025, 1, 31),
        1.0,
    )


@pytest.mark.parametrize(
    ("index", "current", "signals", "recommended"),
    [
        (1.0, 100.0, {"local_events": 1}, 105.0),
        (3.0, 100.0, {"local_events": 1, "competitor_adr": 125.0}, 125.0),
        (3.0, 100.0, {"competitor_adr": 100.0}, 108.0),
        (0.1, 100.0, {"competitor_adr": 85.0}, 85.0),
        (0.1, 100.0, {"competitor_adr": 0.0}, 100.0),
        (1.0, 40.0, {}, 60.0),
        (1.0, None, {}, 120.0),
    ],
)
def test_recommended_rate_applies_events_competitor_rates_and_price_floor(
    spark, index, current, signals, recommended
):
    schema = "hotel_id bigint, demand_index double, forecast_occupancy double, historical_occupancy double"
    demand_df = create_local_df(spark, [(1, index, 0.3 * index, 0.3)], schema)
    hotels_df = make_input_df(spark, "hotels", [{"current_adr": current}])
    signals_df = make_input_df(spark, "external_regs", [signals])
    rate = pricing.recommend_rates(demand_df, hotels_df, signals_df, TODAY).first()
    assert rate.recommended_adr == pytest.approx(recommended)


def tiers(*tier_specs):
    return {
        "tiers": [
            {"n_bookings": n, "cancel_prob": p, "adr": adr} for n, p, adr in tier_specs
        ]
    }


def test_overbooking_solves_valid_requests_and_rejects_invalid_ones(
    spark, data_dir, store_dir
):
    requests = [
        tiers((10, 0.10, 450), (80, 0.28, 120), (40, 0.42, 85)),
        tiers((80, 0.30, 120)),
        tiers((120, 0.40, 100)),
        tiers((20, 0.05, 120)),
        tiers(),
        {"tiers": [None]},
        {**tiers(), "capacity": 0},
        {**tiers(), "max_walk_prob": 0.21},
        tiers((-1, 0.3, 100)),
        tiers((1, 1.5, 100)),
    ]
    deliver(data_dir, overbooking_requests=requests)
    solutions_df = overbooking_plans.overbooking_solve(spark, data_dir, store_dir)
    assert collect_as_dict(
        solutions_df,
        "request_id",
        ("feasible", "optimal_overbooking", "p_walk", "e_profit", "advice"),
    ) == {
        1: (True, 30, 0.0265, pytest.approx(19076.92), "monitor"),
        2: (True, 17, 0.0438, pytest.approx(18820), "monitor"),
        3: (True, 30, 0.0004, pytest.approx(7400), "low_risk"),
        4: (False, 0, 0.1525, pytest.approx(23260), "none"),
        5: (False, 0, 0.5, pytest.approx(20000), "none"),
    }
    workspace = Workspace(spark, data_dir, store_dir)
    assert collect_as_dict(
        workspace.table("overbooking_rejects").read(), "request_id", "reason"
    ) == {
        6: "missing_tiers",
        7: "bad_capacity",
        8: "bad_walk_prob",
        9: "negative_bookings",
        10: "bad_cancel_prob",
    }
    tiers_df = workspace.table("overbooking_tiers").read()
    assert collect_as_dict(tiers_df, ("request_id", "tier_no"), ("adr", "stay_nights"))[
        1, 3
    ] == (85, 2)
    messages = collect_as_dict(
        overbooking_plans.overbooking_advice(spark, data_dir), "request_id", "message"
    )
    assert (
        "17 extra rooms" in messages[2]
        and "18,820" in messages[2]
        and "even a full house" in messages[4]
    )


def test_overbooking_ignores_tier_order_and_breaks_profit_ties_by_lowest_level(
    spark, data_dir
):
    tier_specs = [(7, 0.1, 333.3), (31, 0.3, 99.9), (13, 0.7, 71.7)]
    tied_profit_request = {**tiers((80, 0.3, 0)), "c_empty": 0.0}
    deliver(
        data_dir,
        overbooking_requests=[
            tiers(*tier_specs),
            tiers(*reversed(tier_specs)),
            tied_profit_request,
        ],
    )
    forward_row, reversed_row, tied_row = (
        overbooking_plans.overbooking_solve(spark, data_dir)
        .orderBy("request_id")
        .collect()
    )
    assert forward_row[1:] == reversed_row[1:]
    assert (tied_row.feasible, tied_row.optimal_overbooking) == (True, 0)


def make_two_week_bookings(hotel_id, first_week, second_week):
    """Build 14 days of bookings from each week's daily (fulfilled, cancelled) counts."""
    return [
        {
            "hotel_id": hotel_id,
            "arrival_date": date(2024, 12, day),
            "is_canceled": is_canceled,
        }
        for day in range(18, 32)
        for is_canceled, count in enumerate(second_week if day > 24 else first_week)
        for _ in range(count)
    ]


def test_briefing_triggers_each_alert_and_action(spark, data_dir):
    bookings = (
        make_two_week_bookings(1, (3, 0), (3, 0))
        + make_two_week_bookings(2, (1, 0), (1, 1))
        + make_two_week_bookings(3, (6, 0), (6, 2))
    )
    spike_forecast = [0.99] + [0.5, 0.9, 0.9] + [0.5] * 27
    deliver(
        data_dir,
        hotels=[{}, {}, {}],
        bookings=bookings,
        forecast_log=make_forecast_rows(TODAY, spike_forecast, hotel_id=2)
        + make_forecast_rows(TODAY, [1.0] * 30, run_id=2),
    )
    assert collect_as_dict(
        briefings.morning_briefing(spark, data_dir), "hotel_id", ("alerts", "actions")
    ) == {
        1: (["stable"], ["guest_experience"] * 3),
        2: (
            ["high_cancellation", "low_occupancy", "demand_spike"],
            ["review_deposits", "flash_discount", "guest_experience"],
        ),
        3: (
            ["cancellations_rising", "strong_occupancy"],
            ["raise_rates", "guest_experience", "guest_experience"],
        ),
    }
    messages = collect_as_dict(
        briefings.briefing_messages(spark, data_dir), ("hotel_id", "topic"), "message"
    )
    assert messages[2, "demand_spike"] == "Occupancy should peak at 90% on Fri 03 Jan."
    assert (
        messages[3, "cancellations_rising"]
        == "Cancellations rose from 0% to 25% in a week."
    )
    assert all(messages.values())


def test_briefing_supports_missing_forecast_and_custom_period(spark, data_dir):
    deliver(data_dir, hotels=[{}], bookings=make_two_week_bookings(1, (3, 0), (1, 0)))
    briefing = briefings.morning_briefing(spark, data_dir, period_days=14).first()
    assert (briefing.as_of, briefing.outlook, briefing.occupancy) == (
        date(2025, 1, 1),
        [],
        0.5,
    )
    assert briefing.alerts == ["low_occupancy"]


def test_drift_above_20_percent_triggers_retraining(spark, data_dir, store_dir):
    base_fields = {"metric": "adr", "ds": date(2024, 12, 20)}
    forecast_log = [
        {**base_fields, "hotel_id": hotel_id, "run_id": hotel_id, "yhat": 110.0}
        for hotel_id in (1, 2, 3)
    ]
    later_run_fields = {**base_fields, "issued_at": utc(2024, 12, 9)}
    forecast_log += [
        {**later_run_fields, "hotel_id": hotel_id, "run_id": -hotel_id, "yhat": yhat}
        for hotel_id, yhat in ((1, 113.0), (2, 112.0))
    ]
    deliver(
        data_dir,
        hotels=[{}] * 4,
        bookings=[{"hotel_id": hotel_id} for hotel_id in (1, 2, 3)],
        forecast_log=forecast_log,
    )
    decisions_df = monitoring.retrain_decision(spark, data_dir)
    assert collect_as_dict(
        decisions_df, "hotel_id", ("decision", "reason", "drifted_metrics")
    ) == {
        1: ("train", "drift", ["adr"]),
        2: ("skip", "no_drift", []),
        3: ("train", "no_baseline", []),
        4: ("blocked", "quality", []),
    }
    monitoring.drift_check(spark, data_dir, store_dir)
    reasons = collect_as_dict(
        Workspace(spark, data_dir, store_dir).report("forecast_drift").read(),
        "hotel_id",
        "reason",
    )
    assert "from 10.0% to 13.0%" in reasons[1] and reasons[2] is None


def test_risk_level_boundaries_track_threshold_with_lower_bounds(spark):
    cases = {
        (0.5, 0.7): "MODERATE",
        (0.5, 0.71): "HIGH",
        (0.5, 0.5): "LOW",
        (0.2, 0.55): "MODERATE",
        (0.2, 0.3): "LOW",
    }
    risk_df = risk.with_risk(
        create_local_df(spark, cases, "threshold double, cancel_prob double")
    )
    assert collect_as_dict(risk_df, ("threshold", "cancel_prob"), "risk_level") == cases


def test_roc_auc_matches_pairwise_calculation(spark):
    scores = [0.0, 0.3, 0.3, 0.3 + 1e-12, 0.3 + 2e-12, 0.7, 1.0]
    rows = [
        ("a", score, (i * i + j) % 3 % 2)
        for i, score in enumerate(scores)
        for j in range(i + 1)
    ]
    pair_scores = [
        (p > n) + (p == n) / 2
        for _, p, p_label in rows
        if p_label
        for _, n, n_label in rows
        if not n_label
    ]
    predictions_df = create_local_df(
        spark,
        [*rows, ("b", 0.5, 1)],
        "model string, cancel_prob double, is_canceled int",
    )
    auc_by_model = collect_as_dict(
        classifier_metrics.roc_auc(predictions_df, ["model"]), "model", "auc"
    )
    assert auc_by_model == {"a": sum(pair_scores) / len(pair_scores), "b": None}
