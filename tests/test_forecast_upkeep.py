from datetime import date, timedelta

import numpy as np
import pytest

from roomtide.operators import forecasting
from roomtide.plans import forecast_store, forecast_upkeep, forecasts
from roomtide.sources.scratch import create_local_df
from roomtide.sources.workspace import Workspace
from tests.support import assert_same_rows, deliver, collect_as_dict, utc

DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]


def rate(hotel_id, day):
    """Return a synthetic daily rate that doubles in mid-September for every hotel except hotel 1."""
    return (100.0 + day.toordinal() * 37 % 11) * (
        2 if hotel_id > 1 and day > date(2024, 9, 15) else 1
    )


def test_retraining_is_idempotent_and_limited_to_drifted_hotels_with_valid_data(
    spark, data_dir, store_dir, monkeypatch
):
    bookings = [
        {
            "hotel_id": hotel_id,
            "arrival_date": day,
            "adr": rate(hotel_id, day),
            "loaded_at": utc(*day.timetuple()[:3]),
        }
        for hotel_id in (2, 3)
        for day in DAYS
    ]
    bookings += [{"arrival_date": day, "loaded_at": utc(2024, 1, 1)} for day in DAYS]
    # A year with only cancelled bookings makes hotel 3 fail the data quality gate.
    bookings.append(
        {"hotel_id": 3, "arrival_date": date(2023, 12, 31), "is_canceled": 1}
    )
    deliver(data_dir, bookings=bookings, hotels=[{}] * 3, external_regs=[])
    workspace = Workspace(spark, data_dir, store_dir)

    drift_df = forecast_upkeep.forecast_drift_on_new_actuals(spark, data_dir, store_dir)
    drifted = drift_df.filter("hotel_id = 2 AND metric = 'adr'").first()
    errors = np.abs(
        1 - np.array(drifted.stored_yhat) / [rate(2, day) for day in DAYS[-184:]]
    )
    assert drifted[2:6] == pytest.approx((92, 184, errors[:92].mean(), errors.mean()))
    assert (drifted.status, drifted.hotel_drift) == ("drift", True)

    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    initial_errors_df = forecast_store.served(workspace, forecast_store.ERROR_TABLE)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(forecast_upkeep, "finish_run", raise_interrupt)
        forecast_upkeep.forecast_retrain_on_drift(spark, data_dir, store_dir)
    assert_same_rows(
        forecast_store.served(workspace, forecast_store.ERROR_TABLE), initial_errors_df
    )
    trends_df = forecasts.forecast_components(spark, data_dir, store_dir).filter(
        "component = 'trend'"
    )
    assert max(row.ds for row in trends_df.collect()) == date(2025, 8, 4)

    result_df = forecast_upkeep.forecast_retrain_on_drift(
        spark, data_dir, store_dir
    ).filter("metric = 'adr'")
    skipped, retrained, blocked = result_df.orderBy("hotel_id").collect()
    assert [
        (row.decision, row.cutoff.month) for row in (skipped, retrained, blocked)
    ] == [
        ("skip", 6),
        ("train", 9),
        ("blocked", 6),
    ]
    assert (
        retrained.mape_after
        < retrained.mape_before
        == pytest.approx(errors[92:].mean())
    )
    assert (retrained.n_test, len(retrained.stored_yhat)) == (92, 92)
    assert blocked.mape_after == pytest.approx(blocked.mape_before)

    forecast_upkeep.forecast_retrain_on_drift(spark, data_dir, store_dir)
    assert [entry["trigger"] for entry in forecast_store.history(workspace)] == [
        "requested",
        "drift",
    ]

    low_rate_bookings = [
        {"booking_id": -i, "hotel_id": 2, "arrival_date": DAYS[i % 60 - 60], "adr": 1.0}
        for i in range(600)
    ]
    deliver(data_dir, bookings=low_rate_bookings)
    rerun_df = forecast_upkeep.forecast_retrain_on_drift(spark, data_dir, store_dir)
    rerun_row = rerun_df.filter("hotel_id = 2 AND metric = 'adr'").first()
    assert (rerun_row.cutoff, rerun_row.n_test) == (date(2024, 12, 3), 28)
    assert rerun_row.mape_after < rerun_row.mape_before


def test_served_forecasts_start_after_last_actual_and_include_accuracy(spark, data_dir):
    deliver(
        data_dir,
        bookings=[{"arrival_date": day} for day in DAYS[:60]],
        hotels=[{}],
        external_regs=[],
    )
    served_df = forecast_upkeep.forecast_serve(
        spark, data_dir, metrics=["adr", "revenue"], horizon_days=1
    )
    assert collect_as_dict(
        served_df, "metric", ("ds", "last_actual", "n_test", "accuracy")
    ) == {
        "adr": (date(2025, 1, 1), DAYS[-1], 184, pytest.approx(1)),
        "revenue": (date(2024, 7, 1), DAYS[59], 0, None),
    }
    with pytest.raises(ValueError, match="metric"):
        forecast_upkeep.forecast_serve(spark, data_dir, metrics=["profit"])


def test_interpret_ablation_describes_each_ablated_signal(spark):
    results = [
        ("none", 0.3, 9.0, 0.5, False),
        ("local_events", 0.05, 12.34, 0.01, True),
    ]
    results.append(("cpi_yoy", 0.0, None, None, False))
    result_schema = "variant string, mape_delta double, mape_delta_pct double, p_value double, significant boolean"
    rows = [(1, "adr", 9, 1, *result) for result in results]
    ablation_df = create_local_df(
        spark,
        rows,
        f"hotel_id long, metric string, n_test long, impact_rank int, {result_schema}",
    )
    assert collect_as_dict(
        forecasting.interpret_ablation(ablation_df), "effect", "reading"
    ) == {
        "degrades": "Leaving out local_events degrades the forecast by 12.3% of its error, which is significant "
        "at the 0.05 level (p = 0.0100).",
        "improves": "Leaving out cpi_yoy improves the forecast, which is not significant at the 0.05 level.",
    }
