from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, date_add, lit, when

from roomtide.operators import forecast_model, forecasting, signals
from roomtide.operators.signals import SIGNALS
from roomtide.plans import forecasts, prices
from roomtide.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    run_cross_check_sql,
    make_input_df,
    collect_as_dict,
    to_pandas,
    utc,
)

CUTOFF = date(2024, 6, 30)
SERIES_KEYS = ["hotel_id", "metric"]


def make_series_df(spark, days, y, **signal_values):
    signal_columns = {
        name: pa.array(signal_values.get(name, [None] * len(days)), pa.float64())
        for name in SIGNALS
    }
    df = spark.createDataFrame(pa.table({"ds": days, "y": y, **signal_columns}))
    return df.withColumns({"hotel_id": lit(1).cast("long"), "metric": lit("adr")})


@pytest.fixture(scope="module")
def planted(spark):
    """Build a synthetic four-year series: 5% growth, summer and Saturday peaks, one predictive and one noise signal."""
    rng = np.random.default_rng(1)
    days = pd.date_range("2021-01-01", "2024-12-31")
    events = (rng.random(len(days)) < 0.15) * 1.0
    rain = rng.random(len(days))
    log_y = (
        0.05 * np.arange(len(days)) / 365
        + 0.2 * np.cos(2 * np.pi * (days.dayofyear - 200) / 365.25)
        + 0.3 * (days.weekday == 5)
        + 0.25 * events
        + rng.normal(0, 0.05, len(days))
    )
    return make_series_df(
        spark,
        days.date,
        100 * np.exp(log_y.to_numpy()),
        local_events=events,
        precipitation_mm=rain,
    )


def predict_after_cutoff(series_df):
    """Return predictions from the fitted model columns, asserting they match the holdout predictions from fitting."""
    models_df = forecast_model.fit(series_df, [CUTOFF])
    future_df = forecast_model.expand_seasonal_days(
        models_df, date_add("cutoff", 1), 400, forecast_model.SEASONALITIES
    )
    predictions_df = forecast_model.predict(
        future_df.join(series_df, [*SERIES_KEYS, "ds"])
    )
    assert_same_rows(
        predictions_df.select("ds", "y", "yhat"),
        models_df.select(forecast_model.explode_holdout_days()),
    )
    return to_pandas(predictions_df.select("y", "yhat", "yhat_lower", "yhat_upper"))


def test_synthetic_series_forecast_error_is_within_noise_level(planted):
    pdf = predict_after_cutoff(planted)
    assert ((pdf.y - pdf.yhat).abs() / pdf.y).mean() < 0.05
    assert 0.84 < pdf.y.between(pdf.yhat_lower, pdf.yhat_upper).mean() < 0.96


def test_components_recover_synthetic_trend_and_seasonality(planted):
    components_pdf = to_pandas(
        forecasting.decompose_forecast(forecast_model.fit(planted, [CUTOFF]), 400)
    )
    effects = {
        name: group.set_index("ds").effect.sort_index()
        for name, group in components_pdf.groupby("component")
    }
    assert effects["weekly"].idxmax().weekday() == 5
    assert effects["yearly"].idxmax().month == 7
    assert effects["yearly"].max() == pytest.approx(np.expm1(0.2), abs=0.03)
    assert effects["trend"].is_monotonic_increasing
    assert (effects["trend"].index[0], effects["trend"].index[-1]) == (
        date(2025, 5, 7),
        date(2025, 8, 4),
    )


def test_ablation_identifies_predictive_signal(planted):
    results_df = forecasting.ablate_signals(planted, CUTOFF)
    by_variant = {row.variant: row for row in results_df.collect()}
    events = by_variant["local_events"]
    null_signal = by_variant["cpi_yoy"]
    full_model = by_variant["all"]
    assert (
        events.impact_rank == 1
        and events.significant
        and events.mape_delta > 0 > events.t_statistic
    )
    assert (
        null_signal.mape_delta == pytest.approx(0, abs=1e-12)
        and null_signal.p_value is None
    )
    assert (
        full_model.mape_delta,
        full_model.t_statistic,
        full_model.significant,
        full_model.impact_rank,
    ) == (0, None, False, None)
    interpretation = collect_as_dict(
        forecasting.summarise_ablation(results_df), "variant", "interpretation"
    )["local_events"]
    assert "rises" in interpretation and "worse at 1 " in interpretation


def test_post_cutoff_data_does_not_leak_into_model(planted):
    is_after_cutoff = col("ds") > CUTOFF
    overrides = {
        name: when(is_after_cutoff, 999.0).otherwise(col(name))
        for name in ("y", "local_events")
    }
    modified_df = planted.withColumns(overrides)
    assert_same_rows(
        *(
            forecast_model.fit(df, [CUTOFF]).drop("test_y", "test_yhat")
            for df in (modified_df, planted)
        )
    )


@pytest.mark.parametrize("history", [[5.0, 5.0], [1e-6, 1e9], [1.0, 2.0, 4.0]])
def test_short_series_and_extreme_signals_give_finite_ordered_bounds(spark, history):
    days = [CUTOFF - timedelta(days=offset) for offset in range(len(history))] + [
        date(2025, 8, 4)
    ]
    row = predict_after_cutoff(
        make_series_df(spark, days, [*history, 1.0], search_trend=[*history, 1e15])
    ).iloc[0]
    assert 0 < row.yhat_lower <= row.yhat <= row.yhat_upper < np.inf


def test_signal_calendar_keeps_first_loaded_rows_then_forward_and_backward_fills(spark):
    signal_rows = [
        {"ds": date(2025, 1, 2), "cpi_yoy": 1.0},
        {"ds": date(2025, 1, 3), "cpi_yoy": None},
        {"ds": date(2025, 1, 3), "cpi_yoy": 9.0, "loaded_at": utc(2025, 2, 1)},
        {"ds": date(2025, 1, 4), "cpi_yoy": 2.0},
    ]
    calendar_df = signals.build_signal_calendar(
        make_input_df(spark, "external_regs", signal_rows),
        date(2025, 1, 1),
        date(2025, 1, 5),
    )
    filled = [
        (row.cpi_yoy, row.search_trend) for row in calendar_df.orderBy("ds").collect()
    ]
    assert filled == [(1, None)] * 3 + [(2, None)] * 2


@pytest.fixture(scope="module")
def history(medium_data):
    return run_cross_check_sql("forecast_frame", medium_data).to_pandas()


@pytest.fixture(scope="module")
def trained(spark, medium_data, tmp_path_factory):
    workspace = Workspace(spark, medium_data, str(tmp_path_factory.mktemp("forecasts")))
    return workspace, to_pandas(
        forecasts.forecast_train(spark, medium_data, workspace.store_dir)
    )


def test_forecasts_beat_mean_baseline_and_meet_interval_coverage(trained, history):
    workspace, forecasts_pdf = trained
    train_stats = (
        history[history.split == "train"]
        .groupby(SERIES_KEYS)
        .y.agg(n="size", train_mean="mean")
        .reset_index()
    )
    assert (
        forecasts_pdf.groupby(SERIES_KEYS).ds.nunique().tolist()
        == [400] * (train_stats.n >= 2).sum()
    )
    assert (
        (forecasts_pdf.yhat_lower <= forecasts_pdf.yhat)
        & (forecasts_pdf.yhat <= forecasts_pdf.yhat_upper)
        & np.isfinite(forecasts_pdf.yhat_upper)
    ).all()
    joined_pdf = forecasts_pdf.merge(
        history[history.split == "test"], how="outer", on=[*SERIES_KEYS, "ds"]
    ).dropna(subset="yhat")
    assert joined_pdf.y_x.to_numpy() == pytest.approx(
        joined_pdf.y_y.to_numpy(), nan_ok=True
    )
    for _, holdout in (
        forecasts_pdf.dropna()
        .merge(train_stats[train_stats.n >= 365])
        .groupby("metric")
    ):
        assert (holdout.yhat / holdout.y - 1).abs().mean() < (
            holdout.train_mean / holdout.y - 1
        ).abs().mean()
        assert (
            0.75
            <= holdout.y.between(holdout.yhat_lower, holdout.yhat_upper).mean()
            <= 0.97
        )

    model = workspace.table("forecast_models").read().where("hotel_id = 1").first()
    assert model.run_id and model.cutoff == CUTOFF and tuple(model.signals) == SIGNALS
    assert (
        workspace.table("forecast_errors").read().count()
        == forecasts_pdf.dropna().groupby(SERIES_KEYS).ngroups
    )


def test_stored_models_capture_booking_seasonality(spark, trained, history):
    workspace, forecasts_pdf = trained
    components_pdf = to_pandas(
        forecasts.forecast_components(spark, workspace.data_dir, workspace.store_dir)
    )
    assert (
        components_pdf.groupby(SERIES_KEYS).size().tolist()
        == [462] * forecasts_pdf.groupby(SERIES_KEYS).ngroups
    )

    def matches_seasonality(actuals, component, period_key):
        fitted = components_pdf.groupby([*SERIES_KEYS, "component"]).get_group(
            (actuals.hotel_id.iloc[0], "occupancy", component)
        )
        profile = fitted.groupby(fitted.ds.map(period_key)).effect.mean()
        return (
            abs(fitted.effect.mean()) < 0.15
            and profile.corr(actuals.groupby(actuals.ds.map(period_key)).y.mean()) > 0
        )

    occupancy_pdf = history[
        (history.metric == "occupancy") & (history.split == "train")
    ]
    matches = [
        matches_seasonality(actuals, "weekly", date.weekday)
        and matches_seasonality(actuals, "yearly", lambda day: day.month)
        for _, actuals in occupancy_pdf.groupby("hotel_id")
        if len(actuals) >= 365
    ]
    assert np.mean(matches) > 0.5


def test_backtests_report_row_counts_and_beat_mean_baseline(
    spark, medium_data, history
):
    results_pdf = to_pandas(forecasts.forecast_backtest(spark, medium_data))
    expected = {}
    for key, group in history.groupby(SERIES_KEYS):
        for cutoff in forecasts.BACKTEST_CUTOFFS:
            train = group.y[group.ds <= cutoff]
            test = group.y[
                group.ds.between(cutoff, cutoff + timedelta(days=90), inclusive="right")
            ]
            if len(train) >= 2 and len(test):
                baseline_mape = (train.mean() / test - 1).abs().mean()
                expected[(*key, cutoff)] = pytest.approx(
                    (len(train), len(test), baseline_mape)
                )
    assert {
        row[:3]: row[3:6] for row in results_pdf.itertuples(index=False)
    } == expected
    errors_pdf = (
        results_pdf[results_pdf.n_train >= 365]
        .groupby("metric")[["mape", "baseline_mape"]]
        .mean()
    )
    assert (errors_pdf.mape < errors_pdf.baseline_mape).all()


def test_ablation_results_are_stored_by_metric(spark, medium_data, store_dir):
    for metric in ("occupancy", "adr", "occupancy"):
        results_pdf = to_pandas(
            forecasts.ablation_study(spark, medium_data, store_dir, metrics=[metric])
        )
    assert (results_pdf.groupby(SERIES_KEYS).size() == 10).all()
    assert (results_pdf[results_pdf.variant == "none"].mape_delta > 0).mean() > 0.5
    summary_pdf = to_pandas(
        forecasts.ablation_summary(spark, "no input is needed", store_dir)
    )
    assert summary_pdf.groupby("metric").size().to_dict() == {"adr": 9, "occupancy": 9}
    assert set(summary_pdf[summary_pdf.metric == "occupancy"].n_series) == {
        results_pdf.hotel_id.nunique()
    }


def test_prices_match_between_fresh_and_stored_forecasts(spark, trained):
    workspace, forecasts_pdf = trained
    prices_pdf = (
        to_pandas(prices.forecast_to_price(spark, workspace.data_dir))
        .set_index("hotel_id")
        .sort_index()
    )
    january_pdf = forecasts_pdf[
        (forecasts_pdf.metric == "occupancy")
        & forecasts_pdf.ds.between(date(2025, 1, 1), date(2025, 1, 30))
    ]
    assert prices_pdf.forecast_occupancy.to_dict() == pytest.approx(
        january_pdf.groupby("hotel_id").yhat.mean().to_dict()
    )
    assert prices_pdf.notna().all(axis=None)
    assert prices_pdf.forecast_occupancy.corr(prices_pdf.historical_occupancy) > 0.5
    rates_df = prices.price_recommendation(
        spark, workspace.data_dir, workspace.store_dir
    )
    rates_from_store = collect_as_dict(rates_df, "hotel_id", "recommended_adr")
    assert rates_from_store == pytest.approx(prices_pdf.recommended_adr.to_dict())
