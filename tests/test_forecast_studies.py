from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, weekday, when

from roomtide.functions.sparse_fit import solve_lasso
from roomtide.operators import (
    forecast_model,
    forecasting,
    intervals,
    pooled_forecast,
    trend_changes,
)
from roomtide.operators.signals import SIGNALS
from roomtide.plans import forecast_store, forecast_studies
from roomtide.plans.forecast_upkeep import forecast_serve
from roomtide.plans.forecasts import forecast_train
from roomtide.sources.scratch import materialize
from roomtide.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    run_cross_check_sql,
    deliver,
    make_input_df,
    collect_as_dict,
    to_pandas,
)

CUTOFF = date(2024, 6, 30)
DAYS = pd.date_range("2021-07-01", "2025-08-04")
N_TRAIN = 1096
SERIES_KEYS = ["hotel_id", "metric"]


def make_daily_df(spark, tables, **signals):
    """Union same-schema tables over ``DAYS``, adding the given signals and dropping rows where y is NaN."""
    signal_columns = {
        name: pa.array(signals.get(name, [None] * len(DAYS)), pa.float64())
        for name in SIGNALS
    }
    arrow_tables = [
        pa.table(
            {
                "ds": DAYS.date,
                **signal_columns,
                **pd.DataFrame(table, DAYS).to_dict("list"),
            }
        )
        for table in tables
    ]
    df = spark.createDataFrame(pa.concat_tables(arrow_tables))
    return materialize(df.dropna(subset="y") if "y" in df.columns else df)


def make_series_df(spark, values, **signals):
    return make_daily_df(
        spark,
        [
            {"hotel_id": hotel_id, "metric": "adr", "y": y}
            for hotel_id, y in enumerate(values, start=1)
        ],
        **signals
    )


@pytest.fixture(scope="module")
def train_rows(medium_data):
    history_pdf = run_cross_check_sql("forecast_frame", medium_data).to_pandas()
    return (
        history_pdf[history_pdf.split == "train"]
        .groupby(SERIES_KEYS)
        .y.agg(n_rows="size", train_mean="mean")
        .reset_index()
    )


@pytest.mark.parametrize("seed", range(20))
def test_lasso_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    design = rng.normal(size=(40, 25)).cumsum(axis=1)
    gram = design.T @ design + 1e-3 * np.eye(25)
    moments = rng.normal(size=40) @ design
    penalties = rng.choice([0, 1.0, 5.0], 25, p=[0.2, 0.4, 0.4])
    weights = solve_lasso(gram, moments, penalties)
    neg_gradient = moments - gram @ weights
    assert neg_gradient[weights != 0] == pytest.approx(
        (penalties * np.sign(weights))[weights != 0], abs=1e-6
    )
    assert (weights == 0).any() and (np.abs(neg_gradient) <= penalties + 1e-6).all()


def test_detects_synthetic_changepoints_without_false_positives(spark):
    day_index = np.arange(len(DAYS))
    noise = np.exp(np.random.default_rng(1).normal(0, 0.1, len(DAYS)))
    doubling_series = 100 + 100 * np.maximum(2 * day_index / N_TRAIN - 1, 0)
    two_point_series = np.where(np.isin(day_index, [3, 9]), 50.0 + day_index, np.nan)
    series_df = make_series_df(
        spark,
        [
            np.full(len(DAYS), 80.0),
            80 * noise,
            two_point_series,
            doubling_series,
            doubling_series * noise,
        ],
    )
    segments_pdf = to_pandas(
        trend_changes.extract_trend_segments(trend_changes.fit(series_df, CUTOFF))
    ).sort_values("segment_no")
    by_hotel = dict(list(segments_pdf.groupby("hotel_id")))
    # Fitting the noise-free series takes both candidate changepoints on either side of the true one.
    assert [len(by_hotel[hotel_id]) for hotel_id in range(1, 6)] == [1, 1, 1, 3, 2]
    assert by_hotel[1][["start_level", "end_level"]].to_numpy() == pytest.approx(80)
    for segments in (by_hotel[4], by_hotel[5]):
        assert (
            abs(
                (
                    segments.start_ds[segments.slope_change.idxmax()]
                    - DAYS.date[N_TRAIN // 2]
                ).days
            )
            <= 60
        )
        assert [*segments.start_ds, CUTOFF] == [DAYS.date[0], *segments.end_ds]
        assert segments.start_level[1:].tolist() == segments.end_level[:-1].tolist()
        assert (
            segments.start_level.iloc[0],
            segments.end_level.iloc[-1],
        ) == pytest.approx((100, 200), rel=0.06)
        assert segments.slope_change.tolist() == pytest.approx(
            segments.daily_slope.diff().tolist(), nan_ok=True
        )
    assert (
        trend_changes.extract_trend_segments(
            trend_changes.fit(series_df, CUTOFF, {"adr": 1e-8})
        ).count()
        == 5
    )


def test_trend_models_have_few_segments_and_beat_mean_baseline(
    spark, medium_data, store_dir, train_rows
):
    segments_pdf = to_pandas(
        forecast_studies.forecast_trend_changes(spark, medium_data, store_dir)
    ).merge(train_rows)
    segment_counts = segments_pdf.groupby(SERIES_KEYS).size()
    assert (
        len(segment_counts) == (train_rows.n_rows >= 2).sum()
        and (segment_counts <= 5).mean() > 0.8
    )
    adr_pdf = segments_pdf[segments_pdf.metric == "adr"]
    assert (adr_pdf.end_level / adr_pdf.train_mean).between(0.7, 1.3).mean() > 0.8

    errors_pdf = to_pandas(
        Workspace(spark, medium_data, store_dir)
        .table(forecast_studies.TREND_ERRORS)
        .read()
    )
    holdout_pdf = (
        run_cross_check_sql("forecast_frame", medium_data)
        .to_pandas()
        .query("split == 'test'")
        .merge(train_rows)
        .merge(errors_pdf)
    )
    for _, group in holdout_pdf[holdout_pdf.n_rows >= 365].groupby("metric"):
        assert group.mape.mean() < (1 - group.train_mean / group.y).abs().mean()


def test_cold_start_models_use_pooled_seasonality_and_only_predictive_signals(
    spark, monkeypatch
):
    monkeypatch.setattr(pooled_forecast, "_HOTELS_PER_TASK", 3)
    rng = np.random.default_rng(2)
    day_index = np.arange(len(DAYS))
    signals = {
        "local_events": rng.integers(2, size=len(DAYS)) * 1.0,
        "precipitation_mm": rng.random(len(DAYS)),
    }
    signals["cpi_yoy"] = np.full(len(DAYS), 2.0)
    seasonality = np.cos(2 * np.pi * (DAYS.dayofyear.to_numpy() - 200) / 365.25)
    shared_effects = (
        0.25 * signals["local_events"]
        + 0.3 * np.maximum(day_index - (N_TRAIN - 547), 0) / 365.25
    )
    # Even IDs are resorts, with opposite seasonality. Hotel 9 opened 40 days before the cutoff, hotel 10 after it.
    expected = [
        100 * np.exp(shared_effects + 0.3 * seasonality * (-1) ** hotel_id)
        for hotel_id in range(1, 11)
    ]
    actual = np.array(expected) * np.exp(
        rng.normal(0, 0.05, len(DAYS)) + rng.normal(0, 0.05, (10, len(DAYS)))
    )
    actual[8] *= 2
    actual[8, : N_TRAIN - 40] = actual[9, :N_TRAIN] = np.nan
    actual[:, N_TRAIN:] *= 1000
    series_df = make_series_df(spark, actual, **signals)
    calendar_df = make_daily_df(spark, [{"market_id": 1}], **signals)
    hotels_df = make_input_df(spark, "hotels", [{}, {"hotel": "Resort Hotel"}] * 5)

    model = pooled_forecast.fit(
        series_df, hotels_df, pooled_forecast.DesignSpec.of(calendar_df, CUTOFF)
    )
    weights = collect_as_dict(
        pooled_forecast.signal_weights(model.effects), "signal", "weight"
    )
    assert weights == dict.fromkeys(SIGNALS, 0.0) | {
        "local_events": pytest.approx(0.25, abs=0.01)
    }
    changepoints = model.effects.first().bends
    assert (
        max(changepoints, key=lambda cp: cp.slope_change).ds == DAYS.date[N_TRAIN - 547]
        and len(changepoints) <= 3
    )
    assert sum(cp.slope_change for cp in changepoints) == pytest.approx(0.3, abs=0.03)

    cold_start_df = materialize(
        pooled_forecast.build_cold_start_models(model, series_df, hotels_df, CUTOFF)
    )
    assert collect_as_dict(cold_start_df, "hotel_id", "n_train") == {9: 40, 10: 0}
    by_hotel = (
        to_pandas(forecasting.forecast(cold_start_df, hotels_df, calendar_df, 400))
        .sort_values("ds")
        .groupby("hotel_id")
    )
    assert by_hotel.get_group(9).yhat.to_numpy() == pytest.approx(
        2 * expected[8][N_TRAIN:], rel=0.1
    )
    assert by_hotel.get_group(10).yhat.to_numpy() == pytest.approx(
        expected[9][N_TRAIN:], rel=0.1
    )
    assert by_hotel.get_group(10).y.to_numpy() == pytest.approx(actual[9, N_TRAIN:])


def test_cold_start_forecasts_correlate_with_actuals(spark, medium_data, train_rows):
    forecasts_pdf = to_pandas(
        forecast_studies.forecast_young_hotels(spark, medium_data)
    )
    all_series_pdf = (
        run_cross_check_sql("forecast_frame", medium_data)
        .to_pandas()[SERIES_KEYS]
        .drop_duplicates()
        .merge(train_rows, how="left")
    )
    cold_start_counts = (
        all_series_pdf.fillna(0).query("n_rows < 365").set_index(SERIES_KEYS).n_rows
    )
    assert forecasts_pdf.groupby(SERIES_KEYS).n_train.agg(list).to_dict() == {
        key: [n] * 400 for key, n in cold_start_counts.items()
    }
    assert (forecasts_pdf.yhat > 0).all()
    for _, group in forecasts_pdf.dropna().groupby("metric"):
        normalised = group[["y", "yhat"]] / group.groupby("hotel_id")[
            ["y", "yhat"]
        ].transform("mean")
        assert normalised.y.corr(normalised.yhat) > 0.2


def test_calibration_widens_intervals_for_noisy_weekday_and_long_horizons(spark):
    rng = np.random.default_rng(3)
    noise = rng.normal(0, np.where(DAYS.weekday == 5, 0.4, 0.1), (40, len(DAYS)))
    random_walk = rng.normal(0, 0.006, (40, len(DAYS))).cumsum(axis=1)
    series_df = make_series_df(spark, 100 * np.exp(noise + random_walk))
    models_df = materialize(forecast_model.fit(series_df, [CUTOFF]))
    calendar_df = make_daily_df(spark, [{"market_id": 1}])
    forecasts_df = materialize(
        forecasting.forecast(
            models_df, make_input_df(spark, "hotels", []), calendar_df, 400
        )
    )
    # Mask post-cutoff actuals to check that they do not leak into the calibration.
    masked_df = series_df.withColumn(
        "y", when(col("ds") <= CUTOFF, col("y")).otherwise(1e9)
    )
    calibration = intervals.calibrate(
        intervals.backtest_errors(
            masked_df, intervals.backtest_cutoffs(CUTOFF), CUTOFF, 400
        )
    )
    calibrated_df = materialize(
        intervals.with_calibrated_bounds(forecasts_df, models_df, calibration)
    )

    uncalibrated_pdf = to_pandas(forecasts_df.where(weekday("ds") == 5))
    assert (
        uncalibrated_pdf.y.between(
            uncalibrated_pdf.yhat_lower, uncalibrated_pdf.yhat_upper
        ).mean()
        < 0.6
    )
    coverage_pdf = to_pandas(intervals.coverage(calibrated_df))
    assert len(coverage_pdf) == 28 and coverage_pdf.coverage.between(0.82, 0.97).all()
    pdf = to_pandas(calibrated_df)
    widths = (
        ((pdf.yhat_upper - pdf.yhat_lower) / pdf.yhat)
        .groupby([pdf.day_of_week, pdf.horizon_band])
        .mean()
    )
    assert widths[5, 1] > 2 * widths[0, 1] and widths[0, 4] > 1.2 * widths[0, 1]


def test_calibrated_intervals_meet_target_coverage_for_served_forecasts(
    spark, medium_data, store_dir, train_rows
):
    workspace = Workspace(spark, medium_data, store_dir)
    result = forecast_studies.forecast_interval_calibration(
        spark, medium_data, store_dir
    ).toArrow()
    forecasts_df = forecast_store.served(workspace, forecast_store.FORECAST_TABLE).drop(
        "yhat_lower", "yhat_upper"
    )
    assert_same_rows(result.select(forecasts_df.columns), forecasts_df)
    calibration_row = workspace.table(forecast_studies.CALIBRATION_TABLE).read().first()
    assert (
        calibration_row.run_id == forecast_store.get_served_run_id(workspace)
        and max(calibration_row.cutoffs) < CUTOFF
    )

    result_pdf = result.to_pandas().merge(train_rows)
    assert (
        result_pdf.yhat.between(result_pdf.yhat_lower, result_pdf.yhat_upper).all()
        and np.isfinite(result_pdf.yhat_upper).all()
    )
    actuals_pdf = result_pdf.dropna(subset="y").assign(
        within=lambda pdf: pdf.y.between(pdf.yhat_lower, pdf.yhat_upper)
    )
    assert actuals_pdf.coverage.to_numpy() == pytest.approx(
        actuals_pdf.groupby(intervals.CALIBRATION_KEYS).within.transform("mean")
    )
    for group_col in ("day_of_week", "horizon_band"):
        coverage_stats = (
            actuals_pdf[actuals_pdf.n_rows >= 365]
            .groupby(["metric", group_col])
            .within.agg(["size", "mean"])
        )
        assert (
            coverage_stats["mean"][coverage_stats["size"] >= 300]
            .between(0.8, 0.97)
            .all()
        )


def test_calibrated_intervals_are_served_until_next_training_run(
    spark, small_data, store_dir
):
    key_cols = (*SERIES_KEYS, "ds")
    value_cols = ("yhat_lower", "yhat", "yhat_upper")

    def collect_served_forecasts():
        return collect_as_dict(
            forecast_serve(spark, small_data, store_dir), key_cols, value_cols
        )

    uncalibrated = collect_served_forecasts()
    calibrated_df = forecast_studies.forecast_interval_calibration(
        spark, small_data, store_dir, n_cutoffs=2, days_apart=200
    )
    calibrated = collect_as_dict(calibrated_df, key_cols, value_cols)
    assert (
        collect_served_forecasts()
        == {key: calibrated[key] for key in uncalibrated}
        != uncalibrated
    )
    retrained = collect_as_dict(
        forecast_train(spark, small_data, store_dir), key_cols, value_cols
    )
    assert collect_served_forecasts() == {key: retrained[key] for key in uncalibrated}


@pytest.mark.parametrize(
    "job, rows_per_series",
    [
        (forecast_studies.forecast_young_hotels, 400),
        (forecast_studies.forecast_interval_calibration, 400),
        (forecast_studies.forecast_trend_changes, 1),
    ],
)
def test_jobs_handle_empty_input_and_minimal_history_for_unknown_hotel(
    spark, data_dir, job, rows_per_series
):
    deliver(data_dir, bookings=[], hotels=[], external_regs=[])
    assert job(spark, data_dir).collect() == []
    deliver(
        data_dir,
        bookings=[{"arrival_date": date(2024, 6, 29)}, {"arrival_date": CUTOFF}],
    )
    adr_pdf = to_pandas(job(spark, data_dir).where("metric = 'adr'"))
    assert len(adr_pdf) == rows_per_series
    assert adr_pdf.filter(regex="yhat|level").to_numpy() == pytest.approx(100, rel=0.05)
