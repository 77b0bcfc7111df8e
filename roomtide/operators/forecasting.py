"""Apply and evaluate fitted forecast models: forecasts, decomposition, backtests and signal ablation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    exp,
    expm1,
    first,
    format_string,
    get,
    lit,
    row_number,
    trunc,
    try_divide,
    when,
)

from roomtide.functions.dates import explode_date_range
from roomtide.functions.numeric import lookup
from roomtide.operators import forecast_model
from roomtide.operators.forecast_model import (
    FULL_VARIANT,
    explode_holdout_days,
    expand_seasonal_days,
)
from roomtide.operators.series import SERIES_KEYS, absolute_percentage_error
from roomtide.operators.signals import SIGNALS, with_market_id, with_signals
from roomtide.operators.significance import paired_test_aggregates, with_paired_t_test

# Ablation fits every series with all signals, with none, and with each one left out in turn.
ABLATION_VARIANTS = {
    FULL_VARIANT: SIGNALS,
    "none": (),
    **{
        excluded: tuple(name for name in SIGNALS if name != excluded)
        for excluded in SIGNALS
    },
}
MIN_ABLATION_TEST_ROWS = 2


def forecast(
    models: DataFrame, hotels: DataFrame, calendar: DataFrame, days: int
) -> DataFrame:
    """Forecast the ``days`` after each model's cutoff, including the actual ``y`` where the model stores it.

    Markets are joined before the models are exploded into days, to avoid shuffling the exploded rows.
    """
    future = expand_seasonal_days(
        with_market_id(models, hotels),
        date_add("cutoff", 1),
        days,
        forecast_model.SEASONALITIES,
    )
    actual = get("test_y", array_position("test_ds", col("ds")).cast("int") - 1)
    predictions = forecast_model.predict(
        with_signals(future.withColumn("y", actual), calendar)
    )
    return predictions.select(
        *SERIES_KEYS, "ds", "y", "yhat", "yhat_lower", "yhat_upper"
    )


def join_actuals(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Replace ``y`` in the forecast rows with the current actuals from ``series``."""
    join_keys = [*SERIES_KEYS, "ds"]
    return series.select(*join_keys, "y").join(forecasts.drop("y"), join_keys, "right")


def holdout_errors(
    forecasts: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute MAPE per key over the rows that have an actual value and a positive forecast."""
    scored = forecasts.filter(col("y").isNotNull() & (col("yhat") > 0))
    return scored.groupBy(*keys).agg(
        count("*").alias("n_test"), avg(absolute_percentage_error()).alias("mape")
    )


def decompose_forecast(
    models: DataFrame, days: Column | int, trend_days: int = 90
) -> DataFrame:
    """Return each model's trend over the last ``trend_days`` of its horizon, plus one yearly and one weekly cycle.

    The cycles start on 1 January of the cutoff's year. Seasonal effects are relative: 0.1 means 10% above trend.
    """
    year_start = trunc("cutoff", "year")
    horizon_end = date_add("cutoff", days)

    def select_component(name: str, model_days: DataFrame, effect: Column) -> DataFrame:
        return model_days.select(
            *SERIES_KEYS, lit(name).alias("component"), "ds", effect.alias("effect")
        )

    last_days = models.withColumn(
        "ds", explode_date_range(date_sub(horizon_end, trend_days - 1), horizon_end)
    )
    return (
        select_component("trend", last_days, exp(forecast_model.log_trend()))
        .union(
            select_component(
                "yearly",
                expand_seasonal_days(models, year_start, 365, ["yearly"]),
                expm1("log_season"),
            )
        )
        .union(
            select_component(
                "weekly",
                expand_seasonal_days(models, year_start, 7, ["weekly"]),
                expm1("log_season"),
            )
        )
    )


def backtest(series: DataFrame, cutoffs: Sequence[date], days: int) -> DataFrame:
    """Compute MAPE over the ``days`` after each cutoff, for the model and for a training-mean baseline."""
    models = forecast_model.fit(series, cutoffs)
    predictions = models.select(
        *SERIES_KEYS, "cutoff", "n_train", "train_mean", explode_holdout_days()
    )
    return (
        predictions.filter(col("ds") <= date_add("cutoff", days))
        .groupBy(*SERIES_KEYS, "cutoff", "n_train")
        .agg(
            count("*").alias("n_test"),
            avg(absolute_percentage_error("train_mean")).alias("baseline_mape"),
            avg(absolute_percentage_error()).alias("mape"),
        )
    )


def ablate_signals(series: DataFrame, cutoff: date) -> DataFrame:
    """Measure how dropping each signal, or all signals, changes each series' holdout error.

    Errors are paired by day with those of the full model for a t-test.
    """
    is_full = col("variant") == FULL_VARIANT
    is_signal = col("variant").isin(*SIGNALS)
    series_window = Window.partitionBy(*SERIES_KEYS)
    full_forecast = first(when(is_full, col("test_yhat")), ignorenulls=True).over(
        series_window
    )
    errors = (
        forecast_model.fit(series, [cutoff], ABLATION_VARIANTS)
        .withColumn("full_forecast", full_forecast)
        .select(
            *SERIES_KEYS,
            "variant",
            explode_holdout_days(full_yhat=col("full_forecast")),
        )
        .withColumns(
            {
                "error": absolute_percentage_error(),
                "full_error": absolute_percentage_error("full_yhat"),
            }
        )
    )
    variant_stats = errors.groupBy(*SERIES_KEYS, "variant").agg(
        avg("error").alias("mape"),
        (avg("error") - avg("full_error")).alias("mape_delta"),
        avg("full_error").alias("full_mape"),
        *paired_test_aggregates(col("full_error") - col("error")),
    )
    impact_window = series_window.orderBy(
        ~is_signal, F.abs("mape_delta").desc(), "variant"
    )
    return with_paired_t_test(
        variant_stats.filter(col("n_pairs") >= MIN_ABLATION_TEST_ROWS)
    ).select(
        *SERIES_KEYS,
        "variant",
        col("n_pairs").alias("n_test"),
        "mape",
        "mape_delta",
        try_divide(100 * col("mape_delta"), "full_mape").alias("mape_delta_pct"),
        "t_statistic",
        "p_value",
        "significant",
        when(is_signal, row_number().over(impact_window)).alias("impact_rank"),
    )


def summarise_ablation(results: DataFrame) -> DataFrame:
    """Aggregate across hotels by metric and variant: mean MAPE change, significance counts and an interpretation."""
    is_worse = col("mape_delta") > 0
    summary = (
        results.filter(col("variant") != FULL_VARIANT)
        .groupBy("metric", "variant")
        .agg(
            count("*").alias("n_series"),
            avg("mape").alias("mape"),
            avg("mape_delta").alias("mape_delta"),
            count_if(col("significant") & is_worse).alias("n_worse"),
            count_if(col("significant") & ~is_worse).alias("n_better"),
        )
    )
    interpretation = format_string(
        "Without %s the error %s by %.2f points; it is significantly worse at %d and better at %d of %d hotels.",
        lookup(col("variant"), {"none": "any signal"}, col("variant")),
        when(is_worse, "rises").otherwise("falls"),
        F.abs("mape_delta") * 100,
        "n_worse",
        "n_better",
        "n_series",
    )
    return summary.withColumn("interpretation", interpretation)


def interpret_ablation(results: DataFrame) -> DataFrame:
    """Return each single-signal ablation result with its ``effect`` on the forecast and a text interpretation."""

    def format_or_empty(template: str, value: Column) -> Column:
        return when(value.isNotNull(), format_string(template, value)).otherwise("")

    effect = when(col("mape_delta") > 0, "degrades").otherwise("improves")
    interpretation = format_string(
        "Leaving out %s %s the forecast%s, which is %s at the 0.05 level%s.",
        "variant",
        effect,
        format_or_empty(" by %.1f%% of its error", F.abs("mape_delta_pct")),
        when(col("significant"), "significant").otherwise("not significant"),
        format_or_empty(" (p = %.4f)", col("p_value")),
    )
    return results.filter(col("variant").isin(*SIGNALS)).select(
        *SERIES_KEYS,
        "variant",
        "n_test",
        "mape_delta",
        "mape_delta_pct",
        "p_value",
        "significant",
        "impact_rank",
        effect.alias("effect"),
        interpretation.alias("reading"),
    )
