"""Serve forecasts from a log of overlapping runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, lit, row_number, struct, when

from roomtide.operators.grouping import top_n_per_group
from roomtide.operators.series import METRICS, SERIES_KEYS
from roomtide.validation import require_range

RECENT_ACTUAL_DAYS = 30


def get_latest_runs(
    forecast_log: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return the deduplicated rows of each series' latest run that has non-null forecasts."""
    valid_rows = forecast_log.filter(
        col("metric").isin(*metrics) & col("yhat").isNotNull()
    )
    latest_runs = valid_rows.groupBy(*SERIES_KEYS).agg(
        F.max(struct("issued_at", "run_id"))["run_id"].alias("run_id")
    )
    latest_rows = valid_rows.join(latest_runs, [*SERIES_KEYS, "run_id"], "left_semi")
    return latest_rows.select(
        *SERIES_KEYS, "ds", "yhat", "yhat_lower", "yhat_upper"
    ).distinct()


def get_upcoming_days(forecasts: DataFrame, first_day: date, days: int) -> DataFrame:
    """Return each series' first ``days`` rows on or after ``first_day``.

    A forecast that ends before ``first_day`` falls back to its last rows, flagged with ``is_fallback``.
    """
    is_past = col("ds") < first_day
    flagged = forecasts.withColumn(
        "is_fallback", F.min(is_past).over(Window.partitionBy(*SERIES_KEYS))
    )
    nearest_first = [F.abs(datediff("ds", lit(first_day)))]
    return top_n_per_group(
        flagged.filter(is_past == col("is_fallback")), SERIES_KEYS, nearest_first, days
    ).drop("rank_no")


def outlook(actuals: DataFrame, forecasts: DataFrame, days: int = 90) -> DataFrame:
    """Combine each series' most recent actuals with its forecast for the following ``days``."""
    require_range("horizon_days", days, 1, 365)
    actual_rows = actuals.select(
        *SERIES_KEYS, "ds", lit("actual").alias("kind"), col("y").alias("amount")
    )
    forecast_rows = forecasts.withColumnRenamed("yhat", "amount").withColumn(
        "kind", lit("forecast")
    )

    series_window = Window.partitionBy(*SERIES_KEYS)
    is_actual = col("kind") == "actual"
    distance_window = Window.partitionBy(*SERIES_KEYS, "kind").orderBy(
        F.abs("days_ahead")
    )
    combined = (
        actual_rows.unionByName(forecast_rows, allowMissingColumns=True)
        .withColumn(
            "days_ahead",
            datediff("ds", F.max(when(is_actual, col("ds"))).over(series_window)),
        )
        .filter(is_actual | (col("days_ahead") > 0))
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= when(is_actual, RECENT_ACTUAL_DAYS).otherwise(days))
    )
    means = {}
    for horizon in (30, 90):
        amount_in_horizon = when(~is_actual & (col("place") <= horizon), col("amount"))
        means[f"avg_next_{horizon}"] = when(
            ~is_actual, avg(amount_in_horizon).over(series_window)
        )
    return combined.withColumns(means).drop("days_ahead", "place")


def with_holdout_errors(
    actuals: DataFrame, forecasts: DataFrame, errors: DataFrame, days: int
) -> DataFrame:
    """Return each series' first ``days`` forecast rows after its last actual, with its holdout MAPE and accuracy."""
    last_actuals = actuals.groupBy(*SERIES_KEYS).agg(F.max("ds").alias("last_actual"))
    future = forecasts.join(
        last_actuals.join(errors, SERIES_KEYS, "left"), SERIES_KEYS
    ).filter("ds > last_actual")
    return top_n_per_group(
        future.fillna({"n_test": 0}), SERIES_KEYS, ["ds"], days
    ).select(
        *SERIES_KEYS,
        "ds",
        "last_actual",
        "yhat",
        "yhat_lower",
        "yhat_upper",
        "n_test",
        "mape",
        (1 - col("mape")).alias("accuracy"),
    )
