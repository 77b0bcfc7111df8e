"""Daily time series for forecasting, one per hotel and metric."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from roomtide.functions.reshape import explode_cases
from roomtide.operators.grouping import repartition_by_key
from roomtide.operators.signals import SIGNALS, with_market_id, with_signals
from roomtide.validation import require_choice

SERIES_KEYS = ["hotel_id", "metric"]

# Maps each forecast metric to its column in the daily KPI table.
METRIC_COLUMNS = {"occupancy": "occupancy_rate", "adr": "avg_adr", "revenue": "revenue"}
METRICS = tuple(METRIC_COLUMNS)


def unpivot_actuals(kpis_df: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot KPIs to one row per hotel, metric and day with a positive ``y``, preserving signal columns."""
    for metric in metrics:
        require_choice("metric", metric, METRICS)
    signal_columns = [name for name in SIGNALS if name in kpis_df.columns]
    metric_values = explode_cases(
        "metric", {metric: {"y": col(METRIC_COLUMNS[metric])} for metric in metrics}
    )
    positive_df = kpis_df.select(
        "hotel_id", "ds", metric_values, *signal_columns
    ).filter(col("y") > 0)
    return positive_df.select(*SERIES_KEYS, "ds", "y", *signal_columns)


def build_actuals_with_signals(
    kpis_df: DataFrame,
    hotels_df: DataFrame,
    calendar_df: DataFrame,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Return ``unpivot_actuals`` with signals from ``build_signal_calendar``, partitioned for per-series processing.

    Rows are repartitioned before the unpivot, so each day's signals are shuffled once rather than once per metric.
    """
    return unpivot_actuals(
        repartition_by_key(
            with_signals(with_market_id(kpis_df, hotels_df), calendar_df), "hotel_id"
        ),
        metrics,
    )


def absolute_percentage_error(forecast_column: str = "yhat") -> Column:
    return F.abs(col("y") - col(forecast_column)) / col("y")


def split_and_scale_series(series_df: DataFrame, cutoff: date) -> DataFrame:
    """Split into train and test by date and min-max scale each signal over its full series (0 if constant)."""
    series_window = Window.partitionBy(*SERIES_KEYS)

    def min_max_scale(name: str) -> Column:
        value = col(name).cast("double")
        low = F.min(value).over(series_window)
        high = F.max(value).over(series_window)
        return ((value - low) / when(high > low, high - low).otherwise(1.0)).alias(name)

    split = when(col("ds") <= cutoff, "train").otherwise("test")
    return series_df.select(
        *SERIES_KEYS, "ds", "y", split.alias("split"), *map(min_max_scale, SIGNALS)
    )
