"""Evaluate issued forecasts against actuals, detect drift and decide when to retrain."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    desc,
    format_string,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from roomtide.functions.numeric import (
    above,
    at_least,
    at_most,
    case_when,
    lookup,
    fill_null,
    safe_divide,
)
from roomtide.operators.grouping import top_n_per_group
from roomtide.operators.series import (
    METRICS,
    SERIES_KEYS,
    unpivot_actuals,
    absolute_percentage_error,
)
from roomtide.operators.significance import paired_test_aggregates, with_paired_t_test

# Flag drift when MAPE increases by more than this fraction of its baseline.
DRIFT_THRESHOLD = 0.20

# Maps each reason code to its retraining decision.
DECISION_BY_REASON = {
    "quality": "blocked",
    "no_baseline": "train",
    "drift": "train",
    "no_drift": "skip",
}

_RUN_KEYS = ["hotel_id", "run_id", "metric"]


def _filter_known_metrics(forecast_log: DataFrame) -> DataFrame:
    return forecast_log.filter(col("metric").isin(*METRICS))


def _actuals_since_log_start(forecast_log: DataFrame, kpis: DataFrame) -> DataFrame:
    """Return actuals from the log's first day onward, to avoid scanning the much longer KPI history."""
    (first_day,) = forecast_log.agg(unix_date(F.min("ds"))).first()
    return unpivot_actuals(
        kpis.filter(col("ds") >= date_from_unix_date(lit(first_day)))
    )


def _daily_errors(forecast_log: DataFrame, actuals: DataFrame) -> DataFrame:
    """Deduplicate the log and add the percentage ``error`` where both forecast and actual are positive."""
    joined = forecast_log.distinct().join(actuals, [*SERIES_KEYS, "ds"], "left")
    return joined.withColumn(
        "error", when(col("yhat") > 0, absolute_percentage_error())
    )


def run_accuracy(forecast_log: DataFrame, kpis: DataFrame) -> DataFrame:
    """Compute MAPE and interval coverage per hotel, run and metric."""
    y = col("y")
    is_covered = (
        col("error").isNotNull()
        & at_least(y, col("yhat_lower"))
        & at_most(y, col("yhat_upper"))
    )
    errors = _daily_errors(
        _filter_known_metrics(forecast_log),
        _actuals_since_log_start(forecast_log, kpis),
    )
    return errors.groupBy(*_RUN_KEYS).agg(
        F.max("issued_at").alias("issued_at"),
        count("error").alias("n_days"),
        avg("error").alias("mape"),
        (1 - avg("error")).alias("accuracy"),
        count_if(is_covered).alias("n_covered"),
    )


def compare_last_runs(forecast_log: DataFrame, kpis: DataFrame) -> DataFrame:
    """Compare each series' two latest runs with a paired t-test. A positive difference favours the newer run."""
    filtered_log = _filter_known_metrics(forecast_log)
    runs = filtered_log.groupBy(*_RUN_KEYS).agg(F.max("issued_at").alias("issued_at"))
    latest_runs = top_n_per_group(
        runs, SERIES_KEYS, [desc("issued_at"), desc("run_id")], 2
    ).drop("issued_at")

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("rank_no") == rank, col(column)))

    errors = _daily_errors(
        filtered_log.join(latest_runs, _RUN_KEYS),
        _actuals_since_log_start(forecast_log, kpis),
    )
    daily_differences = errors.groupBy(*SERIES_KEYS, "ds").agg(
        value_at_rank(1, "run_id").alias("latest_run_id"),
        value_at_rank(2, "run_id").alias("previous_run_id"),
        (value_at_rank(2, "error") - value_at_rank(1, "error")).alias("difference"),
    )
    paired_stats = daily_differences.groupBy(*SERIES_KEYS).agg(
        F.max("latest_run_id").alias("latest_run_id"),
        F.max("previous_run_id").alias("previous_run_id"),
        *paired_test_aggregates(col("difference")),
    )
    return with_paired_t_test(
        paired_stats.filter(col("previous_run_id").isNotNull()), p_decimals=6
    )


def with_drift_status(errors: DataFrame) -> DataFrame:
    """Add ``degradation`` and ``status`` from ``current_mape`` and ``baseline_mape``, either of which may be null."""
    mape_delta = col("current_mape") - col("baseline_mape")
    degradation = when(
        mape_delta.isNotNull(), safe_divide(mape_delta, col("baseline_mape"))
    )
    status = case_when(
        [
            (mape_delta.isNull(), "no_baseline"),
            (above(degradation, DRIFT_THRESHOLD), "drift"),
        ],
        "ok",
    )
    return errors.withColumns({"degradation": degradation, "status": status})


def _with_hotel_drift(statuses: DataFrame) -> DataFrame:
    return statuses.withColumn(
        "hotel_drift",
        bool_or(col("status") == "drift").over(Window.partitionBy("hotel_id")),
    )


def drift(accuracy: DataFrame) -> DataFrame:
    """Detect drift by comparing each series' latest and first scored runs in the output of ``run_accuracy``."""
    run_order = struct("issued_at", "run_id")
    errors = (
        accuracy.filter(col("mape").isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(
            when(count("*") > 1, min_by("mape", run_order)).alias("baseline_mape"),
            max_by("mape", run_order).alias("current_mape"),
        )
    )
    return _with_hotel_drift(with_drift_status(errors))


def with_drift_reason(statuses: DataFrame) -> DataFrame:
    """Add a human-readable ``reason`` to each drifted row."""
    reason = format_string(
        "The %s forecast's error went from %.1f%% to %.1f%%, which is %.1f%% worse; the limit is %.0f%%.",
        "metric",
        col("baseline_mape") * 100,
        col("current_mape") * 100,
        col("degradation") * 100,
        lit(DRIFT_THRESHOLD * 100),
    )
    return statuses.withColumn("reason", when(col("status") == "drift", reason))


def model_health(
    models: DataFrame, baseline_errors: DataFrame, current_errors: DataFrame
) -> DataFrame:
    """Return each stored model's MAPE at training time, its current MAPE and its drift status."""
    joined = models.select(*SERIES_KEYS, "cutoff")
    for name, errors in (("baseline", baseline_errors), ("current", current_errors)):
        renamed = errors.withColumnsRenamed(
            {"n_test": f"n_{name}", "mape": f"{name}_mape"}
        )
        joined = joined.join(renamed, SERIES_KEYS, "left").fillna({f"n_{name}": 0})
    comparison = joined.select(
        *SERIES_KEYS,
        "cutoff",
        "n_baseline",
        "n_current",
        "baseline_mape",
        "current_mape",
    )
    return with_drift_reason(_with_hotel_drift(with_drift_status(comparison)))


def period_scores(forecasts: DataFrame, after: date, through: date) -> DataFrame:
    """Return each series' count of actuals, MAPE and forecast values for the period (``after``, ``through``]."""
    period_forecasts = forecasts.filter((col("ds") > after) & (col("ds") <= through))
    return period_forecasts.groupBy(*SERIES_KEYS).agg(
        count("y").alias("n_test"),
        avg(when(col("yhat") > 0, absolute_percentage_error())).alias("mape"),
        sort_array(collect_list(struct("ds", "yhat")))["yhat"].alias("stored_yhat"),
    )


def refit_decisions(health: DataFrame, quality_gate: DataFrame) -> DataFrame:
    """Decide whether to train, skip or block each series. A hotel's series are refitted together."""
    decision = case_when(
        [(~col("passed"), "blocked"), (col("hotel_drift"), "train")], "skip"
    )
    return health.join(quality_gate, "hotel_id").select(
        *SERIES_KEYS, "status", decision.alias("decision")
    )


def retrain_decisions(quality_gate: DataFrame, drift_statuses: DataFrame) -> DataFrame:
    """Decide whether to train, skip or block each hotel's models, for both a normal and a forced run."""
    by_hotel = drift_statuses.groupBy("hotel_id").agg(
        bool_or(col("status") != "no_baseline").alias("has_baseline"),
        sort_array(collect_list(when(col("status") == "drift", col("metric")))).alias(
            "drifted_metrics"
        ),
    )
    reason = case_when(
        [
            (~col("passed"), "quality"),
            (~fill_null("has_baseline", False), "no_baseline"),
            (size("drifted_metrics") > 0, "drift"),
        ],
        "no_drift",
    )
    return quality_gate.join(by_hotel, "hotel_id", "left").select(
        "hotel_id",
        "grade",
        lookup(reason, DECISION_BY_REASON).alias("decision"),
        reason.alias("reason"),
        when(col("passed"), "train").otherwise("blocked").alias("forced_decision"),
        coalesce("drifted_metrics", array()).alias("drifted_metrics"),
    )
