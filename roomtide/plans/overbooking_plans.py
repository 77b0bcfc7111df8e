"""Overbooking optimization, per request or per hotel and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomtide.operators import overbooking, risk
from roomtide.sources.workspace import Workspace

__all__ = [
    "overbooking_inputs",
    "overbooking_curve",
    "overbooking_solve",
    "overbooking_advice",
    "weekly_overbooking_plan",
    "overbooking_backtest",
]

_REQUEST_KEYS = ["request_id", "hotel_id", "stay_date"]


def _load_requests(workspace: Workspace) -> DataFrame:
    return overbooking.prepare_requests(workspace.input("overbooking_requests"))


def overbooking_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate overbooking requests, apply defaults and aggregate their tiers into expected cancellations."""
    requests_df = _load_requests(Workspace(spark, data_dir))
    return requests_df.select(
        "request_id",
        "valid",
        *overbooking.REQUEST_DEFAULTS,
        *overbooking.DEMAND_STAT_COLUMNS,
    )


def overbooking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the walk risk and expected profit at each overbooking level for every valid request."""
    return overbooking.curve(
        _load_requests(Workspace(spark, data_dir)).filter("valid")
    ).select(
        "request_id",
        "delta",
        "p_walk",
        "e_walk",
        "e_empty",
        "e_revenue",
        "e_walk_cost",
        "e_profit",
        "in_sensitivity",
    )


def overbooking_solve(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find each valid request's optimal overbooking level; write the rejected requests and the valid ones' tiers."""
    workspace = Workspace(spark, data_dir, store_dir)
    requests_df = _load_requests(workspace)
    valid_df = requests_df.filter("valid")
    invalid_df = requests_df.filter(~col("valid"))
    workspace.table("overbooking_rejects").replace(
        invalid_df.drop("valid", *overbooking.DEMAND_STAT_COLUMNS)
    )
    workspace.table("overbooking_tiers").replace(
        overbooking.explode_request_tiers(valid_df)
    )
    return overbooking.solve(valid_df, _REQUEST_KEYS).select(
        *_REQUEST_KEYS,
        "feasible",
        "optimal_overbooking",
        "p_walk",
        "e_revenue",
        "e_walk_cost",
        "e_profit",
        "profit_uplift",
        "advice",
        "band",
    )


def overbooking_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable recommendation for each valid overbooking request."""
    solutions_df = overbooking.solve(
        _load_requests(Workspace(spark, data_dir)).filter("valid"), _REQUEST_KEYS
    )
    return solutions_df.select(
        *_REQUEST_KEYS,
        "optimal_overbooking",
        "advice",
        overbooking.advice_text().alias("message"),
    )


def _solve_weekly_plans(workspace: Workspace, *passthrough_columns: str) -> DataFrame:
    scores_df = risk.get_latest_scores(
        risk.filter_valid_scores(workspace.input("score_log")).drop("model_version"),
        "booking_id",
    )
    weekly_requests_df = overbooking.weekly_requests(
        workspace.bookings(), scores_df, workspace.input("hotels")
    )
    return overbooking.solve(
        weekly_requests_df, ["hotel_id", "week_start", *passthrough_columns]
    )


def weekly_overbooking_plan(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute an overbooking plan per hotel and arrival week from the logged cancellation scores."""
    return _solve_weekly_plans(Workspace(spark, data_dir, store_dir)).select(
        "hotel_id",
        "week_start",
        col("total_bookings").alias("n_bookings"),
        "capacity",
        "expected_cancels",
        "feasible",
        "optimal_overbooking",
        "p_walk",
        "e_profit",
    )


def overbooking_backtest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backtest each hotel's weekly plans against actual cancellations: walked guests, empty rooms and profit."""
    return overbooking.backtest_plans(
        _solve_weekly_plans(Workspace(spark, data_dir, store_dir), "actual_cancels")
    )
