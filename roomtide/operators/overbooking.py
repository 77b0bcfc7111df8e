"""Optimise how many rooms to sell beyond capacity, given expected cancellations.

Cancellations are assumed to be normally distributed. There are only 31 candidate overbooking levels, so all are
evaluated and the best feasible one is selected; no solver is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_or,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    format_string,
    greatest,
    lit,
    posexplode,
    rint,
    sequence,
    sort_array,
    sqrt,
    transform,
    when,
)

from roomtide.functions.dates import week_start
from roomtide.functions.distributions import normal_cdf
from roomtide.functions.numeric import (
    TOLERANCE,
    to_cents,
    case_when,
    lookup,
    fill_null,
    safe_divide,
)
from roomtide.functions.reshape import make_struct
from roomtide.operators.cleaning import fill_nulls
from roomtide.operators.daily_kpis import capacity_or_default

MAX_EXTRA_ROOMS = 30
SENSITIVITY_LEVELS = 20

# Defaults for fields omitted from a request or one of its booking tiers.
COST_DEFAULTS = {"c_empty": 500.0, "c_walk": 1500.0, "max_walk_prob": 0.05}
REQUEST_DEFAULTS = {"capacity": 100, **COST_DEFAULTS}
TIER_DEFAULTS = {
    "n_bookings": 80,
    "cancel_prob": 0.28,
    "adr": 120.0,
    "stay_nights": 2.0,
}
CANCEL_PROB_WITHOUT_BOOKINGS = 0.30
REVENUE_WITHOUT_BOOKINGS = 200.0

WALK_PROB_RANGE = (0.01, 0.20)
LOW_RISK_THRESHOLD = 0.02
GREEN_BELOW_ROOMS, AMBER_BELOW_ROOMS = 5, 12

DEMAND_STAT_COLUMNS = (
    "total_bookings",
    "mean_cancel_prob",
    "avg_revenue",
    "expected_cancels",
    "sd_cancels",
)


def _compute_demand_stats(
    bookings: Column, cancels: Column, revenue: Column
) -> dict[str, Column]:
    """Derive demand statistics from the sums of bookings, cancellation probabilities and stay revenue."""
    cancel_prob = safe_divide(cancels, bookings, CANCEL_PROB_WITHOUT_BOOKINGS)
    expected_cancels = bookings * cancel_prob
    return {
        "total_bookings": bookings,
        "mean_cancel_prob": cancel_prob,
        "avg_revenue": safe_divide(revenue, bookings, REVENUE_WITHOUT_BOOKINGS),
        "expected_cancels": expected_cancels,
        "sd_cancels": sqrt(expected_cancels * (1 - cancel_prob)) + TOLERANCE,
    }


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults and set ``valid``. Valid requests get ``DEMAND_STAT_COLUMNS``; invalid ones get a ``reason``."""

    def fill_tier_defaults(tier: Column) -> Column:
        fields = {
            name: fill_null(tier[name], default)
            for name, default in TIER_DEFAULTS.items()
        }
        return when(tier.isNotNull(), make_struct(tier=tier["tier"], **fields))

    def add_tier(acc: Column, tier: Column) -> Column:
        n = tier["n_bookings"]
        return make_struct(
            bookings=acc["bookings"] + n,
            cancels=acc["cancels"] + n * tier["cancel_prob"],
            revenue=acc["revenue"] + n * tier["adr"] * tier["stay_nights"],
        )

    tiers, sums = col("tiers"), col("sums")
    reason = case_when(
        [
            (
                tiers.isNull() | exists(tiers, lambda tier: tier.isNull()),
                "missing_tiers",
            ),
            (col("capacity") < 1, "bad_capacity"),
            (~col("max_walk_prob").between(*WALK_PROB_RANGE), "bad_walk_prob"),
            (exists(tiers, lambda tier: tier["n_bookings"] < 0), "negative_bookings"),
            (
                exists(tiers, lambda tier: ~tier["cancel_prob"].between(0, 1)),
                "bad_cancel_prob",
            ),
        ]
    )
    # Sort the tiers so the floating-point sums are identical regardless of input order.
    zero_sums = make_struct(bookings=lit(0).cast("long"), cancels=0.0, revenue=0.0)
    return (
        fill_nulls(requests, REQUEST_DEFAULTS)
        .withColumn("tiers", transform(tiers, fill_tier_defaults))
        .withColumns(
            {
                "reason": reason,
                "sums": aggregate(sort_array(tiers), zero_sums, add_tier),
            }
        )
        .withColumn("valid", col("reason").isNull())
        .withColumns(
            {
                name: when(col("valid"), stat)
                for name, stat in _compute_demand_stats(
                    sums["bookings"], sums["cancels"], sums["revenue"]
                ).items()
            }
        )
        .drop("sums")
    )


def explode_request_tiers(prepared_requests: DataFrame) -> DataFrame:
    """Explode prepared requests into one row per booking tier, numbered in input order."""
    tiers = prepared_requests.select(
        "request_id", posexplode("tiers").alias("place", "fields")
    )
    return tiers.select("request_id", (col("place") + 1).alias("tier_no"), "fields.*")


def weekly_requests(
    bookings: DataFrame, scores: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Build one prepared request per hotel and arrival week from per-booking ``cancel_prob`` scores.

    Each booking acts as its own tier. Only the sums over tiers are needed, so they are never collected into an array.
    """
    scored = bookings.filter(col("arrival_date").isNotNull()).join(scores, "booking_id")
    stay_revenue = fill_null("adr", TIER_DEFAULTS["adr"]) * col("total_stay")
    demand_stats = _compute_demand_stats(
        count("*"), F.sum("cancel_prob"), F.sum(stay_revenue)
    )
    actual_cancels = count_if(col("is_canceled") == 1).alias("actual_cancels")
    return (
        scored.groupBy("hotel_id", week_start(col("arrival_date")).alias("week_start"))
        .agg(*(stat.alias(name) for name, stat in demand_stats.items()), actual_cancels)
        .join(hotels.select("hotel_id", "capacity"), "hotel_id", "left")
        .withColumns(
            {
                "capacity": 7 * capacity_or_default(),
                **{name: lit(cost) for name, cost in COST_DEFAULTS.items()},
            }
        )
    )


def _with_expected_outcome(levels: DataFrame) -> DataFrame:
    """Add the walk probability and the expected revenue, cost and profit of selling ``delta`` extra rooms."""
    excess = col("delta") - col("expected_cancels")
    walked, empty = col("e_walk"), col("e_empty")
    revenue = (col("capacity") - empty) * col("avg_revenue")
    walk_cost = walked * col("c_walk")
    return levels.withColumns(
        {
            "p_walk": rint(normal_cdf(excess / col("sd_cancels")) * 10_000) / 10_000,
            "e_walk": when(excess > TOLERANCE, excess).otherwise(0.0),
            "e_empty": when(excess < -TOLERANCE, -excess).otherwise(0.0),
        }
    ).withColumns(
        {
            "e_revenue": revenue,
            "e_walk_cost": walk_cost,
            "e_profit": revenue - walk_cost - empty * col("c_empty"),
        }
    )


def curve(prepared_requests: DataFrame) -> DataFrame:
    """Return the expected outcome of every overbooking level ``delta`` for each valid, prepared request."""
    levels = prepared_requests.withColumn(
        "delta", explode(sequence(lit(0), lit(MAX_EXTRA_ROOMS)))
    )
    return _with_expected_outcome(levels).withColumn(
        "in_sensitivity", col("delta") < SENSITIVITY_LEVELS
    )


def solve(prepared_requests: DataFrame, keys: list[str]) -> DataFrame:
    """Select each request's most profitable level within its risk limit, breaking ties by the lowest level.

    If even level 0 exceeds the limit, it is selected and ``feasible`` is false. A request's levels stay in
    one partition and are aggregated map-side, so only one row per request is shuffled.
    """
    is_feasible = col("p_walk") <= col("max_walk_prob")
    extra_rooms = col("delta")
    rank_key = make_struct(profit=to_cents(col("e_profit")), restraint=-extra_rooms)
    best_levels = (
        curve(prepared_requests)
        .groupBy(*keys)
        .agg(
            *(
                first(name).alias(name)
                for name in (*REQUEST_DEFAULTS, *DEMAND_STAT_COLUMNS)
            ),
            bool_or(is_feasible).alias("feasible"),
            fill_null(-F.max(when(is_feasible, rank_key))["restraint"], 0).alias(
                "delta"
            ),
            F.max(when(extra_rooms == 0, col("e_profit"))).alias("plain_profit"),
        )
    )
    uplift = col("e_profit") - col("plain_profit")
    advice = case_when(
        [(extra_rooms == 0, "none"), (col("p_walk") < LOW_RISK_THRESHOLD, "low_risk")],
        "monitor",
    )
    band = case_when(
        [
            (extra_rooms < GREEN_BELOW_ROOMS, "green"),
            (extra_rooms < AMBER_BELOW_ROOMS, "amber"),
        ],
        "red",
    )
    return (
        _with_expected_outcome(best_levels)
        .withColumns({"profit_uplift": uplift, "advice": advice, "band": band})
        .withColumnRenamed("delta", "optimal_overbooking")
        .drop("plain_profit")
    )


def advice_text() -> Column:
    """Format the advice in a ``solve`` row as a message for the planner."""
    extra_rooms = col("optimal_overbooking")
    risk_pct = col("p_walk") * 100
    messages = {
        "none": when(
            col("feasible"),
            "Sell no extra rooms: they would not pay within the allowed risk.",
        ).otherwise(
            "Sell no extra rooms: even a full house is above the allowed risk of turning guests away."
        ),
        "low_risk": format_string(
            "Sell %d extra rooms for an expected gain of %,.0f; the risk of turning a guest away is only %.1f%%.",
            extra_rooms,
            "profit_uplift",
            risk_pct,
        ),
        "monitor": format_string(
            "Sell %d extra rooms for an expected profit of %,.0f, and watch arrivals: the risk is %.1f%%.",
            extra_rooms,
            "e_profit",
            risk_pct,
        ),
    }
    return lookup(col("advice"), messages)


def backtest_plans(plans: DataFrame) -> DataFrame:
    """Evaluate solved plans against their ``actual_cancels`` and aggregate the results per hotel."""

    def compute_outcome(extra_rooms: Column | int) -> tuple[Column, Column, Column]:
        excess = extra_rooms - col("actual_cancels")
        walked = greatest(excess, lit(0))
        empty = greatest(-excess, lit(0))
        revenue = (col("capacity") - empty) * col("avg_revenue")
        return walked, empty, revenue - walked * col("c_walk") - empty * col("c_empty")

    walked, empty, profit = compute_outcome(col("optimal_overbooking"))
    return plans.groupBy("hotel_id").agg(
        count("*").alias("n_weeks"),
        F.sum("optimal_overbooking").alias("extra_rooms"),
        F.sum(walked).alias("walked_guests"),
        F.sum(empty).alias("empty_rooms"),
        avg((walked > 0).cast("int")).alias("walk_rate"),
        F.sum("e_profit").alias("expected_profit"),
        F.sum(profit).alias("actual_profit"),
        F.sum(profit - compute_outcome(0)[2]).alias("profit_gain"),
    )
