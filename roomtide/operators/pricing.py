"""Recommend nightly rates from forecast demand, local events and competitor rates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    date_format,
    explode,
    first,
    format_string,
    greatest,
    least,
    lit,
    month,
    when,
)

from roomtide.functions.numeric import (
    above,
    at_least,
    below,
    clip,
    case_when,
    positive_or_default,
    safe_divide,
)
from roomtide.functions.reshape import explode_cases
from roomtide.operators.issued_forecasts import get_upcoming_days
from roomtide.operators.signals import compute_market_outlook
from roomtide.validation import require_range

HORIZON_RANGE = (7, 90)
DEFAULT_OCCUPANCY, MIN_OCCUPANCY = 0.65, 0.01
STRONG_DEMAND, SOFT_DEMAND = 1.10, 0.90

# Pricing policy. Rate changes and competitor gaps are expressed as fractions of a rate.
DEFAULT_ADR, MIN_ADR = 120.0, 60.0
ELASTICITY = 0.40
MAX_CUT, MAX_RAISE = -0.15, 0.25
BUSY_EVENT_SHARE, EVENT_SURCHARGE = 0.20, 0.05
FAR_ABOVE_RIVALS = 0.15
RAISE_WHEN_FAR_ABOVE = 0.08
UNDERPRICED_GAP_THRESHOLD = -0.10

# Minimum demand index for each strategy.
STRATEGY_THRESHOLDS = {
    "YIELD MAXIMISATION": 1.15,
    "RATE GROWTH": 1.05,
    "HOLD": 0.95,
    "STIMULATE": 0.85,
}
FALLBACK_STRATEGY = "FIRE SALE"

# Each room tier's price as a multiple of the base rate.
ROOM_TIER_MULTIPLIERS = {
    "Standard": 1.00,
    "Superior": 1.25,
    "Deluxe": 1.55,
    "Junior Suite": 2.10,
    "Executive Suite": 3.20,
    "Presidential": 6.50,
}


def demand_index(
    occupancy_forecast: DataFrame, kpis: DataFrame, today: date, horizon_days: int = 30
) -> DataFrame:
    """Compute each hotel's forecast occupancy over the horizon, relative to the same months in prior years."""
    require_range("horizon_days", horizon_days, *HORIZON_RANGE)
    periods = (
        get_upcoming_days(occupancy_forecast, today, horizon_days)
        .groupBy("hotel_id")
        .agg(
            F.min("ds").alias("period_start"),
            F.max("ds").alias("period_end"),
            F.max("is_fallback").alias("is_fallback"),
            avg(clip(col("yhat"), 0.0, 1.0)).alias("forecast_occupancy"),
            collect_set(month("ds")).alias("months"),
        )
    )
    history = (
        kpis.filter(col("year") < today.year)
        .groupBy("hotel_id", "month")
        .agg(F.sum("occupancy_rate").alias("occupancy_sum"), count("*").alias("n_days"))
    )
    index = col("forecast_occupancy") / greatest(
        "historical_occupancy", lit(MIN_OCCUPANCY)
    )
    label = case_when(
        [(above(index, STRONG_DEMAND), "strong"), (below(index, SOFT_DEMAND), "soft")],
        "normal",
    )
    return (
        periods.withColumn("month", explode("months"))
        .join(history, ["hotel_id", "month"], "left")
        .groupBy("hotel_id")
        .agg(
            *(
                first(name).alias(name)
                for name in periods.drop("hotel_id", "months").columns
            ),
            safe_divide(
                F.sum("occupancy_sum"), F.sum("n_days"), DEFAULT_OCCUPANCY
            ).alias("historical_occupancy"),
        )
        .withColumns({"demand_index": index, "demand_label": label})
    )


def recommend_rates(
    demand: DataFrame,
    hotels: DataFrame,
    readings: DataFrame,
    today: date,
    horizon_days: int = 30,
) -> DataFrame:
    """Add a recommended rate and pricing strategy to ``demand_index`` rows.

    The rate change scales with demand, within limits, and includes a surcharge for event-heavy periods. Increases
    are then capped if the new rate would be far above competitor rates, and cuts are blocked if it would be far below.
    """
    current_adr = col("current_adr")
    change = col("change")
    recommended_adr = col("recommended_adr")
    surcharge = when(
        above(col("event_share"), BUSY_EVENT_SHARE), EVENT_SURCHARGE
    ).otherwise(0.0)
    demand_adjustment = greatest(ELASTICITY * (col("demand_index") - 1), lit(MAX_CUT))
    competitor_gap = (
        current_adr
        * (1 + change)
        / positive_or_default(col("competitor_adr"), current_adr)
        - 1
    )
    adjusted_change = case_when(
        [
            (
                above(competitor_gap, FAR_ABOVE_RIVALS),
                least(change, lit(RAISE_WHEN_FAR_ABOVE)),
            ),
            (
                below(competitor_gap, UNDERPRICED_GAP_THRESHOLD),
                greatest(change, lit(0.0)),
            ),
        ],
        change,
    )
    uplift = recommended_adr * col("forecast_occupancy") - current_adr * col(
        "historical_occupancy"
    )
    strategy_rules = [
        (at_least(col("demand_index"), threshold), name)
        for name, threshold in STRATEGY_THRESHOLDS.items()
    ]
    return (
        demand.join(
            hotels.select("hotel_id", "market_id", "current_adr"), "hotel_id", "left"
        )
        .join(
            compute_market_outlook(readings, today, horizon_days), "market_id", "left"
        )
        .withColumn("current_adr", positive_or_default(current_adr, DEFAULT_ADR))
        .withColumn("change", least(demand_adjustment + surcharge, lit(MAX_RAISE)))
        .withColumn(
            "recommended_adr",
            greatest(current_adr * (1 + adjusted_change), lit(MIN_ADR)),
        )
        .select(
            *demand.columns,
            current_adr,
            recommended_adr,
            (100 * (recommended_adr - current_adr) / current_adr).alias(
                "price_change_pct"
            ),
            uplift.alias("revpar_uplift"),
            case_when(strategy_rules, FALLBACK_STRATEGY).alias("strategy"),
        )
    )


def _rate_explanation() -> Column:
    change_pct = col("price_change_pct")
    change_text = case_when(
        [
            (above(change_pct, 0), format_string("an increase of %.1f%%", change_pct)),
            (below(change_pct, 0), format_string("a decrease of %.1f%%", -change_pct)),
        ],
        "neither an increase nor a decrease",
    )
    return format_string(
        "Occupancy is forecast at %.1f%% against a historical %.1f%%, a demand index of %.2f. "
        "The rate goes from %.2f to %.2f, %s, which moves revenue per available room by %+.2f.",
        col("forecast_occupancy") * 100,
        col("historical_occupancy") * 100,
        "demand_index",
        "current_adr",
        "recommended_adr",
        change_text,
        "revpar_uplift",
    )


def tier_prices(rates: DataFrame, today: date, horizon_days: int = 30) -> DataFrame:
    """Explode each ``recommend_rates`` row into one price per room tier, with a human-readable explanation."""
    prices = {
        tier: {"multiplier": multiplier, "price": col("recommended_adr") * multiplier}
        for tier, multiplier in ROOM_TIER_MULTIPLIERS.items()
    }
    return rates.withColumn("reasoning", _rate_explanation()).select(
        "hotel_id",
        explode_cases("tier", prices),
        date_format(lit(today), "dd MMM yyyy").alias("valid_from"),
        date_format(lit(today + timedelta(days=horizon_days)), "dd MMM yyyy").alias(
            "valid_to"
        ),
        "reasoning",
    )
