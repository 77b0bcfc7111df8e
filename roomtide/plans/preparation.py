"""Booking data preparation: rate repair, imputation, outlier trimming and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.defaults import SEED
from roomtide.operators import cleaning, sampling
from roomtide.sources.workspace import Workspace

__all__ = ["adr_repair", "bookings_clean", "bookings_impute", "booking_sample"]


def adr_repair(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Repair invalid nightly rates (ADR) and keep revenue consistent with them."""
    repaired_df = cleaning.repair_rates(
        Workspace(spark, data_dir, store_dir).bookings()
    )
    return repaired_df.select("booking_id", "hotel_id", "adr", "revenue", "repaired")


def bookings_clean(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Clean bookings for the cancellation model: fill nulls, drop invalid rows and trim outliers."""
    return cleaning.clean_bookings(
        Workspace(spark, data_dir, store_dir).bookings()
    ).select(
        "booking_id",
        "hotel_id",
        "is_canceled",
        "lead_time",
        "children",
        "country",
        "meal",
        "adr",
        "days_in_waiting_list",
        "total_stay",
        "total_guests",
    )


def bookings_impute(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Impute missing values by column type without dropping any rows."""
    imputed_df = cleaning.impute_bookings(
        Workspace(spark, data_dir, store_dir).bookings()
    )
    return imputed_df.select(
        "booking_id",
        *cleaning.IMPUTED_NUMERIC_COLUMNS,
        *cleaning.IMPUTED_CATEGORICAL_COLUMNS,
        "n_filled",
    )


def booking_sample(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    size: int = 10_000,
    seed: int = SEED,
) -> DataFrame:
    """Draw a reproducible uniform sample of bookings."""
    sample_df = sampling.uniform_sample(
        Workspace(spark, data_dir, store_dir).bookings(), "booking_id", size, seed
    )
    return sample_df.select(
        "booking_id", "hotel_id", "arrival_date", "is_canceled", "adr"
    )
