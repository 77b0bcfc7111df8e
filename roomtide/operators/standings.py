"""Hotel briefing metrics beyond the KPIs: data quality grade and online travel agency (OTA) share.

Both are derived from additive totals per hotel and day, so they share one scan with the KPIs and can be updated
incrementally from new bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, when, year

from roomtide.functions.numeric import sum_columns
from roomtide.operators.business_mix import AGENCY_CHANNEL
from roomtide.operators.daily_kpis import aggregate_daily_totals
from roomtide.operators.quality import grade, graded_columns

AGENCY_WINDOW_DAYS = 60


def aggregate_daily_facts(bookings_df: DataFrame) -> DataFrame:
    """Run ``aggregate_daily_totals`` on all bookings, even undated ones, adding agency booking and null counts."""
    columns = graded_columns(bookings_df)
    # Spark evaluates this long sum twice as fast in a separate column as inside the aggregate.
    null_count = sum_columns(col(name).isNull().cast("int") for name in columns)
    return aggregate_daily_totals(
        bookings_df.withColumn("n_empty_cells", null_count),
        count_if(col("distribution_channel") == AGENCY_CHANNEL).alias("n_by_agency"),
        (count("*") * len(columns)).alias("n_cells"),
        F.sum("n_empty_cells").alias("n_empty_cells"),
    )


def hotel_standings(facts_df: DataFrame) -> DataFrame:
    """Compute each hotel's ``grade`` over all its bookings and its ``ota_share`` over its last 60 arrival days."""
    is_recent = col("ds") > date_sub(
        F.max("ds").over(Window.partitionBy("hotel_id")), AGENCY_WINDOW_DAYS
    )

    def sum_recent(column: str) -> Column:
        return F.sum(when(col("is_recent"), col(column)))

    yearly_df = (
        facts_df.withColumn("is_recent", is_recent)
        .groupBy("hotel_id", year("ds").alias("year"))
        .agg(
            (F.sum("cancellations") / F.sum("total_bookings")).alias("cancel_rate"),
            F.sum("n_cells").alias("n_cells"),
            F.sum("n_empty_cells").alias("n_empty_cells"),
            sum_recent("total_bookings").alias("n_recent"),
            sum_recent("n_by_agency").alias("n_by_agency"),
        )
    )
    return yearly_df.groupBy("hotel_id").agg(
        grade(100 * F.sum("n_empty_cells") / F.sum("n_cells")).alias("grade"),
        (F.sum("n_by_agency") / F.sum("n_recent")).alias("ota_share"),
    )
