"""Paired t-tests for any number of groups at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, stddev_samp, when

from roomtide.functions.distributions import student_two_sided_p
from roomtide.functions.numeric import fill_null

SIGNIFICANCE_LEVEL = 0.05
# Below this standard deviation, the differences are constant up to rounding error and the test is undefined.
_MIN_STDDEV = 1e-12


def paired_test_aggregates(difference: Column) -> list[Column]:
    """Return the per-group aggregates required by ``with_paired_t_test``. Null differences are ignored."""
    return [
        count(difference).alias("n_pairs"),
        avg(difference).alias("mean_difference"),
        stddev_samp(difference).alias("sd_difference"),
    ]


def with_paired_t_test(
    group_stats_df: DataFrame, p_decimals: int | None = None
) -> DataFrame:
    """Add the t statistic, its two-sided p-value (both null where undefined) and ``significant``."""
    n = col("n_pairs")
    stddev = col("sd_difference")
    t_statistic = when(
        (n >= 2) & (stddev >= _MIN_STDDEV), col("mean_difference") / (stddev / sqrt(n))
    )
    p_value = student_two_sided_p(col("t_statistic"), n - 1)
    return (
        group_stats_df.withColumn("t_statistic", t_statistic)
        .withColumn(
            "p_value", p_value if p_decimals is None else F.round(p_value, p_decimals)
        )
        .withColumn(
            "significant", fill_null(col("p_value") < SIGNIFICANCE_LEVEL, False)
        )
        .drop("sd_difference")
    )
