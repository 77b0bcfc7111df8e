"""Tests for quantiles, sampling, splits and row numbering against in-memory reference results."""

import math
from collections import Counter
from datetime import datetime, timezone
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from roomtide.operators import numbering
from roomtide.operators.numbering import number_by_keys, number_rows
from roomtide.operators.quantiles import column_quantiles, grouped_quantiles
from roomtide.operators.sampling import stratified_split, uniform_sample
from roomtide.plans import preparation
from roomtide.sources.scratch import create_local_df
from tests.support import collect_as_dict, read_input, to_pandas

PROBABILITIES = [0, 0.05, 0.25, 0.5, 0.95, 1]
RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "money": RNG.lognormal(4.6, 0.4, 5000).round(2),
    "mostly zero": np.where(
        RNG.random(5000) < 0.9, 0, RNG.integers(1, 200, 5000)
    ).astype(float),
    "all in one band": 100 + RNG.random(20_000) * 1e-9,
    "many magnitudes": RNG.standard_cauchy(5000) ** 5,
    "single value": np.array([-3.5]),
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_column_quantiles_are_exact(spark, shape):
    df = create_local_df(
        spark, [(value,) for value in [*DISTRIBUTIONS[shape], None]], "x double"
    )
    expected = np.quantile(DISTRIBUTIONS[shape], PROBABILITIES)
    assert column_quantiles(df, ["x"], PROBABILITIES)["x"] == pytest.approx(
        expected, rel=1e-13, abs=0
    )


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=30))
def test_column_quantiles_match_numpy_for_arbitrary_values(spark, values):
    df = create_local_df(spark, [(value,) for value in values], "x double")
    expected = np.quantile(values, PROBABILITIES)
    assert column_quantiles(df, ["x"], PROBABILITIES)["x"] == pytest.approx(
        expected, abs=1e-8
    )


def test_column_quantiles_are_none_for_all_null_column(spark):
    df = create_local_df(spark, [(None, 4)], "x double, n int")
    assert column_quantiles(df, ["x", "n"], [0.5]) == {"x": [None], "n": [4.0]}


def test_grouped_quantiles_are_exact(spark):
    counts = [
        (shape, value, n)
        for shape, values in DISTRIBUTIONS.items()
        for value, n in Counter(values).items()
    ]
    quantile_cols = {
        f"q{i}": probability for i, probability in enumerate(PROBABILITIES)
    }
    quantiles_df = grouped_quantiles(
        create_local_df(spark, counts, "shape string, value double, n bigint"),
        ["shape"],
        quantile_cols,
    )
    assert collect_as_dict(quantiles_df, "shape", tuple(quantile_cols)) == {
        shape: pytest.approx(np.quantile(values, PROBABILITIES), rel=1e-13, abs=0)
        for shape, values in DISTRIBUTIONS.items()
    }


@pytest.mark.parametrize("n", [0, 1, 5, 30_000])
def test_row_numbers_are_consecutive_across_range_partitions(spark, n):
    df = spark.range(n).withColumn(
        "day", when(col("id") % 3 > 0, col("id") % 101).otherwise(50)
    )
    numbered_pdf = to_pandas(number_rows(df, [col("day"), -col("id")], "no"))
    assert numbered_pdf.sort_values(["day", "id"], ascending=[True, False])[
        "no"
    ].tolist() == list(range(1, n + 1))


def test_number_rows_spreads_skewed_leading_key_across_partitions(spark):
    df = spark.range(0, 30_000, numPartitions=12).withColumn("day", lit(7))
    by_partition = number_rows(df, [col("day"), col("id")], "no").groupBy(
        spark_partition_id()
    )
    assert max(size for _, size in by_partition.agg(count("no")).collect()) < 30_000 / 6


def test_uniform_sample_has_exact_size_regardless_of_partitioning(spark):
    df = spark.range(-500, 5000)

    def sample_ids(source_df, size, seed=42):
        return {row.id for row in uniform_sample(source_df, "id", size, seed).collect()}

    assert len(sample_ids(df, 100)) == 100
    assert (
        sample_ids(df, 100)
        == sample_ids(df.repartition(3), 100)
        != sample_ids(df, 100, seed=1)
    )
    assert len(sample_ids(df, 10_000)) == 5500
    assert sample_ids(df.limit(0), 5) == set()


@pytest.mark.parametrize("n", [1, 2, 5, 6, 1003])
def test_split_sizes_round_up_within_each_class(spark, n):
    df = spark.range(n + 10).withColumn("label", (col("id") < n).cast("int"))
    split_df = stratified_split(
        df, "id", "label", {"test": Fraction(1, 5), "validation": Fraction(1, 5)}
    )
    n_test = math.ceil(n / 5)
    n_validation = math.ceil((n - n_test) / 5)
    sizes = Counter((row.label, row.split) for row in split_df.collect())
    assert [sizes[1, split] for split in ("test", "validation", "train")] == [
        n_test,
        n_validation,
        n - n_test - n_validation,
    ]
    assert [sizes[0, split] for split in ("test", "validation", "train")] == [2, 2, 6]


def max_proportion_difference(sample_pdf, population_pdf):
    def compute_proportions(pdf):
        years = pd.to_datetime(pdf.arrival_date).dt.year
        return pd.concat(
            {"hotel": pdf.hotel_id.value_counts(), "year": years.value_counts()}
        ) / len(pdf)

    return (
        compute_proportions(sample_pdf)
        .sub(compute_proportions(population_pdf), fill_value=0)
        .abs()
        .max()
    )


def test_booking_sample_is_representative(spark, medium_data):
    bookings_pdf = read_input(medium_data, "bookings").to_pandas()
    sample_pdf = to_pandas(preparation.booking_sample(spark, medium_data))
    assert sample_pdf.booking_id.nunique() == len(sample_pdf) == 10_000
    assert abs(sample_pdf.is_canceled.mean() - bookings_pdf.is_canceled.mean()) < 0.025
    assert max_proportion_difference(sample_pdf, bookings_pdf) < 0.025


def test_number_by_keys_splits_skewed_group_into_bounded_partitions(spark):
    day = when(col("id") % 2 == 0, 3).otherwise(col("id") % 7)
    df = spark.range(20_000).select(day.alias("day"), xxhash64("id").alias("key"))
    numbered_df = number_by_keys(df, col("day"), col("key"), "no", rows_per_task=800)
    result_pdf = to_pandas(
        numbered_df.withColumn("task", spark_partition_id())
    ).sort_values(["day", "key"])
    assert result_pdf.no.tolist() == list(range(1, 20_001))
    assert (
        result_pdf.task.is_monotonic_increasing
        and result_pdf.task.value_counts().max() < 2 * 800
    )


def test_number_by_keys_sizes_partitions_of_wide_rows_to_fit_task_memory(
    spark, monkeypatch
):
    monkeypatch.setattr(numbering, "BYTES_PER_TASK", 50 * 8 * 400)
    df = spark.range(20_000).select(
        "id", *((col("id") + i).alias(f"field{i}") for i in range(49))
    )
    numbered_df = number_by_keys(df, col("id") % 3, col("id"), "no")
    result_pdf = to_pandas(
        numbered_df.select("no", "id", spark_partition_id().alias("task"))
    ).sort_values("no")
    assert result_pdf.id.tolist() == sorted(range(20_000), key=lambda key: key % 3)
    assert result_pdf.task.value_counts().max() < 2 * 400


def get_shuffle_bytes(plan):
    """Return the total uncompressed shuffle size, in bytes, of a plan that has finished executing."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        get_shuffle_bytes(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_number_by_keys_avoids_row_level_shuffle_of_wide_rows(spark):
    df = spark.range(50_000).select(
        "id", *((col("id") % (i + 2)).alias(f"field{i}") for i in range(30))
    )
    numbered_df = number_by_keys(df, col("field1"), col("id"), "no")
    assert numbered_df.toArrow().sort_by("no")["id"].to_pylist() == sorted(
        range(50_000), key=lambda key: key % 3
    )
    assert (
        0
        < get_shuffle_bytes(numbered_df._jdf.queryExecution().executedPlan())
        < 50_000 * 31 * 8 / 4
    )


def test_number_by_keys_preserves_values_and_sorts_null_keys_first(spark):
    schema = "key long, text string, rate double, day date, at timestamp"
    ts = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)
    input_rows = [
        (7, "é", math.inf, ts.date(), ts),
        (None, None, None, None, None),
        *[(2, "", 0.5, ts.date(), ts)] * 2,
    ]
    df = create_local_df(spark, input_rows, schema)
    numbered_rows = sorted(number_by_keys(df, lit(0), col("key"), "no").collect())
    assert [row.no for row in numbered_rows] == [1, 2, 3, 4]
    assert [row[1:] for row in numbered_rows] == [
        tuple(row) for row in df.orderBy("key").collect()
    ]
    assert number_by_keys(df.limit(0), lit(0), col("key"), "no").collect() == []
