import pytest
from pyspark.sql.functions import col, count_if

from roomtide.llm.sieve import bloom_might_contain
from roomtide.sources.scratch import create_local_df


@pytest.mark.parametrize(
    ("max_bytes", "most_strangers"), [(1 << 20, 50), (8_000, 2_000), (8, 95_000)]
)
def test_no_false_negatives_and_bounded_false_positives_at_each_filter_size(
    spark, max_bytes, most_strangers
):
    filtered_df = spark.range(100_000).filter(
        bloom_might_contain(spark.range(5_000), "id", max_bytes=max_bytes)
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") < 5_000), count_if(col("id") >= 5_000)
    ).first()
    assert true_positives == 5_000
    assert false_positives <= most_strangers


@pytest.mark.parametrize("members", [[], [None, "a", "a"]])
def test_handles_null_keys_duplicate_keys_and_empty_input(spark, members):
    build_df, probe_df = (
        create_local_df(spark, zip(keys), "key string")
        for keys in (members, [None, "a", "b"])
    )
    assert {
        row.key
        for row in probe_df.filter(bloom_might_contain(build_df, "key")).collect()
    } == set(members)
