"""Tests for the query plan properties that determine whether jobs scale to very large tables."""

import re

import pytest

from roomtide.catalog import get_jobs
from roomtide.operators import business_mix
from roomtide.operators.grouping import ensure_parallelism
from tests.support import assert_same_rows, run_cross_check_sql, deliver, read_input


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(name):
        get_jobs()[name](spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "name",
    [
        "briefing_messages",
        "forecast_backtest",
        "forecast_paired_test",
        "no_show_heatmap",
        "outlier_counts_iqr",
        "retrain_decision",
        "roc_auc",
        "room_tier_prices",
        "similar_guests",
        "threshold_sweep",
        "weekly_overbooking_plan",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_row_wise_udf(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan_of(name)
    )


@pytest.mark.parametrize("name", ["adr_repair", "booking_sample", "overbooking_curve"])
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_ensure_parallelism_repartitions_only_when_many_cores_would_idle(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    well_partitioned_df, underpartitioned_df = (
        spark.range(1000, numPartitions=count) for count in (11, 6)
    )
    assert ensure_parallelism(well_partitioned_df) is well_partitioned_df
    assert ensure_parallelism(underpartitioned_df).rdd.getNumPartitions() == 12


def test_channel_mix_prunes_columns_and_pushes_down_date_filter(plan_of):
    plan = plan_of("channel_mix")
    required_columns = {
        "hotel_id",
        "arrival_date",
        "is_canceled",
        "distribution_channel",
        "adr",
        "revenue",
    }
    assert get_scanned_columns(plan) == {*required_columns, "start"}
    assert "GreaterThanOrEqual(arrival_date" in plan


def test_reports_without_rates_do_not_scan_adr(plan_of):
    assert "adr" not in get_scanned_columns(plan_of("revenue_trend"))


@pytest.mark.parametrize("name", ["channel_mix", "no_show_heatmap", "morning_briefing"])
@pytest.mark.usefixtures("nothing_is_small", "uncoalesced")
def test_results_are_unchanged_without_broadcast_joins(
    spark, small_data, monkeypatch, name
):
    monkeypatch.setattr(business_mix, "MAX_BROADCAST_HOTELS", 0)
    assert_same_rows(
        get_jobs()[name](spark, small_data), run_cross_check_sql(name, small_data)
    )


def test_session_uses_rocksdb_state_store_and_respects_config_overrides(spark):
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


@pytest.fixture
def small_cluster(spark):
    """Return a session with automatic broadcast joins disabled and a 1 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # AQE splits a skewed partition by map task, so those tasks must not be coalesced into one.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.1")
    return session


@pytest.mark.usefixtures("nothing_is_small")
def test_bookings_are_never_shuffled_by_model_version(plan_of):
    assert not re.search(r"hashpartitioning\(model_version", plan_of("risk_bands"))


def get_table_scans(spark, table):
    """Return one metric accumulator ID per scan of a table across all queries so far. Reused scans share an ID."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    scan_nodes = (
        node
        for execution in as_java(status_store.executionsList())
        if table in execution.physicalPlanDescription()
        for node in as_java(status_store.planGraph(execution.executionId()).allNodes())
        if "Scan parquet" in node.name() and table in node.desc()
    )
    return {node.metrics().head().accumulatorId() for node in scan_nodes}


@pytest.mark.parametrize(
    "name, scans", [("bookings_clean", 3), ("morning_briefing", 2)]
)
def test_bookings_scan_count(spark, small_data, data_dir, name, scans):
    deliver(
        data_dir,
        **{table: read_input(small_data, table) for table in ("bookings", "hotels")},
    )
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    get_jobs()[name](session, data_dir).toArrow()
    assert len(get_table_scans(session, f"{data_dir}/bookings.parquet")) == scans
