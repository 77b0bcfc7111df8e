"""Streaming results must match batch results regardless of arrival order, batch size and restarts."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from roomtide.catalog import get_jobs
from roomtide.sources import store
from roomtide.sources.store import StoredTable
from roomtide.streaming.bookings import stream_latest_risk
from roomtide.streaming.reviews import stream_review_reply_match
from tests.support import (
    assert_same_rows,
    run_cross_check_sql,
    corrupt_parquet_files,
    deliver,
    collect_as_dict,
    read_input,
    utc,
)

STREAMED_INPUTS = {
    "stream_daily_bookings": ["bookings"],
    "stream_feed_ingest": ["booking_feed"],
    "stream_latest_risk": ["score_log"],
    "stream_review_sentiment": ["reviews"],
    "stream_review_reply_match": ["reviews", "model_replies"],
}


def split_into_shuffled_batches(input_dir, table_name, num_batches):
    table = read_input(input_dir, table_name)
    batches = [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(2).permutation(table.num_rows), num_batches
        )
    ]
    return batches + [
        batches[0] if table_name in ("score_log", "reviews") else table.slice(0, 0)
    ]


@pytest.mark.parametrize("job", STREAMED_INPUTS)
def test_matches_batch_result_across_restarts_with_out_of_order_and_duplicate_input(
    spark, small_data, data_dir, store_dir, monkeypatch, job
):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 2)
    deliver(data_dir, lexicon=read_input(small_data, "lexicon"))
    batches_by_table = {
        table_name: split_into_shuffled_batches(small_data, table_name, 3)
        for table_name in STREAMED_INPUTS[job]
    }
    for batch_slice in (slice(0, 2), slice(2, 4), slice(0, 0)):
        for table_name in batches_by_table:
            for batch in batches_by_table[table_name][batch_slice]:
                deliver(data_dir, **{table_name: batch})
        result = get_jobs()[job](spark, data_dir, store_dir, files_per_batch=1)
    assert_same_rows(result, run_cross_check_sql(job, small_data))


@pytest.mark.parametrize("job", ["stream_daily_bookings", "stream_review_sentiment"])
@pytest.mark.parametrize("stops_after_writing", [False, True])
def test_recovers_from_mid_batch_failure(
    spark, small_data, data_dir, store_dir, monkeypatch, job, stops_after_writing
):
    (table_name,) = STREAMED_INPUTS[job]
    deliver(data_dir, lexicon=read_input(small_data, "lexicon"))
    for batch in split_into_shuffled_batches(small_data, table_name, 3):
        deliver(data_dir, **{table_name: batch})
    original_upsert = StoredTable.upsert

    def fail_upsert_on_second_batch(table, rows, keys, write_id):
        if write_id != "batch1" or stops_after_writing:
            original_upsert(table, rows, keys, write_id)
        if write_id == "batch1":
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "upsert", fail_upsert_on_second_batch)
        get_jobs()[job](spark, data_dir, store_dir, files_per_batch=1)
    assert_same_rows(
        get_jobs()[job](spark, data_dir, store_dir, files_per_batch=1),
        run_cross_check_sql(job, small_data),
    )


def test_reply_matches_only_within_one_hour_after_review(spark, data_dir):
    replies = [
        {"review_id": 1, "received_at": utc(2024, 12, 2, 13)},
        {"review_id": 2, "received_at": utc(2024, 12, 2, 13, 0, 0, 1)},
        {"review_id": 3, "received_at": utc(2024, 12, 2, 11, 59, 59, 999_999)},
        {
            "review_id": 3,
            "received_at": utc(2024, 12, 2, 12, 0, 1, 999_999),
            "task": "llm",
        },
    ]
    deliver(data_dir, reviews=[{}] * 3, model_replies=replies)
    assert collect_as_dict(
        stream_review_reply_match(spark, data_dir),
        "review_id",
        ("engine", "wait_seconds"),
    ) == {
        1: ("hosted", 3600),
        2: ("lexicon", None),
        3: ("llm", 1),
    }


def test_duplicate_scores_count_once_and_do_not_overwrite_newer_score(
    spark, data_dir, store_dir, small_batches
):
    deliver(
        data_dir,
        score_log=[{"score_id": 1, "cancel_prob": 0.7, "scored_at": utc(2024, 12, 9)}],
    )
    stream_latest_risk(spark, data_dir, store_dir)
    deliver(
        data_dir,
        score_log=[{"score_id": 2, "cancel_prob": 0.9}] * 5000
        + [{"score_id": 3, "cancel_prob": -1.0}],
    )
    risks_df = stream_latest_risk(spark, data_dir, store_dir)
    assert collect_as_dict(
        risks_df, "score_id", ("n_scores", "peak_prob", "risk_level")
    ) == {1: (2, 0.9, "MODERATE")}


def test_reply_match_stores_each_review_once_without_state_store(
    spark, data_dir, store_dir
):
    deliver(data_dir, reviews=[], model_replies=[{}])
    assert stream_review_reply_match(spark, data_dir, store_dir).collect() == []
    deliver(data_dir, reviews=[{}, {}])
    matches_df = stream_review_reply_match(spark, data_dir, store_dir)
    assert collect_as_dict(matches_df, "review_id", "engine") == {
        1: "hosted",
        2: "lexicon",
    }
    assert spark.read.parquet(f"{store_dir}/streams/review_events/rows").count() == 3
    assert not list(Path(store_dir).rglob("state"))


def test_reply_match_reads_only_weekly_partitions_near_batch(
    spark, data_dir, store_dir
):
    # The event log has a weekly partition boundary at the start of Thursday, 5 December.
    reviews = [
        {"received_at": utc(2024, 6, 1)},
        {"received_at": utc(2024, 12, 4, 23, 45)},
    ]
    deliver(data_dir, reviews=reviews, model_replies=[])
    stream_review_reply_match(spark, data_dir, store_dir)
    corrupt_parquet_files(min(Path(store_dir).rglob("period=*")))
    deliver(
        data_dir,
        model_replies=[{"review_id": 2, "received_at": utc(2024, 12, 5, 0, 15)}],
    )
    stream_review_reply_match(spark, data_dir, store_dir)
    deliver(
        data_dir,
        model_replies=[
            {"reply_id": 2, "review_id": 2, "received_at": utc(2024, 11, 25)}
        ],
    )
    matches_df = stream_review_reply_match(spark, data_dir, store_dir)
    assert collect_as_dict(matches_df, "review_id", "wait_seconds") == {
        1: None,
        2: 1800,
    }
