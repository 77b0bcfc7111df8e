"""Tests for the recommender, using dense brute-force linear algebra as the reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from roomtide.operators import lookalikes
from roomtide.plans import offers
from tests.support import (
    assert_same_rows,
    corrupt_parquet_files,
    deliver,
    collect_as_dict,
    to_pandas,
)


def unit(vectors):
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms >= 1e-9)


@pytest.mark.parametrize(
    ("service", "rate", "quoted"),
    [
        ("room_upgrade", pytest.approx(128.7), "at 129 a night"),
        ("spa_treatment", None, "4-night"),
    ],
)
def test_offer_text_includes_guest_booking_details(
    spark, data_dir, service, rate, quoted
):
    requests = [
        {"adr": 99.99, "previous_bookings_not_canceled": stays}
        for stays in (None, 2, 5)
    ]
    deliver(data_dir, service_usage=[{"service": service}], booking_requests=requests)
    actions = offers.next_best_action(spark, data_dir).orderBy("request_id").collect()
    assert [row.loyalty_tier for row in actions] == ["Bronze", "Silver", "Gold"]
    assert actions[0].upgrade_rate == rate and quoted in actions[0].offer_text
    offers_df = offers.upsell_messages(spark, data_dir, top_n=10)
    messages = collect_as_dict(
        offers_df, ("request_id", "service"), ("label", "offer_text")
    )
    assert len(messages) == 30 and messages[1, service][1] == actions[0].offer_text
    assert all(label and "null" not in text for label, text in messages.values())


def test_stored_model_is_reused_unless_corrupted(spark, data_dir, store_dir):
    deliver(data_dir, service_usage=[{"service": "kids_club"}], booking_requests=[{}])
    initial_recommendations = offers.upsell_recommend(
        spark, data_dir, store_dir
    ).toArrow()
    deliver(data_dir, service_usage=[{"booking_id": 2, "service": "wine_welcome"}])
    assert_same_rows(
        offers.upsell_recommend(spark, data_dir, store_dir), initial_recommendations
    )
    corrupt_parquet_files(store_dir)
    assert (
        collect_as_dict(
            offers.upsell_recommend(spark, data_dir, store_dir), "rank_no", "service"
        )[1]
        == "wine_welcome"
    )


@pytest.mark.parametrize(
    "job", [name for name in offers.__all__ if name != "service_affinity"]
)
def test_job_returns_no_rows_without_valid_service_usage(spark, data_dir, job):
    invalid_usage = [
        {"service": "SPA_TREATMENT"},
        {"service": "kids_club", "strength": None},
    ]
    deliver(data_dir, service_usage=invalid_usage, booking_requests=[{}])
    assert getattr(offers, job)(spark, data_dir).collect() == []


def assert_nearest_neighbours(neighbours, ids, vectors, k):
    """Assert each neighbour is another booking, has the exact cosine similarity and is top-k within tolerance."""
    neighbours = to_pandas(neighbours).sort_values(["booking_id", "rank_no"])
    k = min(k, len(ids) - 1)
    index_by_id = pd.Series(np.arange(len(ids)), ids)
    assert neighbours.rank_no.tolist() == list(range(1, k + 1)) * len(ids)
    assert not neighbours.duplicated(["booking_id", "neighbour_id"]).any()
    assert (neighbours.groupby("booking_id").similarity.diff().dropna() <= 0).all()

    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -np.inf)
    query_idx = index_by_id[neighbours.booking_id].to_numpy()
    neighbour_idx = index_by_id[neighbours.neighbour_id].to_numpy()
    assert (
        np.abs(neighbours.similarity - similarity[query_idx, neighbour_idx])
        .to_numpy()
        .max(initial=0)
        < 1e-9
    )
    assert (
        neighbours.similarity
        >= np.sort(similarity, axis=1)[query_idx, -k] - lookalikes.MAX_SIMILARITY_ERROR
    ).all()


@pytest.mark.parametrize(
    ("scattered", "copies", "crowded"),
    [(1, 0, 0), (7, 0, 0), (0, 50, 0), (2000, 1500, 1000)],
)
def test_nearest_neighbours_handles_duplicates_dense_clusters_and_small_inputs(
    spark, scattered, copies, crowded
):
    rng = np.random.default_rng(5)
    dense_cluster = rng.normal(1, 0.05, (crowded, 8))
    vectors = unit(
        np.vstack(
            [rng.normal(size=(scattered, 8)), np.ones((copies, 8)), dense_cluster]
        )
    )
    ids = np.arange(len(vectors)) * 7 - 20
    with_zero_vector_df = spark.createDataFrame(
        pa.table({"booking_id": [*ids, -99], "vector": [*(3 * vectors), np.zeros(8)]})
    )
    assert_nearest_neighbours(
        lookalikes.nearest_neighbours(with_zero_vector_df), ids, vectors, 20
    )


def test_queries_to_skewed_cell_are_split_into_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "_CELL_ROWS", 100)
    monkeypatch.setattr(lookalikes, "_COARSE_CELLS", 2)
    original_split = lookalikes._in_parties
    group_sizes = []

    def record_group_sizes(home_cell_df):
        queries_df, candidates_df = original_split(home_cell_df)
        group_sizes.extend(queries_df.groupBy("cell", "party").count().collect())
        return queries_df, candidates_df

    monkeypatch.setattr(lookalikes, "_in_parties", record_group_sizes)
    rng = np.random.default_rng(6)
    vectors = unit(np.vstack([rng.normal(size=(600, 8)), rng.normal(1, 0.2, (900, 8))]))
    ids = np.arange(len(vectors))
    vectors_df = spark.createDataFrame(
        pa.table({"booking_id": ids, "vector": list(vectors)})
    )
    assert_nearest_neighbours(
        lookalikes.nearest_neighbours(vectors_df), ids, vectors, 20
    )
    assert (
        max(row.party for row in group_sizes) > 3
        and max(row["count"] for row in group_sizes) < 150
    )


def test_kd_tree_cells_split_on_executors_are_balanced(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "_CELL_ROWS", 250)
    monkeypatch.setattr(lookalikes, "_COARSE_CELLS", 4)
    vectors = unit(np.random.default_rng(7).normal(size=(16_000, 8)))
    vectors_df = spark.createDataFrame(
        pa.table({"booking_id": np.arange(len(vectors)), "vector": list(vectors)})
    )
    _, cell_sizes = np.unique(
        lookalikes._build_kd_tree(vectors_df).reach(vectors)[1], return_counts=True
    )
    assert len(cell_sizes) == 64 and cell_sizes.max() < 2 * 250
