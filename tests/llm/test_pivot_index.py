import math
from collections import Counter

import numpy as np
import pytest

from roomtide.llm import jobs
from roomtide.llm.pivot_index import (
    EXACT_CONFIG,
    IndexConfig,
    choose_pivots,
    find_near_duplicate_vectors,
)
from roomtide.sources.scratch import create_local_df
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import collect_as_dict, read_input

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_embeddings_df(spark, vectors, labels):
    return create_local_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )


def brute_force_components(vectors, labels):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return {
        node: (adjacency[node].sum(), root, root == node)
        for node, root in components.items()
    }


def collect_results(df):
    return collect_as_dict(df, "vec_id", ("n_links", "component_id", "kept"))


@pytest.mark.usefixtures("small_batches")
def test_matches_brute_force_with_large_cluster_and_exact_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((900, 32))
    labels = rng.integers(2, size=900)
    vectors[:300] = vectors[0] + rng.standard_normal((300, 32)) * 0.12
    vectors[300:340], vectors[340:345] = vectors[1], vectors[800]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors, labels), shape=IndexConfig(block_rows=32)
    )
    assert collect_results(result_df) == brute_force_components(vectors, labels)


def test_recall_near_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    first, orthogonal = rng.standard_normal((2, 1500, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    orthogonal -= (orthogonal * first).sum(axis=1, keepdims=True) * first
    cosines = np.where(np.arange(1500) < 1000, 0.98001, 0.97999)[:, None]
    second = cosines * first + np.sqrt(1 - cosines**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    vectors = np.vstack([first, 7 * second])
    labels = np.zeros(3000, int)
    actual = collect_results(
        find_near_duplicate_vectors(make_embeddings_df(spark, vectors, labels))
    )
    expected = brute_force_components(vectors, labels)
    assert all(actual[node][0] <= expected[node][0] for node in expected)
    assert (
        sum(row[0] for row in actual.values())
        >= 0.99 * 2000
        == 0.99 * sum(row[0] for row in expected.values())
    )


def make_anisotropic_vectors(n_vectors, n_pairs):
    """Generate unit vectors with mean cosine similarity 0.94. The first and last `n_pairs` pair up at about 0.98."""
    rng = np.random.default_rng(3)
    offsets = rng.standard_normal((n_vectors, 63))
    offsets[n_vectors - n_pairs :] = (
        0.68 * offsets[:n_pairs] + 0.73 * offsets[n_vectors - n_pairs :]
    )
    vectors = np.column_stack([np.full(n_vectors, (0.94 / 0.06 * 63) ** 0.5), offsets])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_candidate_pair_fraction_shrinks_as_anisotropic_input_grows(spark):
    def candidate_pair_fraction(n_vectors):
        vectors = make_anisotropic_vectors(n_vectors, 0)
        nodes_df = make_embeddings_df(
            spark, vectors, np.zeros(n_vectors, int)
        ).withColumnRenamed("vec_id", "node")
        pivots, config = choose_pivots(nodes_df, 0.98, IndexConfig())
        return (
            np.bincount(pivots.signatures(vectors, config.posted_pivots).ravel()) ** 2
        ).sum() / n_vectors**2

    small_input_fraction = candidate_pair_fraction(4000)
    large_input_fraction = candidate_pair_fraction(16_000)
    assert large_input_fraction < 0.7 * small_input_fraction < 0.25


@pytest.mark.parametrize("shape, recall", [(IndexConfig(), 0.93), (EXACT_CONFIG, 1)])
def test_recall_on_anisotropic_vectors(spark, shape, recall):
    vectors = make_anisotropic_vectors(3000, 600)
    labels = np.zeros(3000, int)
    actual = collect_results(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, vectors, labels), shape=shape
        )
    )
    expected = brute_force_components(vectors, labels)
    assert all(actual[node][0] <= expected[node][0] for node in expected)
    assert (
        sum(row[0] for row in actual.values())
        >= recall * sum(row[0] for row in expected.values())
        > 500
    )


def test_job_matches_brute_force(spark, small_data):
    table = read_input(small_data, "embeddings").sort_by("vec_id")
    expected = brute_force_components(
        np.array(table["embedding"].to_pylist()), table["label"].to_numpy()
    )
    assert collect_results(jobs.embedding_duplicates(spark, small_data)) == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *((100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (2, None, 1),
        (3, [1.0, 2.0], 2),
        (4, [1.0, 2.0], None),
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(create_local_df(spark, rows, EMBEDDING_SCHEMA))
    ).collect()
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), 3, 4, 5, 6, None)
    ]
    assert Counter(map(tuple, actual)) == Counter(
        [(1, 1, 1, True), (2, 1, 1, False), *singletons]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            create_local_df(spark, [], EMBEDDING_SCHEMA)
        ).collect()
        == []
    )
