import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from roomtide.llm import jobs
from roomtide.llm.hard_negatives import PackedVectors, mine_hard_negatives
from roomtide.sources.scratch import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import read_input

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_triplets(
    rows, is_anchor, n_positives=5, n_negatives=5, min_share=Fraction(4, 5)
):
    vectors = {
        id_: ([math.floor(256 * float(np.float32(x))) for x in vector], label)
        for id_, vector, label in rows
    }
    triplets = []
    for anchor in filter(is_anchor, vectors):
        anchor_vector, anchor_label = vectors[anchor]
        scores = {
            id_: sum(x * y for x, y in zip(anchor_vector, vector))
            for id_, (vector, _) in vectors.items()
            if id_ != anchor
        }
        ranked = sorted(scores, key=lambda id_: (-scores[id_], id_))
        negatives = [id_ for id_ in ranked if vectors[id_][1] != anchor_label]
        for positive in [id_ for id_ in ranked if vectors[id_][1] == anchor_label][
            :n_positives
        ]:
            hard_negatives = [
                id_
                for id_ in negatives
                if min_share * scores[positive] <= scores[id_] <= scores[positive]
            ]
            for rank, negative in enumerate(hard_negatives[:n_negatives], start=1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def collect_mined_triplets(spark, rows, is_anchor=None, **options):
    embeddings_df = with_conflicting_columns(
        create_local_df(spark, rows, EMBEDDING_SCHEMA)
    ).withColumn("vector", lit(0))
    anchor_filter = lit(True) if is_anchor is None else is_anchor
    return sorted(
        map(
            tuple,
            mine_hard_negatives(embeddings_df, anchor_filter, **options).collect(),
        )
    )


@pytest.mark.parametrize(
    ("largest", "n_fields"), [(1, 10), (60, 3), (5000, 2), (10**8, 1)]
)
def test_packed_dot_products_are_exact_at_every_field_width(largest, n_fields):
    rng = np.random.default_rng(largest)
    extremes = np.array([[largest] * 16, [-largest] * 16, [0] * 16])
    vectors, queries = (
        np.vstack([extremes, rng.integers(-largest, largest + 1, (n, 16))])
        for n in (50, 9)
    )
    packed = PackedVectors(vectors, 4 * largest)
    assert len(packed.shifts) == n_fields and len(packed.words) == math.ceil(
        53 / n_fields
    )
    assert (
        packed.products(queries).tolist()
        == (queries.astype(object) @ vectors.T.astype(object)).tolist()
    )


def test_matches_brute_force_with_many_tiles_ties_and_label_skew(
    spark, nothing_is_small
):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (400, 4)) / 256
    labels = rng.choice(4, 400, p=[0.7, 0.2, 0.095, 0.005])
    rows = [
        (id_ - 30, vector.tolist(), int(label))
        for id_, (vector, label) in enumerate(zip(vectors, labels))
    ]
    options = {
        "n_positives": 3,
        "n_negatives": 7,
        "min_share": Fraction(2, 3),
        "block_components": 100,
    }
    expected = reference_triplets(rows, lambda id_: id_ % 9 == 0, 3, 7, Fraction(2, 3))
    assert (
        len(expected) > 300
        and collect_mined_triplets(spark, rows, col("vec_id") % 9 == 0, **options)
        == expected
    )


def test_score_range_is_inclusive_and_empty_for_scores_below_zero(spark):
    scores = {1: (0, 101), 2: (0, 0), 3: (0, -5)}
    scores |= {4: (1, 102), 5: (1, 101), 6: (1, 81), 7: (1, 80), 8: (1, 0), 9: (1, -5)}
    rows = [
        (0, [1 / 256], 0),
        *((id_, [score / 256], label) for id_, (label, score) in scores.items()),
    ]
    actual = collect_mined_triplets(spark, rows, col("vec_id") == 0)
    assert actual == [(0, 1, 1, 5, 101, 101), (0, 1, 2, 6, 101, 81), (0, 2, 1, 8, 0, 0)]


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (1, [1.0, 0.5], 0),
        (2, [1.0, 0.4, 9.0], 0),
        (3, [1.0], 1),
        (4, [], 1),
        (5, [0.0, 0.0], 0),
    ]
    invalid_rows = [
        (6, None, 1),
        (7, [1.0, None], 1),
        (8, [math.nan, 0.0], 1),
        (9, [1.0, -math.inf], 1),
        (10, [1.0], None),
    ]
    duplicate_or_null_id_rows = [
        valid_rows[0],
        valid_rows[2],
        (2, [1.0, 0.4], 1),
        (None, [1.0, 0.3], 1),
    ]
    expected = reference_triplets(valid_rows, lambda id_: True)
    assert (
        expected
        and collect_mined_triplets(
            spark, valid_rows + invalid_rows + duplicate_or_null_id_rows
        )
        == expected
    )


def test_empty_input_returns_no_triplets_and_oversized_norm_raises(spark):
    assert collect_mined_triplets(spark, []) == []
    with pytest.raises(ValueError, match="too long"):
        collect_mined_triplets(spark, [(1, [1e30], 0)])


def test_job_matches_brute_force_on_sample_data(spark, medium_data):
    table = read_input(medium_data, "embeddings")
    rows = [
        (row["vec_id"], row["embedding"], row["label"]) for row in table.to_pylist()
    ]
    expected = reference_triplets(rows, lambda id_: id_ % 10 == 0)
    assert (
        expected
        and sorted(map(tuple, jobs.hard_negatives(spark, medium_data, 10).collect()))
        == expected
    )
