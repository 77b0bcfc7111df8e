"""Exact hard negative mining for contrastive training, using Kronecker-packed inner products.

Vectors are quantized by rounding down to integers. The same component of several candidates is biased to be
non-negative and packed into separate bit fields of one 64-bit word. A single multiplication by the anchor's
component then covers them all, and after summing over components each field holds a candidate's exact score.

Anchors and candidates are hash-partitioned into blocks by id, never by label, and each pair of blocks (a tile)
is scored in one task of bounded size. A task emits only its top-k candidates, so the full cross join is never
materialized as rows.
"""

from __future__ import annotations

from fractions import Fraction
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from roomtide.llm.arrays import flatten_list_array
from roomtide.llm.staging import stage
from roomtide.operators.grouping import top_n_per_group, repartition_by_key
from roomtide.validation import require_range

QUANTIZATION_SCALE = 256
# A negative is hard if it scores at least this fraction of the positive's score, without exceeding that score.
MIN_SCORE_RATIO = Fraction(4, 5)
# Approximate number of vector components per block of anchors or candidates.
BLOCK_COMPONENTS = 1 << 21

_WORD_BITS = 64
# Exclusive bound on a score's absolute value, so its negation can be the sentinel for excluded candidates.
_SCORE_LIMIT = 1 << 62
_SCORES_PER_STEP = 1 << 18
_CANDIDATE_SCHEMA = "anchor_id long, band int, vec_id long, score long"


def _norm_upper_bound(vectors: np.ndarray) -> int:
    return isqrt(int((vectors * vectors).sum(axis=1).max(initial=0))) + 1


class PackedVectors:
    """Integer vectors, bit-packed for inner products with any query whose norm is at most ``max_query_norm``."""

    def __init__(self, vectors: np.ndarray, max_query_norm: int):
        self.n_vectors, dim = vectors.shape
        # Scores are bounded by the product of the norms, so adding that offset makes them fit an unsigned field.
        self.offset = _norm_upper_bound(vectors) * max_query_norm
        field_bits = (2 * self.offset).bit_length()
        self.shifts = np.arange(_WORD_BITS // field_bits, dtype=np.uint64) * np.uint64(
            field_bits
        )
        self.field_mask = np.uint64((1 << field_bits) - 1)
        self.bias = -int(vectors.min(initial=0))

        n_words = -(-self.n_vectors // len(self.shifts))
        padded = np.pad(
            vectors, [(0, n_words * len(self.shifts) - self.n_vectors), (0, 0)]
        )
        fields = (
            (padded + self.bias)
            .astype(np.uint64)
            .reshape(n_words, len(self.shifts), dim)
        )
        self.words = (fields << self.shifts[:, None]).sum(axis=1)

    def products(self, queries: np.ndarray) -> np.ndarray:
        """Return the exact inner products, with one row per query and one column per packed vector.

        Intermediate sums may borrow across fields. This cancels out once the bias is subtracted, because all
        arithmetic is modulo 2**64 and each final value fits in its field.
        """
        sums = queries.astype(np.uint64) @ self.words.T
        field_units = (np.uint64(1) << self.shifts).sum()
        sums += (
            (self.offset - self.bias * queries.sum(axis=1)).astype(np.uint64)
            * field_units
        )[:, None]
        fields = (sums[:, :, None] >> self.shifts) & self.field_mask
        return (
            fields.view(np.int64).reshape(len(queries), -1)[:, : self.n_vectors]
            - self.offset
        )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        flatten_list_array(vectors)
    )
    return matrix


def _search_tile(
    same_label: bool, limit: int, anchors: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return the tile's top ``limit`` candidates for each anchor and score band."""
    if not (len(anchors) and len(candidates)):
        return pa.table({})
    candidates = candidates.sort_by("vec_id")
    dim = max(
        pc.max(pc.list_value_length(side["vector"])).as_py()
        for side in (anchors, candidates)
    )
    queries = _to_matrix(anchors["vector"], dim)
    packed = PackedVectors(
        _to_matrix(candidates["vector"], dim), _norm_upper_bound(queries)
    )
    labels = pc.unique(candidates["label"])
    anchor_label, label = (
        pc.index_in(side["label"], labels).fill_null(-1).to_numpy()
        for side in (anchors, candidates)
    )
    anchor_id = anchors["vec_id"].to_numpy()
    vec_id = candidates["vec_id"].to_numpy()
    results = []

    batch_size = max(_SCORES_PER_STEP // len(candidates), 1)
    for start in range(0, len(anchors), batch_size):
        batch = slice(start, start + batch_size)
        eligible = ((anchor_label[batch, None] == label) == same_label) & (
            anchor_id[batch, None] != vec_id
        )
        bands = anchors["bands"][batch].combine_chunks()
        anchor_idx, (band, low, high) = bands.value_parent_indices().to_numpy(), map(
            np.asarray, bands.flatten().flatten()
        )
        scores = np.where(eligible, packed.products(queries[batch]), -_SCORE_LIMIT)[
            anchor_idx
        ]
        scores[scores > high[:, None]] = -_SCORE_LIMIT
        for _ in range(min(limit, len(candidates))):
            # argmax returns the first maximum, so ties go to the smallest id.
            best = np.arange(len(scores)), scores.argmax(axis=1)
            key_cols = {
                "anchor_id": anchor_id[batch][anchor_idx],
                "band": band,
                "vec_id": vec_id[best[1]],
            }
            results.append(
                pa.table({**key_cols, "score": scores[best]}).filter(
                    scores[best] >= low
                )
            )
            scores[best] = -_SCORE_LIMIT
    return pa.concat_tables(results).combine_chunks()


class _TiledSearch(NamedTuple):
    anchor_blocks: int
    candidate_blocks: int

    @classmethod
    def of(cls, vectors: DataFrame, block_components: int) -> _TiledSearch:
        size = F.size("vector") + 1
        squared_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        total_size, anchor_size, max_squared_norm = vectors.agg(
            F.sum(size), F.sum(when(col("is_anchor"), size)), F.max(squared_norm)
        ).first()
        if (max_squared_norm or 0) > _SCORE_LIMIT / 2:
            raise ValueError(
                "some vectors are too long for 64-bit scores; normalise them or lower the scale"
            )
        anchor_blocks = (anchor_size or 0) // block_components + 1
        cores = vectors.sparkSession.sparkContext.defaultParallelism
        return cls(
            anchor_blocks,
            max((total_size or 0) // block_components + 1, 2 * cores // anchor_blocks),
        )

    def search(
        self, anchors: DataFrame, candidates: DataFrame, same_label: bool, limit: int
    ) -> DataFrame:
        """Return the global top ``limit`` candidates, with ``rank_no``, for each of the anchors' ``bands``."""

        def group_by_tile(
            df: DataFrame, hash_col: str, explode_col: str
        ) -> GroupedData:
            n_blocks = {
                "anchor_block": self.anchor_blocks,
                "candidate_block": self.candidate_blocks,
            }
            replicated = df.withColumn(
                hash_col, pmod(xxhash64("vec_id"), n_blocks[hash_col]).cast("int")
            ).withColumn(
                explode_col, explode(sequence(lit(0), lit(n_blocks[explode_col] - 1)))
            )
            # Both sides derive from the same DataFrame; re-alias the columns to avoid self-join ambiguity.
            return repartition_by_key(
                replicated.toDF(*replicated.columns), *n_blocks
            ).groupBy(*n_blocks)

        anchor_tiles = group_by_tile(
            anchors.select("vec_id", "label", "vector", "bands"),
            "anchor_block",
            "candidate_block",
        )
        candidate_tiles = group_by_tile(
            candidates.select("vec_id", "label", "vector"),
            "candidate_block",
            "anchor_block",
        )
        tile_results = anchor_tiles.cogroup(candidate_tiles).applyInArrow(
            lambda left, right: _search_tile(same_label, limit, left, right),
            _CANDIDATE_SCHEMA,
        )
        return top_n_per_group(
            tile_results, ["anchor_id", "band"], [desc("score"), "vec_id"], limit
        )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    def quantize(value: Column) -> Column:
        return floor(
            greatest(least(value.cast("double") * scale, lit(2.0**62)), lit(-(2.0**62)))
        )

    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    quantized = embeddings.filter(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    ).select(
        col("vec_id").cast("long"),
        "label",
        transform("embedding", quantize).alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    return top_n_per_group(
        quantized, ["vec_id"], ["label", "vector", desc("is_anchor")], 1
    ).drop("rank_no")


def _ceil_fraction_of_score(score: Column, fraction: Fraction) -> Column:
    """Return ``ceil(score * fraction)`` using exact integer arithmetic that cannot overflow."""
    numerator = score.cast("decimal(19, 0)") * fraction.numerator
    return call_function(
        "div",
        numerator + pmod(-numerator, fraction.denominator),
        lit(fraction.denominator),
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_share: Fraction = MIN_SCORE_RATIO,
    scale: int = QUANTIZATION_SCALE,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return triplets of ``anchor_id``, ``positive_id`` and ``negative_id``, with ``rank`` (1-based) and both scores.

    Each component x is quantized to floor(scale * x), and a row's score is its inner product with the anchor. Rows
    are ranked by descending score, then ascending ``vec_id``. An anchor's positives are the top-ranked other rows
    with the same ``label``. A positive's negatives are the top-ranked rows with a different label that score from
    ``min_share`` times its score up to its full score, so a positive with a score below zero has none.

    Rows are dropped if the id, label or ``embedding`` is null, or if a component is null or not finite. Rows are
    deduplicated by id, keeping the smallest label and vector. Shorter or empty vectors are zero-padded, other
    columns are ignored, and empty input returns an empty result. Raises ``ValueError`` if a vector's norm is so
    large that scores could overflow 64 bits.
    """
    require_range("n_positives", n_positives, 1, 1000)
    require_range("n_negatives", n_negatives, 1, 1000)
    require_range("min_share", min_share, 0, 1)
    vectors = stage(_quantize_embeddings(embeddings, is_anchor, scale))
    tiling = _TiledSearch.of(vectors, block_components)
    anchors = vectors.filter("is_anchor")

    def build_band(band_id: Column, low: Column, high: Column) -> Column:
        return struct(band_id.alias("band"), low.alias("low"), high.alias("high"))

    full_range = array(build_band(lit(0), lit(1 - _SCORE_LIMIT), lit(_SCORE_LIMIT)))
    positives = stage(
        tiling.search(
            anchors.withColumn("bands", full_range), vectors, True, n_positives
        ).selectExpr(
            "anchor_id",
            "rank_no AS band",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )
    score = col("positive_score")
    bands = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        collect_list(
            build_band(col("band"), _ceil_fraction_of_score(score, min_share), score)
        ).alias("bands")
    )
    negatives = tiling.search(
        anchors.join(bands, "vec_id"), vectors, False, n_negatives
    )
    renamed = negatives.withColumnsRenamed(
        {"rank_no": "rank", "vec_id": "negative_id", "score": "negative_score"}
    )
    return renamed.join(positives, ["anchor_id", "band"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
