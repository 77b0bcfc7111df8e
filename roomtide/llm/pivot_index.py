"""Near-duplicate embedding detection with a pivot-permutation index (Chavez et al., 2008; Tellez et al., 2013).

Similar vectors rank reference points (pivots) similarly. A vector's signature lists its nearest pivots in order,
and the vector is added to the posting lists of the first few. Two vectors in a list are a candidate pair if their
signatures share enough pivots, and are linked if their exact cosine similarity meets the threshold. There are
therefore no false positives, but a true link may rarely be missed. ``EXACT_CONFIG`` guarantees full recall.

Embeddings are often crowded into a narrow cone, where linked vectors are barely closer than random pairs. In that
case the index uses more pivots, centres them on the sample mean, and tunes the signature length on trial pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    xxhash64,
)

from roomtide.llm.arrays import to_list_array, flatten_list_array
from roomtide.llm.components import (
    connected_components,
    min_node_per_group,
    find_component_roots,
)
from roomtide.llm.staging import stage
from roomtide.llm.tiles import compare_within_buckets
from roomtide.operators.grouping import top_n_per_group
from roomtide.validation import require_range

MIN_COSINE = 0.98

_VECTORS_PER_STEP = 128
# Data is crowded if more than this fraction of sampled vectors are near an earlier one but not linked to it.
_MAX_CROWDED_FRACTION = 0.2
# On crowded data, the index must reach this recall on this many trial pairs placed at the similarity threshold.
_TRIAL_RECALL = 0.95
_TRIAL_PAIRS = 400
_MAX_POSTED_PIVOTS = 64


class IndexConfig(NamedTuple):
    """Index size and candidate filtering settings. The defaults suit cosine thresholds of about 0.95 and above."""

    signature_pivots: int = 16
    posted_pivots: int = 8
    min_shared_pivots: int = 4
    # Limits on the pivot sample: the number of vectors and the total number of vector components.
    max_pivots: int = 32_768
    max_pivot_components: int = 1 << 23
    block_rows: int = 256


# One pivot gives one posting list, so all vectors with the same label are compared in bounded tiles (quadratic cost).
EXACT_CONFIG = IndexConfig(
    signature_pivots=1,
    posted_pivots=1,
    min_shared_pivots=1,
    max_pivots=1,
    block_rows=1024,
)


class Pivots(NamedTuple):
    """Reference points, stored as directions relative to ``origin``."""

    origin: np.ndarray
    directions: np.ndarray

    def signatures(self, unit_vectors: np.ndarray, length: int) -> np.ndarray:
        length = min(length, len(self.directions))
        distances = (self.origin - unit_vectors) @ self.directions.T
        nearest = np.argpartition(distances, length - 1, axis=1)[:, :length]
        return np.take_along_axis(
            nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
        )


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalise vectors of equal dimension in double precision, avoiding overflow."""
    rows = flatten_list_array(vectors).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pad_or_truncate(vectors: pa.Array, dim: int) -> np.ndarray:
    """Normalise vectors of any dimension, then pad or truncate to the pivot dimension. Used only for signatures."""
    sizes = pc.list_value_length(vectors).to_numpy()
    rows = np.zeros((len(vectors), dim))
    for size in np.unique(sizes):
        rows[sizes == size, :size] = _to_unit_vectors(vectors.filter(sizes == size))[
            :, :dim
        ]
    return rows


def _max_cosine_to_previous(unit_vectors: np.ndarray) -> np.ndarray:
    """Return each unit vector's maximum cosine similarity to any preceding vector."""
    max_cosines = np.empty(len(unit_vectors))
    for start in range(0, len(unit_vectors), _VECTORS_PER_STEP):
        stop = start + _VECTORS_PER_STEP
        cosines = unit_vectors[start:stop] @ unit_vectors[:stop].T
        max_cosines[start:stop] = cosines.max(
            axis=1, initial=-np.inf, where=np.tri(*cosines.shape, start - 1, bool)
        )
    return max_cosines


def _tune_index_config(
    pivots: Pivots, probes: np.ndarray, min_cosine: float, shape: IndexConfig
) -> IndexConfig | None:
    """Return the config with signatures long enough to reach the target recall on trial pairs, or None if unreachable.

    Each probe is paired with a synthetic vector at the threshold angle, towards the nearest probe beyond that angle.
    """
    cosines = probes @ probes.T
    neighbours = probes[np.where(cosines < min_cosine, cosines, -1).argmax(axis=1)]
    orthogonal = neighbours - (neighbours * probes).sum(axis=1, keepdims=True) * probes
    partners = min_cosine * probes + np.sqrt(1 - min_cosine**2) * _normalize_rows(
        orthogonal
    )
    probe_sigs, partner_sigs = (
        pivots.signatures(rows, 2 * _MAX_POSTED_PIVOTS) for rows in (probes, partners)
    )
    matches = probe_sigs[:, :, None] == partner_sigs[:, None, :]
    for n_posted in range(shape.posted_pivots, _MAX_POSTED_PIVOTS + 1):
        length = max(shape.signature_pivots, 2 * n_posted)
        has_min_overlap = matches[:, :length, :length].sum(axis=(1, 2)) >= min(
            shape.min_shared_pivots, probe_sigs.shape[1]
        )
        if (
            np.mean(has_min_overlap & matches[:, :n_posted, :n_posted].any(axis=(1, 2)))
            >= _TRIAL_RECALL
        ):
            return shape._replace(signature_pivots=length, posted_pivots=n_posted)
    return None


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def choose_pivots(
    vectors: DataFrame, min_cosine: float, shape: IndexConfig
) -> tuple[Pivots, IndexConfig]:
    """Return pivots and a matching config, using a deterministic sample that grows with the distinct vector count.

    A sampled vector is skipped if an earlier one lies within twice the threshold angle. Otherwise a large cluster
    of near-duplicates would get many pivots, and its members would be spread randomly across them. On crowded data
    this rule would leave too few pivots, so only vectors linked to an earlier one are skipped.
    """
    n_vectors, dim = vectors.agg(
        count("*"), coalesce(F.max(F.size("embedding")), lit(1))
    ).first()

    def sample_vectors(target_size: int) -> np.ndarray:
        size = max(
            min(target_size, shape.max_pivots, shape.max_pivot_components // dim), 1
        )
        sample = (
            vectors.orderBy(xxhash64("node"), "node")
            .limit(size)
            .select("embedding")
            .toArrow()
        )
        return _pad_or_truncate(sample["embedding"].combine_chunks(), dim)

    initial_sample = sample_vectors(shape.posted_pivots * isqrt(n_vectors))
    max_cosines = _max_cosine_to_previous(initial_sample)
    is_separated = max_cosines < 2 * min_cosine**2 - 1
    if np.count_nonzero(
        ~is_separated & (max_cosines < min_cosine)
    ) > _MAX_CROWDED_FRACTION * len(initial_sample):
        large_sample = sample_vectors(int(2 * n_vectors**0.75) + _TRIAL_PAIRS)
        probes, candidates = np.split(
            large_sample, [min(_TRIAL_PAIRS, len(large_sample) // 2)]
        )
        centroid = large_sample.mean(axis=0)
        pivots = Pivots(
            centroid,
            _normalize_rows(
                candidates[_max_cosine_to_previous(candidates) < min_cosine] - centroid
            ),
        )
        if tuned_config := _tune_index_config(pivots, probes, min_cosine, shape):
            return pivots, tuned_config
    return Pivots(np.zeros(dim), initial_sample[is_separated]), shape


def _add_signatures(
    pivots: Pivots, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_STEP):
            rows = batch[start : start + _VECTORS_PER_STEP]
            signatures = pivots.signatures(
                _pad_or_truncate(rows["embedding"], len(pivots.origin)), length
            ).astype(np.int32)
            yield rows.append_column(
                "signature",
                to_list_array(signatures.ravel(), [signatures.shape[1]] * len(rows)),
            )


def _candidates(
    signatures: np.ndarray, pivot: int, side: np.ndarray, shape: IndexConfig
) -> np.ndarray:
    """Return a mask of the pairs in a tile that share enough pivots and are not in a lower pivot's posting list."""
    unique_pivots, columns = np.unique(signatures, return_inverse=True)
    ranks = np.full((len(signatures), len(unique_pivots)), shape.signature_pivots)
    np.put_along_axis(
        ranks, columns.reshape(signatures.shape), np.arange(signatures.shape[1]), axis=1
    )
    has_pivot = (ranks < shape.signature_pivots).astype(np.float32)
    lower_postings = (ranks[:, unique_pivots < pivot] < shape.posted_pivots).astype(
        np.float32
    )
    has_min_overlap = has_pivot @ has_pivot.T >= min(
        shape.min_shared_pivots, signatures.shape[1]
    )
    return np.triu(
        has_min_overlap
        & (lower_postings @ lower_postings.T == 0)
        & (side[:, None] == -side),
        1,
    )


def _verify_tiles(
    min_cosine: float, shape: IndexConfig, rows: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Return, per tile, each linked vector's link count and the minimum node id in its connected component."""
    nodes, copies, pivots, side = (
        rows[name].to_numpy() for name in ("node", "copies", "pivot", "side")
    )
    signatures = flatten_list_array(rows["signature"]).reshape(len(rows), -1)
    n_links = np.zeros(len(rows), np.int64)
    min_nodes = nodes.copy()
    for start, stop in pairwise(bounds):
        if stop - start == 1:
            continue
        tile = slice(start, stop)
        linked = _candidates(signatures[tile], pivots[start], side[tile], shape)
        has_candidates = linked.any(axis=1)
        if has_candidates.any():
            vectors = _to_unit_vectors(rows["embedding"][tile])
            linked[has_candidates] &= vectors[has_candidates] @ vectors.T >= min_cosine
            n_links[tile] = (linked | linked.T) @ copies[tile]
            min_nodes[tile] = min_node_per_group(
                nodes[tile], find_component_roots(stop - start, *np.nonzero(linked))
            )
    return pa.record_batch(
        {"node": nodes, "other": min_nodes, "n_links": n_links}
    ).filter(n_links > 0)


def _find_similar_vectors(
    distinct_vectors: DataFrame, min_cosine: float, shape: IndexConfig
) -> DataFrame:
    pivots, shape = choose_pivots(distinct_vectors, min_cosine, shape)
    # Only vectors with the same label and dimension are comparable; each such space is keyed by its minimum node id.
    with_size = distinct_vectors.withColumn("size", F.size("embedding"))
    spaces = stage(with_size.groupBy("label", "size").agg(F.min("node").alias("space")))
    vectors = with_size.join(spaces, ["label", "size"]).select(
        "node", "copies", "space", "embedding"
    )
    with_signatures = vectors.mapInArrow(
        partial(_add_signatures, pivots, shape.signature_pivots),
        f"{vectors.schema.toDDL()}, signature array<int>",
    )
    postings = stage(with_signatures).withColumn(
        "pivot", explode(F.slice("signature", 1, shape.posted_pivots))
    )
    verify = partial(_verify_tiles, min_cosine, shape)
    schema = "node long, other long, n_links long"
    return compare_within_buckets(
        postings, ["space", "pivot"], shape.block_rows, verify, schema
    )


def _is_linkable() -> Column:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    return coalesce(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_valid, lit(False)
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    shape: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return each vector's ``vec_id``, ``n_links``, ``component_id`` (its component's minimum id) and ``kept``.

    Vectors are linked if their ``label`` and dimension match and their cosine similarity is at least ``min_cosine``.
    A vector has no links if its label is null, or if it is null, empty, zero or has a null or non-finite element.
    Rows are deduplicated by id, preferring the greatest linkable embedding. Each row with a null id has no links,
    has a null ``component_id`` and is kept. Exact duplicates are searched only once, and other columns are
    ignored. Empty input gives empty output.
    """
    require_range("min_cosine", min_cosine, 0, 1)
    require_range("posted_pivots", shape.posted_pivots, 1, shape.signature_pivots)
    rows = embeddings.select(
        col("vec_id").cast("long"), "label", "embedding"
    ).withColumn("can_link", _is_linkable())
    dedup_order = [desc(name) for name in ("can_link", "embedding", "label")]
    vectors = stage(
        top_n_per_group(rows.dropna(subset="vec_id"), ["vec_id"], dedup_order, 1)
    )
    linkable = vectors.filter("can_link")
    distinct_vectors = stage(
        linkable.groupBy("label", "embedding").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
    )

    edges = stage(_find_similar_vectors(distinct_vectors, min_cosine, shape))
    components = stage(
        distinct_vectors.join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(edges.select("node", "other")), "node", "left")
        .select(
            "label",
            "embedding",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "node").alias("component_id"),
        )
    )
    unlinkable = (
        vectors.filter("NOT can_link")
        .select("vec_id")
        .union(rows.filter("vec_id IS NULL").select("vec_id"))
    )
    return (
        linkable.join(components, ["label", "embedding"])
        .select("vec_id", "n_links", "component_id")
        .union(
            unlinkable.select(
                "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
            )
        )
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )
