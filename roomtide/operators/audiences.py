"""Build lookalike campaign audiences: guests who have not used a service but are similar to guests who have.

This is a threshold similarity join between ``seekers`` (the query side) and ``users`` (the indexed side). Taste
vectors are dense, so a fixed fraction of all pairs is linked, i.e. meets the threshold. Links are therefore only
counted within tasks and are never materialized as rows.

1. Bookings with the same unit vector and services are deduplicated into a bucket (the ``spot`` column).
2. Buckets are sorted by services and split into user blocks (``page``), and hashed into seeker blocks (``party``).
   Each pair of a seeker block and a user block forms a tile of bounded size.
3. Each tile indexes its user block as small bounding boxes of similar buckets. A seeker prunes every box that is
   out of range, or whose users have no service that it lacks, and is compared with all users in the few that remain.

There are no false positives or false negatives. The cost grows with the number of linked pairs of distinct buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    rint,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from roomtide.functions.numeric import TOLERANCE, sum_columns
from roomtide.operators.numbering import number_rows
from roomtide.operators.services import SERVICES
from roomtide.operators.taste import N_FACTORS
from roomtide.sources.scratch import materialize
from roomtide.validation import require_range

MIN_SIMILARITY = 0.9
MIN_RECALL = 0.9

# Upper bound on float32 cosine error. Pairs up to this far below the threshold still count as links.
_SIMILARITY_TOLERANCE = 4.5e-7
# Slack added to the cosine pruning bounds, well above their rounding error.
_SEARCH_TOLERANCE = 1e-4
_BUCKET_WIDTH = 1e-8
_TILE_ROWS = 1_000_000
_SEEKERS_PER_STEP = 1 << 17
_PAIRS_PER_STEP = 1 << 17
# Keeps the per-box link count within a uint8.
_MAX_USERS_PER_BOX = 255
_LINK_COUNT_SCHEMA = "spot_id bigint, service_no int, n_links bigint, lookalike_id bigint, similarity double"


def _vector_components(col_name: str) -> list[Column]:
    return [col(col_name)[i] for i in range(N_FACTORS)]


def _to_matrix(table: pa.Table, col_name: str) -> np.ndarray:
    return np.asarray(pc.list_flatten(table[col_name])).reshape(-1, N_FACTORS)


def _bucket_key(width: float) -> Column:
    return struct(
        "uses",
        array(
            *(
                rint(component / width).cast("long")
                for component in _vector_components("vector")
            )
        ).alias("cell"),
    )


def _normalise_and_bucket(guests: DataFrame) -> DataFrame:
    with_norm_df = guests.withColumn(
        "length",
        sqrt(
            sum_columns(
                component * component for component in _vector_components("vector")
            )
        ),
    )
    unit_vector = array(
        *(component / col("length") for component in _vector_components("vector"))
    ).alias("vector")
    normalised_df = with_norm_df.filter(col("length") >= TOLERANCE).select(
        "booking_id", "uses", unit_vector
    )
    return normalised_df.withColumn("spot", _bucket_key(_BUCKET_WIDTH))


class _BoundingBox(NamedTuple):
    """A bounding box around buckets with the same services, aligned with their principal ``axes``."""

    uses: int
    ids: np.ndarray
    heads: np.ndarray
    points: np.ndarray
    axes: np.ndarray
    middle: np.ndarray
    half_widths: np.ndarray

    @classmethod
    def around(
        cls,
        service_mask: int,
        ids: np.ndarray,
        booking_counts: np.ndarray,
        points: np.ndarray,
    ) -> _BoundingBox:
        axes = np.linalg.eigh(points.T @ points).eigenvectors.T[::-1]
        axes = axes * np.copysign(1, axes @ points.sum(axis=0))[:, None]
        projections = axes @ points.T
        low = projections.min(axis=1)
        high = projections.max(axis=1)
        return cls(
            service_mask,
            ids,
            booking_counts,
            points,
            *map(np.float32, (axes, (low + high) / 2, (high - low) / 2)),
        )

    def within_reach(self, seekers: np.ndarray, min_similarity: float) -> np.ndarray:
        """Return the indices of seekers that may have a link in this box, pruning by cone and then by box bounds."""
        max_angle = np.arccos(
            np.clip(self.middle[0] - self.half_widths[0] - _SEARCH_TOLERANCE, -1, 1)
        ) + np.arccos(min_similarity)
        candidates = np.flatnonzero(
            seekers @ self.axes[0]
            >= np.float32(np.cos(min(max_angle, np.pi)) - _SEARCH_TOLERANCE)
        )
        projections = self.axes @ seekers.take(candidates, axis=0).T
        corner_bound = self.middle @ projections + self.half_widths @ np.abs(
            projections
        )
        # Users of few services span a low-dimensional subspace, and a seeker's norm within it bounds the cosine.
        subspace_mask = np.float32(
            np.abs(self.middle) + self.half_widths > _SEARCH_TOLERANCE / N_FACTORS
        )
        return candidates[
            np.minimum(
                corner_bound, np.sqrt(subspace_mask @ (projections * projections))
            )
            >= min_similarity - _SEARCH_TOLERANCE
        ]

    def links(
        self, seekers: np.ndarray, min_similarity: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each seeker's number of linked users in this box and its maximum float32 cosine."""
        counts = np.empty(len(seekers), np.int64)
        max_cosines = np.empty(len(seekers), np.float32)
        points = np.float32(self.points)
        multi_booking_indices = np.flatnonzero(self.heads > 1)
        chunk_size = _PAIRS_PER_STEP // len(points)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(seekers), chunk_size)
        ):
            cosines = points @ seekers[chunk].T
            is_linked = cosines >= min_similarity - _SIMILARITY_TOLERANCE
            counts[chunk] = is_linked.view(np.uint8).sum(axis=0, dtype=np.uint8)
            if len(multi_booking_indices):
                counts[chunk] += (
                    (self.heads[multi_booking_indices] - 1.0)
                    @ is_linked[multi_booking_indices]
                ).astype(np.int64)
            max_cosines[chunk] = cosines.max(axis=0)
        return counts, max_cosines

    def nearest(self, seekers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ID and cosine similarity of each seeker's nearest bucket in this box."""
        chunks = np.array_split(
            seekers, len(seekers) * len(self.ids) // _PAIRS_PER_STEP + 1
        )
        nearest_indices = np.concatenate(
            [(chunk @ self.points.T).argmax(axis=1) for chunk in chunks]
        )
        return self.ids[nearest_indices], np.einsum(
            "ij,ij->i", seekers, self.points.take(nearest_indices, axis=0)
        )


def _build_bounding_boxes(users: pa.Table) -> Iterator[list[_BoundingBox]]:
    """Group users by service set and recursively bisect each group along its principal axis into small boxes."""
    points, (ids, booking_counts, service_masks) = _to_matrix(users, "vector"), (
        users[name].to_numpy() for name in ("spot_id", "n", "uses")
    )

    def split_into_boxes(indices: np.ndarray) -> list[_BoundingBox]:
        group_points = points[indices]
        if len(indices) <= _MAX_USERS_PER_BOX:
            return [
                _BoundingBox.around(
                    int(service_masks[indices[0]]),
                    ids[indices],
                    booking_counts[indices],
                    group_points,
                )
            ]
        sorted_indices = indices[
            np.argsort(
                group_points
                @ np.linalg.eigh(np.cov(group_points.T)).eigenvectors[:, -1]
            )
        ]
        n_boxes = -(-len(indices) // _MAX_USERS_PER_BOX)
        split_idx = len(indices) * (n_boxes // 2) // n_boxes
        return split_into_boxes(sorted_indices[:split_idx]) + split_into_boxes(
            sorted_indices[split_idx:]
        )

    service_order = np.lexsort([ids, service_masks])
    return map(
        split_into_boxes,
        np.split(
            service_order, np.flatnonzero(np.diff(service_masks[service_order])) + 1
        ),
    )


def _search_boxes(
    boxes: list[_BoundingBox],
    seekers_f64: np.ndarray,
    seekers_f32: np.ndarray,
    min_similarity: float,
) -> tuple[np.ndarray, ...]:
    """Return the indices, link counts, nearest user IDs and cosines of the seekers with links in these boxes."""
    n_links = np.zeros(len(seekers_f64), np.int64)
    max_cosines = np.full(len(seekers_f64), -1, np.float32)
    box_candidates = []
    for box in boxes:
        candidates = box.within_reach(seekers_f32, min_similarity)
        counts, cosines = box.links(
            seekers_f32.take(candidates, axis=0), min_similarity
        )
        n_links[candidates] += counts
        may_be_nearest = (counts > 0) & (
            cosines >= max_cosines[candidates] - 2 * _SIMILARITY_TOLERANCE
        )
        candidates = candidates[may_be_nearest]
        cosines = cosines[may_be_nearest]
        max_cosines[candidates] = np.maximum(max_cosines[candidates], cosines)
        box_candidates.append((box, candidates, cosines))
    nearest_ids = np.zeros(len(seekers_f64), np.int64)
    similarity = np.full(len(seekers_f64), -np.inf)
    for box, candidates, cosines in box_candidates:
        candidates = candidates[
            cosines >= max_cosines[candidates] - 2 * _SIMILARITY_TOLERANCE
        ]
        ids, cosines = box.nearest(seekers_f64.take(candidates, axis=0))
        is_closer = cosines > similarity[candidates]
        nearest_ids[candidates[is_closer]], similarity[candidates[is_closer]] = (
            ids[is_closer],
            cosines[is_closer],
        )
    linked_indices = np.flatnonzero(n_links)
    return (
        linked_indices,
        n_links[linked_indices],
        nearest_ids[linked_indices],
        similarity[linked_indices],
    )


def _count_tile_links(
    min_similarity: float, seekers: pa.Table, users: pa.Table
) -> pa.Table:
    """Count the links and find the nearest user in one tile, per seeker bucket and service it does not use."""
    if not (len(seekers) and len(users)):
        return pa.table({})
    box_groups = [
        (
            _BoundingBox.around(
                boxes[0].uses, *map(np.concatenate, zip(*(box[1:4] for box in boxes)))
            ),
            boxes,
        )
        for boxes in _build_bounding_boxes(users)
    ]
    results = []
    for batch in seekers.sort_by("uses").combine_chunks().to_batches(_SEEKERS_PER_STEP):
        seekers_f64 = _to_matrix(batch, "vector")
        unused_services = ~batch["uses"].to_numpy()
        seekers_f32 = np.float32(seekers_f64)
        similarity = np.full((len(SERVICES), len(batch)), -np.inf)
        n_links, nearest_ids = np.zeros((2, *similarity.shape), np.int64)
        for parent_box, boxes in box_groups:
            candidates = parent_box.within_reach(seekers_f32, min_similarity)
            candidates = candidates[unused_services[candidates] & parent_box.uses != 0]
            linked_indices, counts, ids, cosines = _search_boxes(
                boxes,
                seekers_f64.take(candidates, 0),
                seekers_f32.take(candidates, 0),
                min_similarity,
            )
            candidates = candidates[linked_indices]
            for service_no in np.flatnonzero(
                parent_box.uses >> np.arange(len(SERVICES)) & 1
            ):
                n_links[service_no][candidates] += counts
                is_closer = cosines > similarity[service_no][candidates]
                (
                    nearest_ids[service_no][candidates[is_closer]],
                    similarity[service_no][candidates[is_closer]],
                ) = (ids[is_closer], cosines[is_closer])
        matches = service_nos, seeker_indices = np.nonzero(
            n_links * (unused_services >> np.arange(len(SERVICES))[:, None] & 1)
        )
        result_columns = {
            "spot_id": batch["spot_id"].take(seeker_indices),
            "service_no": service_nos.astype(np.int32),
            "n_links": n_links[matches],
            "lookalike_id": nearest_ids[matches],
            "similarity": np.minimum(similarity[matches], 1),
        }
        results.append(pa.table(result_columns))
    return pa.concat_tables(results)


def _count_links(buckets_df: DataFrame, min_similarity: float) -> DataFrame:
    n_user_blocks = buckets_df.count() // _TILE_ROWS + 1
    parallelism = buckets_df.sparkSession.sparkContext.defaultParallelism
    block_counts = {"party": max(n_user_blocks, parallelism), "page": n_user_blocks}

    def group_by_tile(df: DataFrame, replication_col: str) -> GroupedData:
        replicated_df = df.withColumn(
            replication_col,
            explode(sequence(lit(0), lit(block_counts[replication_col] - 1))),
        )
        tile_id = (col("page") * block_counts["party"] + col("party")).cast("int")
        partitioned_df = (
            replicated_df.withColumn("tile", tile_id)
            .drop(*block_counts)
            .repartitionById(n_user_blocks * block_counts["party"], "tile")
        )
        return partitioned_df.groupBy("tile")

    seekers = buckets_df.select(
        "spot_id",
        "uses",
        "vector",
        pmod(xxhash64("spot_id"), block_counts["party"]).alias("party"),
    )
    users = number_rows(
        buckets_df.drop("spot"), [col("uses"), col("vector")[0], col("spot_id")], "no"
    )
    user_blocks_df = users.withColumn("page", expr(f"(no - 1) div {_TILE_ROWS}")).drop(
        "no"
    )
    nearest = F.max(struct("similarity", "lookalike_id"))
    return (
        group_by_tile(seekers, "page")
        .cogroup(group_by_tile(user_blocks_df, "party"))
        .applyInArrow(partial(_count_tile_links, min_similarity), _LINK_COUNT_SCHEMA)
        .groupBy("spot_id", "service_no")
        .agg(F.sum("n_links").alias("n_links"), nearest.alias("nearest"))
        .select("spot_id", "service_no", "n_links", "nearest.*")
    )


def audiences(
    guests: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Return, per ``service``, the bookings that do not use it but are linked to bookings that do.

    ``guests`` must have ``booking_id``, ``vector`` and ``uses``, a bitmask in which bit n marks the n-th service. Two
    bookings are linked if their cosine similarity is at least ``min_similarity``; zero vectors are never linked. Each
    output row holds the number of linked users (``n_links``), the nearest one (``lookalike_id``) and its
    ``similarity``. The search finds all qualifying rows and links, so any ``min_recall`` is met.
    """
    require_range("min_similarity", min_similarity, 0, 0.9999)
    require_range("min_recall", min_recall, 0, 1)
    bucketed_df = materialize(_normalise_and_bucket(materialize(guests)))
    buckets_df = materialize(
        bucketed_df.groupBy("spot", "uses").agg(
            F.min("booking_id").alias("spot_id"),
            count("*").alias("n"),
            array(*map(F.min, _vector_components("vector"))).alias("vector"),
        )
    )
    booking_buckets_df = materialize(
        bucketed_df.join(buckets_df.select("spot_id", "spot"), "spot").select(
            "booking_id", "spot_id"
        )
    )
    service = lit(list(SERVICES))[col("service_no")].alias("service")
    # Materialize both sides so that Spark can split a skewed join key, i.e. a bucket with a large share of the bookings.
    audience_df = booking_buckets_df.join(
        materialize(_count_links(buckets_df, min_similarity)), "spot_id"
    )
    return audience_df.select(
        service, "booking_id", "n_links", "lookalike_id", "similarity"
    )
