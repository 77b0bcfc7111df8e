"""Approximate nearest neighbour search over booking taste vectors, without an all-pairs comparison.

1. Bookings with nearly identical vectors share a bucket (``spot``). Only k + 1 representatives per bucket enter
   the search, and the remaining bookings use those as their neighbours, so even a vector shared by a third of
   all guests causes no data skew.
2. A k-d tree partitions the space into cells with equal numbers of bookings. Each booking searches its own cell
   first, which gives a lower bound (``floor``) on the similarity of its neighbours.
3. It then probes only the other cells that could beat that bound. Queries to a hot cell are salted (``party``)
   into groups of bounded size, each processed by a separate task.

A candidate is pruned only if it provably cannot improve a similarity by more than ``MAX_SIMILARITY_ERROR``.
The denser the data, the fewer cells a booking probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from roomtide.defaults import SEED
from roomtide.functions.numeric import TOLERANCE, sum_columns, seeded_uniform
from roomtide.operators.grouping import top_n_per_group, repartition_by_key
from roomtide.operators.taste import N_FACTORS
from roomtide.sources.scratch import materialize
from roomtide.validation import require_range

# No returned similarity is more than this below that of the booking's true k-th nearest neighbour.
MAX_SIMILARITY_ERROR = 0.001
_BUCKET_WIDTH = 1e-4
_SEARCH_TOLERANCE = MAX_SIMILARITY_ERROR - _BUCKET_WIDTH * math.sqrt(N_FACTORS)

# A task holds one cell and at most about as many queries. Splits are estimated from a small sample per cell.
_CELL_ROWS, _SAMPLE_PER_CELL = 100_000, 32
# The driver builds at most this many cells, from a sample of bounded size. Executors subdivide them further.
_COARSE_CELLS = 1024
_BLOCK_ROWS, _QUERY_CHUNK = 256, 20_000

_CANDIDATE_SCHEMA = (
    "booking_id bigint, neighbour_ids array<bigint>, similarities array<double>"
)
_SEARCH_PLAN_SCHEMA = (
    "vector array<double>, cell bigint, floor double, visits array<bigint>"
)


class _KdTree(NamedTuple):
    """A k-d tree that splits at the median of the highest-variance axis, with nodes stored in heap order."""

    axes: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, n_leaves: float) -> _KdTree:
        axes, thresholds, leaves = [], [], [points]
        while len(leaves) < n_leaves:
            children = []
            for leaf in leaves:
                axes.append(leaf.var(axis=0).argmax() if len(leaf) else 0)
                thresholds.append(np.median(leaf[:, axes[-1]]) if len(leaf) else 0.0)
                is_right = leaf[:, axes[-1]] > thresholds[-1]
                children += [leaf[~is_right], leaf[is_right]]
            leaves = children
        return cls(np.array(axes, dtype=int), np.array(thresholds))

    def reach(
        self, points: np.ndarray, lower_bounds: np.ndarray | float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) index pairs: each point's own leaf first, then all that could beat its similarity bound."""
        squared_radius = np.broadcast_to(
            2 - 2 * (lower_bounds + _SEARCH_TOLERANCE), len(points)
        )
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), dtype=int)
        sq_dists = np.zeros(points.shape)
        for _ in range(len(self.axes).bit_length()):
            offset = points[point_idx, self.axes[node]] - self.levels[node]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[np.arange(len(point_idx)), self.axes[node]] = offset**2
            crosses_split = far_sq_dists.sum(axis=1) < squared_radius[point_idx]
            node = np.concatenate(
                [
                    2 * node + 1 + (offset > 0),
                    (2 * node + 2 - (offset > 0))[crosses_split],
                ]
            )
            point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
            sq_dists = np.concatenate([sq_dists, far_sq_dists[crosses_split]])
        return point_idx, node

    def reach_beyond(
        self, points: np.ndarray, lower_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the same pairs as ``reach``, excluding each point's own leaf."""
        point_idx, leaf_ids = self.reach(points, lower_bounds)
        return point_idx[len(points) :], leaf_ids[len(points) :]


def _group_by_partition(
    point_idx: np.ndarray, leaf_ids: np.ndarray
) -> dict[int, np.ndarray]:
    order = np.argsort(leaf_ids, kind="stable")
    unique_ids, starts = np.unique(leaf_ids[order], return_index=True)
    return dict(zip(unique_ids, np.split(point_idx[order], starts[1:])))


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(table["vector"])).reshape(-1, N_FACTORS)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


def _split_into_batches(table: pa.Table) -> list[pa.RecordBatch]:
    return table.combine_chunks().to_batches(_QUERY_CHUNK)


class _CellIndex:
    """An index over one cell's bookings, partitioned into small blocks so that a search can prune most of them."""

    def __init__(self, members: pa.Table):
        members = members.sort_by("booking_id")
        self.ids = members["booking_id"].to_numpy()
        self.points = _to_matrix(members)
        self.cuts = _KdTree.of(self.points, len(self.ids) / _BLOCK_ROWS)
        self.blocks = _group_by_partition(*self.cuts.reach(self.points))

    def search(self, queries: pa.RecordBatch, k: int) -> tuple[dict, np.ndarray]:
        """Return each query's ``k`` nearest members with similarity above its ``floor``, and the updated lower bounds."""
        ids = queries["booking_id"].to_numpy()
        points = _to_matrix(queries)
        lower_bounds = queries["floor"].to_numpy()
        top_scores = np.full((len(ids), k), -np.inf)
        top_ids = np.zeros((len(ids), k), dtype=np.int64)

        def scan_blocks(query_idx: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
            for block_id, query_rows in _group_by_partition(
                query_idx, block_ids
            ).items():
                block = self.blocks.get(block_id, [])
                similarity = points[query_rows] @ self.points[block].T
                similarity[ids[query_rows, None] == self.ids[block]] = -np.inf
                merged_scores = np.hstack([top_scores[query_rows], similarity])
                merged_ids = np.hstack(
                    [
                        top_ids[query_rows],
                        np.broadcast_to(self.ids[block], similarity.shape),
                    ]
                )
                top_idx = np.argpartition(merged_scores, -k, axis=1)[:, -k:]
                top_scores[query_rows], top_ids[query_rows] = np.take_along_axis(
                    merged_scores, top_idx, 1
                ), np.take_along_axis(merged_ids, top_idx, 1)
            return np.maximum(lower_bounds, top_scores.min(axis=1))

        own_block_bounds = scan_blocks(*self.cuts.reach(points))
        updated_bounds = scan_blocks(*self.cuts.reach_beyond(points, own_block_bounds))
        mask = top_scores > lower_bounds[:, None]
        candidates = {
            "neighbour_ids": _to_list_array(top_ids[mask], mask.sum(1)),
            "similarities": _to_list_array(top_scores[mask], mask.sum(1)),
        }
        return {"booking_id": ids, **candidates}, updated_bounds


def _assign_cells(points: DataFrame, tree: _KdTree) -> DataFrame:
    def add_cell_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(tree.reach(_to_matrix(batch))[1])
            )

    schema = "booking_id bigint, vector array<double>, cell bigint"
    return repartition_by_key(
        points.select("booking_id", "vector").mapInArrow(add_cell_column, schema),
        "cell",
    )


def _build_kd_tree(points: DataFrame) -> _KdTree:
    n_points = points.count()
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    n_cells = max(n_points / _CELL_ROWS, min(parallelism, n_points / _BLOCK_ROWS))
    n_coarse = min(n_cells, _COARSE_CELLS)

    def sample_points(n_leaves: float) -> DataFrame:
        is_sampled = seeded_uniform(
            col("booking_id"), SEED
        ) < n_leaves * _SAMPLE_PER_CELL / max(n_points, 1)
        return points.filter(is_sampled).select("booking_id", "vector")

    def build_subtree(members: pa.Table) -> pa.Table:
        """Return the splits within one coarse cell, each with its heap index in the full tree."""
        cell = members["cell"][0].as_py()
        subtree = _KdTree.of(
            _to_matrix(members.sort_by("booking_id")), n_cells / n_coarse
        )
        nodes = [
            (cell << (node + 1).bit_length() - 1) + node
            for node in range(len(subtree.axes))
        ]
        return pa.table({"node": nodes, "axis": subtree.axes, "level": subtree.levels})

    coarse_tree = _KdTree.of(
        _to_matrix(sample_points(n_coarse).toArrow().sort_by("booking_id")), n_coarse
    )
    if n_cells == n_coarse:
        return coarse_tree
    by_cell = _assign_cells(sample_points(n_cells), coarse_tree).groupBy("cell")
    fine_splits = by_cell.applyInArrow(
        build_subtree, "node bigint, axis bigint, level double"
    ).toArrow()
    axes, thresholds = (
        np.pad(array, (0, 2 ** math.ceil(math.log2(n_cells)) - n_coarse))
        for array in coarse_tree
    )
    axes[fine_splits["node"]], thresholds[fine_splits["node"]] = (
        fine_splits["axis"],
        fine_splits["level"],
    )
    return _KdTree(axes, thresholds)


def _in_parties(at_home: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt the cross-cell queries to each cell, and replicate the cell's members once per salt value."""
    probes = at_home.select(
        explode("visits").alias("cell"), "booking_id", "vector", "floor"
    )
    salt_counts = materialize(
        probes.groupBy("cell").agg(ceil(count("*") / _CELL_ROWS).alias("n_parties"))
    )
    queries = probes.join(salt_counts, "cell").withColumn(
        "party", pmod(xxhash64("booking_id"), "n_parties")
    )
    all_salts = explode(sequence(lit(0), col("n_parties") - 1)).alias("party")
    members = at_home.join(salt_counts, "cell").select(
        "cell", all_salts, "booking_id", "vector"
    )
    # Both sides derive from the same DataFrame; re-aliasing the columns avoids ambiguous references.
    return queries, members.toDF(*members.columns)


def _search_cells(points: DataFrame, k: int) -> DataFrame:
    """Return candidate lists, several per booking, that together contain each booking's ``k`` nearest neighbours."""
    tree = _build_kd_tree(points)

    def search_own_cell(members: pa.Table) -> pa.Table:
        index, results = _CellIndex(members), []
        for batch in _split_into_batches(members):
            candidates, lower_bounds = index.search(batch, k)
            query_idx, cell_ids = tree.reach_beyond(_to_matrix(batch), lower_bounds)
            cells_to_probe = _to_list_array(
                cell_ids[np.argsort(query_idx, kind="stable")],
                np.bincount(query_idx, minlength=batch.num_rows),
            )
            search_plan = {
                "vector": batch["vector"],
                "cell": batch["cell"],
                "floor": lower_bounds,
                "visits": cells_to_probe,
            }
            results.append(pa.table(candidates | search_plan))
        return pa.concat_tables(results)

    def search_other_cell(queries: pa.Table, members: pa.Table) -> pa.Table:
        index = _CellIndex(members)
        results = [
            pa.table(index.search(batch, k)[0])
            for batch in _split_into_batches(queries)
        ]
        return pa.concat_tables(results) if results else pa.table({})

    own_cell_df = materialize(
        _assign_cells(points, tree)
        .withColumn("floor", lit(-math.inf))
        .groupBy("cell")
        .applyInArrow(search_own_cell, f"{_CANDIDATE_SCHEMA}, {_SEARCH_PLAN_SCHEMA}")
    )
    queries, members = (
        repartition_by_key(side, "cell", "party").groupBy("cell", "party")
        for side in _in_parties(own_cell_df)
    )
    cross_cell_df = queries.cogroup(members).applyInArrow(
        search_other_cell, _CANDIDATE_SCHEMA
    )
    return own_cell_df.select(*cross_cell_df.columns).union(
        cross_cell_df.filter(size("neighbour_ids") > 0)
    )


def _get_overflow_candidates(
    bucketed: DataFrame, representatives: DataFrame, k: int
) -> DataFrame:
    """Return a full bucket's representatives as the candidates for its bookings that were left out of the search."""
    last_ids = representatives.filter(col("rank_no") > k).select(
        "spot", col("booking_id").alias("last_id")
    )
    # Materializing this side lets Spark broadcast it if it is small, and split a skewed bucket otherwise.
    full_buckets = materialize(
        representatives.join(last_ids, "spot")
        .groupBy("spot", "last_id")
        .agg(collect_list(struct("booking_id", "vector")).alias("peers"))
    )

    def cosine_similarity(peer: Column) -> Column:
        return sum_columns(
            peer["vector"][i] * col("vector")[i] for i in range(N_FACTORS)
        )

    overflow_df = bucketed.join(full_buckets, "spot").filter(
        col("booking_id") > col("last_id")
    )
    return overflow_df.select(
        "booking_id",
        col("peers.booking_id").alias("neighbour_ids"),
        transform("peers", cosine_similarity).alias("similarities"),
    )


def _normalise_and_bucket(taste_vectors: DataFrame) -> DataFrame:
    """Normalise vectors to unit length and add their bucket (``spot``). Zero vectors have no direction and are dropped."""
    components = [col("vector")[i] for i in range(N_FACTORS)]
    return (
        taste_vectors.withColumn("length", sqrt(sum_columns(x * x for x in components)))
        .filter(col("length") >= TOLERANCE)
        .select(
            "booking_id",
            F.array(*(x / col("length") for x in components)).alias("vector"),
        )
        .withColumn("spot", F.array(*(floor(x / _BUCKET_WIDTH) for x in components)))
    )


def nearest_neighbours(taste_vectors: DataFrame, k: int = 20) -> DataFrame:
    """Return each booking's ``k`` nearest neighbours by cosine similarity, given ``booking_id`` and ``vector`` columns."""
    require_range("k", k, 1, 200)
    bucketed = _normalise_and_bucket(materialize(taste_vectors))
    representatives = materialize(
        top_n_per_group(bucketed, ["spot"], ["booking_id"], k + 1)
    )

    candidates = _search_cells(representatives, k).union(
        _get_overflow_candidates(bucketed, representatives, k)
    )
    pairs = inline(arrays_zip("neighbour_ids", "similarities")).alias(
        "neighbour_id", "similarity"
    )
    nearest = top_n_per_group(
        candidates.select("booking_id", pairs),
        ["booking_id"],
        [desc("similarity"), "neighbour_id"],
        k,
    )
    clipped_similarity = least("similarity", lit(1.0))
    return nearest.select(
        "booking_id", "rank_no", "neighbour_id", clipped_similarity.alias("similarity")
    )
