"""Distributed connected components for graphs of any size, without collecting the edges on one machine.

Two steps alternate until every component is a star centred on its smallest node. First each task contracts its
partition of the edges into stars; then every edge is redirected from its root to that root's smallest root.
These steps make at least as much progress as the small-star and large-star operations of Kiveris et al. (2014).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from roomtide.llm.staging import stage

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component. Nodes are numbered from 0."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        left, right = root[left], root[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return root


def min_node_per_group(nodes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's group. A group is identified by the index of one of its members."""
    group_min = nodes.copy()
    np.minimum.at(group_min, groups, nodes)
    return group_min[groups]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if edges:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node in its component, for every non-root node in ``edges``.

    ``edges`` must have two non-null long columns and should be cheap to read twice. Edges are partitioned by
    their larger endpoint, so a huge star centred on its smallest node is distributed evenly. Its centre is a
    hot key only in an aggregation and in a join whose skewed partitions Spark can split.
    """
    endpoints = [edges[0], edges[1]]
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    ).filter("node != root")
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // links_per_task + 1,
    )
    while True:
        stars = stage(
            edges.repartition(n_partitions, "node").mapInArrow(
                _contract_to_stars, "node long, root long"
            )
        )
        root_conflicts = stage(
            stars.select(explode(array("node", "root")).alias("member"), "root")
            .groupBy("member")
            .agg(F.min("root").alias("lowest"), F.max("root").alias("highest"))
            .filter("lowest != highest")
            .select(col("member").alias("root"), "lowest")
        )
        if root_conflicts.isEmpty():
            return stars.distinct()
        edges = stars.join(root_conflicts, "root", "left").select(
            "node", coalesce("lowest", "root").alias("root")
        )
