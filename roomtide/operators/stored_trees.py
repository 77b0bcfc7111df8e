"""Convert between a saved MLlib model's node table, which splits on one-hot features, and trees over category codes."""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyspark.sql import SparkSession

from roomtide.operators import features
from roomtide.operators.trees import Tree
from roomtide.sources import files
from roomtide.sources.scratch import create_local_df

_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
    >
"""


class FittedTree(NamedTuple):
    """A complete binary tree in heap order, with each node's split feature (-1 if it is not split) and threshold.

    ``leaf_sums`` has four rows: the leaves' row counts, weights, weighted targets and weighted squared targets.
    """

    weight: float
    features: np.ndarray
    cuts: np.ndarray
    leaf_sums: np.ndarray

    def nodes(self, heap_index: int = 0, node_id: int = 0) -> list[dict]:
        """Return the nodes of the subtree rooted at ``heap_index``, numbered in preorder from ``node_id``."""
        level_width = 1 << (heap_index + 1).bit_length() - 1
        subtree_sums = np.split(self.leaf_sums, level_width, axis=1)[
            heap_index + 1 - level_width
        ]
        n_rows, weight, total, sum_squares = subtree_sums.sum(axis=1).tolist()
        split = {
            "featureIndex": -1,
            "leftCategoriesOrThreshold": [],
            "numCategories": -1,
        }
        node = {
            "id": node_id,
            "prediction": total / weight,
            "impurity": (sum_squares - total * total / weight) / weight,
            "impurityStats": [weight, total, sum_squares],
            "rawCount": round(n_rows),
            "gain": -1.0,
            "leftChild": -1,
            "rightChild": -1,
            "split": split,
        }
        if heap_index >= len(self.features) or self.features[heap_index] < 0:
            return [node]
        left = self.nodes(2 * heap_index + 1, node_id + 1)
        right = self.nodes(2 * heap_index + 2, node_id + 1 + len(left))
        child_impurity = (
            sum(
                subtree[0]["impurity"] * subtree[0]["impurityStats"][0]
                for subtree in (left, right)
            )
            / weight
        )
        split.update(
            featureIndex=int(self.features[heap_index]),
            leftCategoriesOrThreshold=[float(self.cuts[heap_index])],
        )
        node.update(
            gain=node["impurity"] - child_impurity,
            leftChild=left[0]["id"],
            rightChild=right[0]["id"],
        )
        return [node, *left, *right]


def write(
    spark: SparkSession,
    path: str,
    trees: Sequence[FittedTree],
    n_features: int,
    params: Mapping[str, float],
) -> None:
    """Save the trees in the format read by ``GBTClassificationModel.load``."""

    def build_metadata(
        class_name: str, param_map: Mapping[str, float], **extra_fields: int
    ) -> str:
        base_fields = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": uuid4().hex,
        }
        param_fields = {
            "paramMap": dict(param_map),
            "defaultParamMap": {"impurity": "variance"},
        }
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{class_name}",
                **base_fields,
                **param_fields,
                **extra_fields,
            }
        )

    tree_rows = [
        (
            tree_id,
            build_metadata("regression.DecisionTreeRegressionModel", {}),
            tree.weight,
        )
        for tree_id, tree in enumerate(trees)
    ]
    node_rows = [
        (tree_id, node) for tree_id, tree in enumerate(trees) for node in tree.nodes()
    ]
    tables = {
        "treesMetadata": (tree_rows, "treeID int, metadata string, weights double"),
        "data": (node_rows, _NODE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        create_local_df(spark, rows, schema).coalesce(1).write.parquet(f"{path}/{name}")
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        params,
        numFeatures=n_features,
        numTrees=len(trees),
    )
    files.write_text(spark, f"{path}/metadata/part-00000", model_metadata)


def read(
    spark: SparkSession, path: str, weights: Sequence[float], indicators: Sequence[str]
) -> list[Tree]:
    """Load the trees over the integer-coded features. Their outputs sum to the log-odds.

    The node table is collected to the driver; its size is bounded by the tree hyperparameters.
    """
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{path}/data").collect()
    }
    sources = features.feature_sources(indicators)

    def get_depth(tree_id: int, node_id: int) -> int:
        node = nodes[tree_id, node_id]
        return (
            0
            if node.leftChild < 0
            else 1
            + max(
                get_depth(tree_id, node.leftChild), get_depth(tree_id, node.rightChild)
            )
        )

    n_internal_nodes = (
        2 ** max(1, *(get_depth(tree_id, 0) for tree_id in range(len(weights)))) - 1
    )

    def populate_subtree(
        tree: Tree, tree_id: int, node_id: int, heap_index: int
    ) -> None:
        node = nodes[tree_id, node_id]
        if heap_index >= n_internal_nodes:
            # MLlib's margin is half the log-odds.
            tree.outputs[heap_index - n_internal_nodes] = (
                2 * weights[tree_id] * node.prediction
            )
            return
        child_ids = node_id, node_id
        if node.leftChild >= 0:
            child_ids = node.leftChild, node.rightChild
            (tree.columns[heap_index], code), (threshold,) = (
                sources[node.split.featureIndex],
                node.split.leftCategoriesOrThreshold,
            )
            tree.above[heap_index], tree.up_to[heap_index] = (
                (threshold, np.inf) if code is None else (code - 1, code)
            )
        for offset, child_id in enumerate(child_ids, start=1):
            populate_subtree(tree, tree_id, child_id, 2 * heap_index + offset)

    trees = [Tree.unsplit(n_internal_nodes + 1) for _ in weights]
    for tree_id, tree in enumerate(trees):
        populate_subtree(tree, tree_id, 0, 0)
    return trees
