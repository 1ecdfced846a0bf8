"""Tabular representation of fitted trees, with vectorized leaf lookup for batches of rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, get, when

from holdback.sources.files import join_path
from holdback.sources.scratch import create_scratch_folder
from holdback.sources.small import literal_array

# The margin of an MLlib boosted tree ensemble is half the log odds.
_LOG_ODDS_PER_MARGIN = 2.0
# Up to this node count, evaluating every split on every row is faster than looking up each row's current split.
_SMALL_TREE_NODES = 127


def load_node_table(
    spark: SparkSession, model: GBTClassificationModel, feature_names: Sequence[str]
) -> DataFrame:
    """Return one row per tree node by saving the model and reading the node data that MLlib writes."""
    model_dir = create_scratch_folder(spark, "trees")
    model.write().session(spark).save(model_dir)
    is_split_node = col("leftChild") >= 0
    tree_weight = literal_array(model.treeWeights, "double")[col("treeID")]
    return (
        spark.read.parquet(join_path(model_dir, "data"))
        .select("treeID", "nodeData.*")
        .select(
            col("treeID").alias("tree"),
            col("id").alias("node"),
            get(literal_array(feature_names, "string"), "split.featureIndex").alias(
                "input_name"
            ),
            get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            when(is_split_node, col("leftChild")).alias("left_child"),
            when(is_split_node, col("rightChild")).alias("right_child"),
            col("rawCount").alias("train_rows"),
            (_LOG_ODDS_PER_MARGIN * tree_weight * col("prediction")).alias("log_odds"),
        )
    )


def make_leaf_finder(
    nodes: Sequence[Row], feature_names: Sequence[str], fill_value: float
) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that maps a batch of feature arrays to leaf indices, as ``leaves[tree, row]``.

    Each array must follow the order of ``feature_names``. Null and NaN are replaced with ``fill_value``.
    ``nodes`` are the rows from ``load_node_table``. The closure captures only arrays, so executors can run it
    without this library installed.
    """
    trees = [_flatten_tree(tree, feature_names) for tree in _group_by_tree(nodes)]

    def traverse_by_split(
        values, _, feature_indices, thresholds, children, leaf_indices
    ):
        subtree_leaf = list(leaf_indices.astype(np.uint8))
        # Children have higher IDs than their parent, so reverse order evaluates the tree bottom-up.
        for node_id, (left, right) in reversed(list(enumerate(children.tolist()))):
            if left != node_id:
                subtree_leaf[node_id] = subtree_leaf[left] + (
                    values[feature_indices[node_id]] > thresholds[node_id]
                ) * (subtree_leaf[right] - subtree_leaf[left])
        return subtree_leaf[0]

    def traverse_by_level(
        values, depth, feature_indices, thresholds, children, leaf_indices
    ):
        row_indices = np.arange(values.shape[1])
        node_ids = 0
        for _ in range(depth):
            goes_right = values.take(
                feature_indices.take(node_ids) * len(row_indices) + row_indices
            ) > thresholds.take(node_ids)
            node_ids = children.take(2 * node_ids + goes_right)
        return leaf_indices.take(node_ids)

    def find_leaves(batch: pa.Array) -> np.ndarray:
        values = (
            batch.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), len(feature_names))
            .T.copy()
        )
        values[np.isnan(values)] = fill_value
        leaves = np.empty((len(trees), len(batch)), np.int32)
        for tree_index, (depth, feature_indices, *rest) in enumerate(trees):
            traverse = (
                traverse_by_split
                if len(feature_indices) <= _SMALL_TREE_NODES
                else traverse_by_level
            )
            leaves[tree_index] = traverse(values, depth, feature_indices, *rest)
        return leaves

    return find_leaves


def compute_leaf_log_odds(nodes: Sequence[Row]) -> list[np.ndarray]:
    """Return each leaf's log-odds contribution, per tree. MLlib's node numbering orders the leaves left to right."""
    return [
        np.array([node.log_odds for node in tree if node.input_name is None])
        for tree in _group_by_tree(nodes)
    ]


def _group_by_tree(nodes: Sequence[Row]) -> list[list[Row]]:
    sorted_nodes = sorted(nodes, key=attrgetter("tree", "node"))
    return [list(group) for _, group in groupby(sorted_nodes, key=attrgetter("tree"))]


def _flatten_tree(nodes: Sequence[Row], feature_names: Sequence[str]) -> tuple:
    """Return a tree's depth and per-node arrays of feature indices, thresholds, children and leaf indices.

    A leaf is its own child, so rows that reach it before the maximum depth stay there.
    """
    feature_indices = np.zeros(len(nodes), np.intp)
    thresholds = np.zeros(len(nodes))
    children = np.zeros((len(nodes), 2), np.intp)
    leaf_indices = np.zeros(len(nodes), np.int32)
    depth, next_leaf_index, stack = 0, 0, [(0, 0)]
    while stack:
        node_id, level = stack.pop()
        node, depth = nodes[node_id], max(depth, level)
        if node.input_name is None:
            children[node_id], leaf_indices[node_id] = node_id, next_leaf_index
            next_leaf_index += 1
            continue
        feature_indices[node_id], thresholds[node_id] = (
            feature_names.index(node.input_name),
            node.threshold,
        )
        children[node_id] = node.left_child, node.right_child
        stack += [(node.right_child, level + 1), (node.left_child, level + 1)]
    return depth, feature_indices, thresholds, children, leaf_indices
