"""Executor-side scoring: stored trees are converted to arrays and evaluated on batches of rows."""

import json
import re
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

TASKS = ("status", "volume")
SPLIT_CACHE_SIZE = 1024

Record = Mapping[str, Any]


def flatten_tree(tree_json: str, features: Sequence[str]) -> list[dict]:
    """Flatten a JSON tree into nodes in preorder, each with the `path` of split conditions that leads to it.

    A split refers to its feature by name or as fN; an unknown name falls back to the first feature.
    """
    feature_indices = {name: index for index, name in enumerate(features)}
    nodes = []
    stack = [(json.loads(tree_json), {}, "", [])]
    while stack:
        raw_node, parent, child_key, path = stack.pop()
        name = raw_node.get("split", "")
        node = {
            "node_id": len(nodes),
            "is_leaf": "leaf" in raw_node,
            "feature": (
                int(name[1:])
                if re.fullmatch("f[0-9]+", name)
                else feature_indices.get(name, 0)
            ),
            "threshold": float(raw_node.get("split_condition", 0)),
            "leaf_value": float(raw_node.get("leaf", 0)),
            "left_id": 0,
            "right_id": 0,
            "gain": float(raw_node.get("gain", 0)),
            "path": path,
        }
        parent[child_key] = node["node_id"]
        nodes.append(node)
        if not node["is_leaf"]:
            left, right = raw_node["children"]
            condition = {"feature": node["feature"], "threshold": node["threshold"]}
            stack.append(
                (right, node, "right_id", [*path, {**condition, "below": False}])
            )
            stack.append((left, node, "left_id", [*path, {**condition, "below": True}]))
    return nodes


def unflatten_tree(nodes: Sequence[Record], features: Sequence[str]) -> str:
    """Rebuild a JSON tree from its nodes; the inverse of `flatten_tree`."""
    subtrees = {}
    for node in sorted(nodes, key=itemgetter("node_id"), reverse=True):
        if node["is_leaf"]:
            content = {"leaf": node["leaf_value"]}
        else:
            content = {
                "split": features[node["feature"]],
                "split_condition": node["threshold"],
                "gain": node["gain"],
                "children": [
                    subtrees.pop(node["left_id"]),
                    subtrees.pop(node["right_id"]),
                ],
            }
        subtrees[node["node_id"]] = {"nodeid": node["node_id"], **content}
    return json.dumps(subtrees[0])


class Tree(NamedTuple):
    """A decision tree: splits ordered with children before parents, and leaf values indexed by node id."""

    splits: list[tuple[int, int, float, int, int]]
    values: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: Sequence[Record]) -> "Tree":
        """Build a tree from its nodes in preorder."""
        get_split = itemgetter("node_id", "feature", "threshold", "left_id", "right_id")
        splits = [get_split(node) for node in reversed(nodes) if not node["is_leaf"]]
        return cls(splits, np.array([node["leaf_value"] for node in nodes]))

    def leaves(
        self, evaluate_split: Callable[[int, float], np.ndarray], n_rows: int
    ) -> np.ndarray:
        """Return the leaf id for each row. `evaluate_split` must return 1 where feature >= threshold, else 0.

        In preorder, all ids in the right subtree exceed those in the left. Choosing a child therefore
        reduces to a product and a maximum of small integers, which is far faster than pointer chasing.
        """
        id_dtype = np.min_scalar_type(len(self.values))
        leaf_ids_by_node = {}

        def pop_leaf_ids(node_id: int) -> np.ndarray:
            return (
                leaf_ids_by_node.pop(node_id)
                if node_id in leaf_ids_by_node
                else np.full(n_rows, node_id, id_dtype)
            )

        for node_id, feature, threshold, left_id, right_id in self.splits:
            leaf_ids_by_node[node_id] = np.maximum(
                pop_leaf_ids(left_id),
                evaluate_split(feature, threshold) * pop_leaf_ids(right_id),
            )
        return pop_leaf_ids(0)

    def values_at(self, leaf_ids: np.ndarray) -> np.ndarray:
        """Look up the value of each leaf id. Ids are always in range; `mode="clip"` halves the lookup time."""
        return self.values.take(leaf_ids, mode="clip")


class Model(NamedTuple):
    """A feature scaler, plus a base score and a tree ensemble for each task."""

    means: np.ndarray
    scales: np.ndarray
    bases: dict[str, float]
    trees: dict[str, list[Tree]]

    @classmethod
    def from_bundle(cls, bundle: Record) -> "Model":
        """Build a model from a stored bundle."""
        flat_trees = {
            task: [
                flatten_tree(tree_json, bundle["features"])
                for tree_json in bundle[f"{task}_trees"]
            ]
            for task in TASKS
        }
        return cls._assemble(bundle, flat_trees)

    @classmethod
    def from_export(cls, export: Record) -> "Model":
        """Build a model from an exported header and its `nodes`."""
        flat_trees = {task: [] for task in TASKS}
        sorted_nodes = sorted(
            export["nodes"], key=itemgetter("task", "tree_index", "node_id")
        )
        for (task, _), nodes in groupby(
            sorted_nodes, key=itemgetter("task", "tree_index")
        ):
            flat_trees[task].append(list(nodes))
        return cls._assemble(export, flat_trees)

    @classmethod
    def _assemble(cls, header: Record, flat_trees: Mapping[str, list]) -> "Model":
        return cls(
            np.array(header["scaler_means"])[:, None],
            np.array(header["scaler_scales"])[:, None],
            {task: header[f"{task}_base"] for task in TASKS},
            {
                task: [Tree.from_nodes(nodes) for nodes in flat_trees[task]]
                for task in TASKS
            },
        )

    def last_feature(self) -> int:
        """Return the highest feature index used by any split."""
        return max(
            (
                split[1]
                for trees in self.trees.values()
                for tree in trees
                for split in tree.splits
            ),
            default=0,
        )

    def walk(
        self, task: str, features: np.ndarray
    ) -> Iterator[tuple[Tree, np.ndarray]]:
        """Yield each tree of a task together with the leaf id that each row reaches in it."""
        scaled_features = np.ascontiguousarray((features - self.means) / self.scales)

        # Cache the results because trees trained on binned features reuse the same few split conditions.
        @lru_cache(SPLIT_CACHE_SIZE)
        def evaluate_split(feature: int, threshold: float) -> np.ndarray:
            return (scaled_features[feature] >= threshold).view(np.uint8)

        return (
            (tree, tree.leaves(evaluate_split, scaled_features.shape[1]))
            for tree in self.trees[task]
        )

    def value(self, task: str, features: np.ndarray) -> np.ndarray:
        """Return the raw prediction for each row: the task's base score plus the sum of the leaf values."""
        return self.bases[task] + sum(
            tree.values_at(leaf_ids) for tree, leaf_ids in self.walk(task, features)
        )


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a float64 matrix of shape (n_columns, n_rows), with nulls as NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
