"""Tests for scoring with stored models and for model export."""

import json
from dataclasses import replace
from operator import itemgetter

import numpy as np
import pytest

from acequia.domain import FEATURES
from acequia.models.scoring import score
from acequia.models.trees import Model, flatten_tree, unflatten_tree
from acequia.queries import scoring as queries
from acequia.queries.sql import load_statement
from acequia.sources.readers import table
from tests.tables import make_model_bundle, make_leaf, split, collect_sorted_tuples

STUMP = split("eto", 4.0, make_leaf(-1.0), make_leaf(1.0))


def test_flatten_tree_numbers_nodes_in_preorder_and_round_trips():
    tree = split(
        "f2",
        0.5,
        split("vpd", 1.5, make_leaf(1), make_leaf(2)),
        split("unheard_of", 2.5, make_leaf(3), make_leaf(4)),
    )
    nodes = flatten_tree(json.dumps(tree), FEATURES)
    get_split_fields = itemgetter("node_id", "feature", "left_id", "right_id")
    splits = [get_split_fields(node) for node in nodes if not node["is_leaf"]]
    assert splits == [(0, 2, 1, 4), (1, 1, 2, 3), (4, 0, 5, 6)]
    assert flatten_tree(unflatten_tree(nodes, FEATURES), FEATURES) == nodes


def test_deep_tree_routes_values_equal_to_threshold_to_right_child():
    deep_tree = make_leaf(300)
    for depth in reversed(range(300)):
        deep_tree = split("eto", depth + 1, make_leaf(depth), deep_tree)
    model = Model.from_bundle(
        make_model_bundle(1, [make_leaf(0)], [deep_tree], volume_base=0.5)
    )
    features = np.tile([0.2, 1.0, 127.9, 128.0, 299.5, 1e9], (5, 1))
    assert list(model.value("volume", features)) == [
        0.5,
        1.5,
        127.5,
        128.5,
        299.5,
        300.5,
    ]
