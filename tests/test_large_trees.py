"""Scoring with a large tree performs per-row lookups only at the levels that require them."""

from __future__ import annotations

import numpy as np
import pytest

from tests.samples import generate_classification_data
from txnrisk.models import forests
from txnrisk.models.passes import Block, LocalBlocks
from txnrisk.models.trees import LEAF, Tree
from txnrisk.operators.splitting import ClassCounts

POINTS, LABELS = generate_classification_data(5000)


@pytest.fixture(scope="module")
def tree() -> Tree:
    blocks = LocalBlocks(
        Block(
            0, np.arange(len(LABELS), dtype=np.uint64), LABELS.astype(np.uint8), POINTS
        )
    )
    config = forests.Forest(1, max_depth=40, sample="all", random_cuts=True)
    return forests._grow_forest(
        config, np.ones(2), ClassCounts(*np.bincount(LABELS)), 6, blocks
    ).trees[0]


def reference_traversal(tree: Tree, point: np.ndarray) -> tuple[int, int]:
    node = depth = 0
    while tree.feature[node] != LEAF:
        node = (
            tree.left if point[tree.feature[node]] < tree.cut[node] else tree.right
        )[node]
        depth = depth + 1
    return node, depth


def test_lookup_count_scales_with_row_depth_not_max_depth(tree, monkeypatch):
    lookup_counts, original_stepper = [], Tree.stepper
    monkeypatch.setattr(
        Tree,
        "stepper",
        lambda *args: lambda nodes: lookup_counts.append(len(nodes))
        or original_stepper(*args)(nodes),
    )
    leaves, depths = np.transpose(
        [reference_traversal(tree, point) for point in POINTS]
    )
    np.testing.assert_array_equal(tree.leaves(POINTS.T.copy()), leaves)
    assert sum(lookup_counts) < depths.sum()


def test_predictions_are_independent_of_node_numbering(tree):
    order = np.append(0, np.arange(len(tree.feature) - 1, 0, -1))
    left, right = (
        np.where(children == LEAF, LEAF, order[children])[order]
        for children in (tree.left, tree.right)
    )
    renumbered = Tree(
        tree.feature[order], tree.cut[order], left, right, tree.value[order]
    )
    np.testing.assert_array_equal(
        renumbered.predict(POINTS.T.copy()), tree.predict(POINTS.T.copy())
    )
