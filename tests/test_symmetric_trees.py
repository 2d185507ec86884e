"""A symmetric tree uses the same split for all nodes at a level, so it reads one feature column per level."""

from __future__ import annotations

import numpy as np

from txnrisk.models.trees import LEAF, Tree


def test_symmetric_tree_evaluates_one_split_per_level():
    column_reads = []

    class ReadTrackingArray(np.ndarray):
        def __getitem__(self, feature):
            column_reads.append(feature)
            return np.asarray(self)[feature]

    nodes = np.arange(127)
    rng = np.random.default_rng(0)
    depth = np.log2(nodes + 1).astype(int)
    is_internal = nodes < 63
    feature, left, right = np.where(
        is_internal, [depth % 4, 2 * nodes + 1, 2 * nodes + 2], LEAF
    )
    tree = Tree(feature, depth / 10, left, right, rng.normal(size=127))
    columns = rng.normal(size=(4, 2000)).round(1)
    columns[1, :50] = np.nan
    expected = tree._descend(columns)
    np.testing.assert_array_equal(tree.leaves(columns), expected)
    np.testing.assert_array_equal(
        tree.predict(columns.view(ReadTrackingArray)), tree.value[expected]
    )
    assert len(column_reads) == 6
