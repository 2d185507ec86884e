"""Exact Shapley values for a tree ensemble's raw score. Splits on absent features use a cover-weighted average.

A leaf is reached with weight ``prod(factors)``. A present feature's factor is 1 if the row satisfies all
of the path's split conditions on it, else 0; an absent feature's factor is the cover fraction of those splits.
The Shapley value of such a product is an integral of a polynomial over the probability that a feature is
present (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.

Contributions depend only on a row's split outcomes. Neighbouring leaves are therefore grouped until they
involve eight splits, and each group precomputes a lookup table for the 256 possible outcomes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

from txnrisk.models.trees import LEAF, Tree, TreeEnsemble
from txnrisk.vectors import gather

TABLE_TESTS = 8

Path = tuple[int, ...]


@cache
def _quadrature(degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Return points and weights that integrate polynomials of this degree over [0, 1] exactly."""
    points, weights = np.polynomial.legendre.leggauss(degree // 2 + 1)
    return (points + 1) / 2, weights / 2


def _leaf_paths(tree: Tree, path: Path) -> list[Path]:
    node = path[-1]
    if tree.feature[node] == LEAF:
        return [path]
    return _leaf_paths(tree, (*path, tree.left[node])) + _leaf_paths(
        tree, (*path, tree.right[node])
    )


class _LeafGroup:
    """A group of leaves from one tree, identified by their paths from the root."""

    def __init__(self, tree: Tree, paths: list[Path], split_nodes: list[int]) -> None:
        self._tree = tree
        self._paths = paths
        self._tests = split_nodes
        self._features = sorted(set(tree.feature[split_nodes].tolist()))
        self._table = None
        if len(split_nodes) <= TABLE_TESTS:
            outcomes = (
                np.arange(1 << len(split_nodes)) >> np.arange(len(split_nodes))[:, None]
                & 1
            )
            self._table = self._contributions(outcomes.astype(bool))

    def _contributions(self, went_left: np.ndarray) -> np.ndarray:
        """Compute one row of contributions per feature in the group, given one row of outcomes per split."""
        tree = self._tree
        result = np.zeros((len(self._features), went_left.shape[1]))
        for path in self._paths:
            present: dict[int, np.ndarray] = {}
            absent: dict[int, float] = {}
            for node, child in zip(path, path[1:]):
                feature_idx = self._features.index(tree.feature[node])
                follows_path = went_left[self._tests.index(node)] == (
                    child == tree.left[node]
                )
                present[feature_idx] = present.get(feature_idx, True) & follows_path
                absent[feature_idx] = (
                    absent.get(feature_idx, 1.0) * tree.cover[child] / tree.cover[node]
                )
            absent_factors = np.array(list(absent.values()))[:, None]
            delta = np.array(list(present.values())) - absent_factors
            integral = 0.0
            for probability, weight in zip(*_quadrature(len(absent) - 1), strict=True):
                factors = absent_factors + probability * delta
                integral = integral + weight * factors.prod(axis=0) / factors
            result[list(absent)] += tree.value[path[-1]] * delta * integral
        return result

    def add_to(self, totals: np.ndarray, columns: np.ndarray) -> None:
        """Add the group's contributions for a batch to ``totals``. Both arrays have one row per feature."""
        went_left = [
            columns[self._tree.feature[node]] < self._tree.cut[node]
            for node in self._tests
        ]
        if self._table is None:
            totals[self._features] += self._contributions(np.array(went_left))
            return
        outcomes = sum(
            mask.view(np.uint8) * (1 << bit) for bit, mask in enumerate(went_left)
        ).astype(np.intp)
        for feature, lookup in zip(self._features, self._table, strict=True):
            totals[feature] += gather(lookup, outcomes)


def _bundles(tree: Tree, path: Path) -> Iterator[_LeafGroup]:
    paths = _leaf_paths(tree, path)
    split_nodes = sorted({node for leaf_path in paths for node in leaf_path[:-1]})
    if len(split_nodes) > TABLE_TESTS and len(paths) > 2:
        for child in (tree.left[path[-1]], tree.right[path[-1]]):
            yield from _bundles(tree, (*path, child))
    elif split_nodes:
        yield _LeafGroup(tree, paths, split_nodes)


class Explainer:
    """Decomposes a boosted model's log-odds into ``base_value`` and one contribution per feature."""

    def __init__(self, model: TreeEnsemble) -> None:
        if (
            not isinstance(model, TreeEnsemble)
            or model.link != "logistic"
            or model.member_sizes
        ):
            raise ValueError("Only trees that add up to log-odds can be explained")
        self.model = model
        self.base_value = float(
            sum(
                (tree.value * tree.cover)[tree.feature == LEAF].sum() / tree.cover[0]
                for tree in model.trees
            )
        )
        self._bundles = [
            group for tree in model.trees for group in _bundles(tree, (0,))
        ]

    def explain(self, features: np.ndarray) -> np.ndarray:
        """Return each row's contributions in feature order, followed by its log-odds."""
        columns = np.ascontiguousarray(features.T)
        totals = np.zeros(columns.shape)
        for group in self._bundles:
            group.add_to(totals, columns)
        return np.column_stack([totals.T, self.model.total(features)])
