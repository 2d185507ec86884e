"""Tests for tree scoring and Shapley values against recursive traversal and enumeration of all feature subsets."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from tests.samples import collect_sorted_by_key
from txnrisk.columns import INPUT_NAMES
from txnrisk.models.shapley import Explainer
from txnrisk.models.store import load_model
from txnrisk.models.trees import LEAF, Tree, TreeEnsemble, collect_trees, to_node_table
from txnrisk.operators.scoring import top_reasons
from txnrisk.queries import serving
from txnrisk.session import create_local_df
from txnrisk.vectors import sigmoid


def random_tree(seed: int, depth: int, width: int) -> Tree:
    rng = np.random.default_rng(seed)
    queue = [(0, 100.0)]
    nodes = []
    for level, cover in queue:
        if level == depth or (level > 2 and rng.random() < 0.15):
            nodes.append((LEAF, 0.0, LEAF, LEAF, rng.normal(), cover))
        else:
            nodes.append(
                (
                    rng.integers(width),
                    rng.integers(-3, 4) / 2,
                    len(queue),
                    len(queue) + 1,
                    0.0,
                    cover,
                )
            )
            left_fraction = rng.uniform(0.05, 0.95)
            queue += [
                (level + 1, cover * left_fraction),
                (level + 1, cover * (1 - left_fraction)),
            ]
    return Tree(*map(np.array, zip(*nodes)))


def expected_tree_value(
    tree: Tree, row: np.ndarray, known_features: frozenset, node: int = 0
) -> float:
    if tree.feature[node] == LEAF:
        return tree.value[node]
    children = tree.left[node], tree.right[node]
    if tree.feature[node] in known_features:
        return expected_tree_value(
            tree,
            row,
            known_features,
            children[int(row[tree.feature[node]] >= tree.cut[node])],
        )
    return sum(
        expected_tree_value(tree, row, known_features, child)
        * tree.cover[child]
        / tree.cover[node]
        for child in children
    )


def reference_shapley_values(tree: Tree, row: np.ndarray) -> np.ndarray:
    used_features = set(tree.feature) - {LEAF}
    values = np.zeros(len(row))
    subsets = (
        frozenset(subset)
        for size in range(len(used_features) + 1)
        for subset in itertools.combinations(used_features, size)
    )
    subset_values = {
        subset: expected_tree_value(tree, row, subset) for subset in subsets
    }
    for subset in subset_values:
        for feature in used_features - subset:
            values[feature] += (
                subset_values[subset | {feature}] - subset_values[subset]
            ) / math.comb(len(used_features) - 1, len(subset))
    return values / max(len(used_features), 1)


@pytest.mark.parametrize("depth", [0, 1, 4, 10])
def test_contributions_match_reference_shapley_values(depth):
    trees = tuple(random_tree(seed, depth, width=4) for seed in range(2))
    rows = np.random.default_rng(9).integers(-4, 5, (12, 5)) / 2
    explainer = Explainer(TreeEnsemble(trees))
    explanations = explainer.explain(rows)
    np.testing.assert_allclose(
        explanations[:, :-1],
        [sum(reference_shapley_values(t, row) for t in trees) for row in rows],
        atol=1e-12,
    )
    np.testing.assert_allclose(
        explanations[:, -1],
        [
            sum(expected_tree_value(t, row, frozenset(range(5))) for t in trees)
            for row in rows
        ],
    )
    assert explainer.base_value == pytest.approx(
        sum(expected_tree_value(tree, rows[0], frozenset()) for tree in trees)
    )
    assert not explanations[:, 4].any()


def test_explainer_requires_log_odds_output():
    with pytest.raises(ValueError, match="log-odds"):
        Explainer(TreeEnsemble((random_tree(0, 2, 2),), link="mean"))


def test_collect_trees_accepts_non_contiguous_and_unordered_ids(spark):
    trees = (random_tree(0, 3, 4), random_tree(1, 0, 4))
    renumbered_df = spark.createDataFrame(to_node_table(trees)).selectExpr(
        "tree_no * 7 - 3 AS tree_no",
        *(
            f"if({name} > 0, 1000 - 3 * {name}, {name}) AS {name}"
            for name in ("node_no", "left_no", "right_no")
        ),
        *("feature_pos", "cut", "leaf_value", "cover"),
    )
    rows = np.random.default_rng(0).normal(size=(50, 4))
    np.testing.assert_array_equal(
        TreeEnsemble(collect_trees(renumbered_df)).total(rows),
        TreeEnsemble(trees).total(rows),
    )


def test_top_reasons_breaks_ties_by_feature_order(spark):
    df = create_local_df(
        spark,
        [([1.0, 2.0, 3.0, 4.0], [0.0, -0.5, 0.5, -0.0])],
        "features array<double>, contributions array<double>",
    )
    assert list(map(tuple, df.select(top_reasons(3)).first()[0])) == [
        ("V1", 2, -0.5),
        ("V2", 3, 0.5),
        ("Time", 1, 0),
    ]


def test_saved_model_base_value_and_contributions_sum_to_log_odds(spark, small_dir):
    explanations_pdf = (
        serving.feature_contributions(spark, small_dir).toPandas().sort_values("txn_id")
    )
    np.testing.assert_allclose(
        explanations_pdf.base_value
        + np.stack(explanations_pdf.contributions).sum(axis=1),
        explanations_pdf.log_odds,
    )
    scored_df = serving.score_transactions(spark, small_dir).where("status = 'ok'")
    np.testing.assert_allclose(
        sigmoid(explanations_pdf.log_odds),
        collect_sorted_by_key(scored_df, "fraud_probability"),
    )


def test_explain_requests_returns_top_eight_features(spark, small_dir):
    requests_pdf = (
        serving.decode_requests(spark, small_dir)
        .where("endpoint = '/explain'")
        .orderBy("request_id")
        .toPandas()
    )
    responses_pdf = (
        serving.explain_requests(spark, small_dir)
        .toPandas()
        .sort_values(["request_id", "reason_no"])
    )
    inputs = requests_pdf.iloc[:, 4:].to_numpy()
    contributions = Explainer(load_model(spark, small_dir)).explain(inputs)[:, :-1]
    top_indices = np.argsort(-np.abs(contributions), axis=1, kind="stable")[:, :8]
    assert (
        responses_pdf.feature_name.tolist()
        == np.array(INPUT_NAMES)[top_indices].ravel().tolist()
        != []
    )
    np.testing.assert_array_equal(
        responses_pdf.feature_value,
        np.take_along_axis(inputs, top_indices, axis=1).ravel(),
    )
    np.testing.assert_array_equal(
        responses_pdf.shap_value,
        np.take_along_axis(contributions, top_indices, axis=1).ravel(),
    )
    assert (
        (responses_pdf.impact == "increases fraud risk")
        == (responses_pdf.shap_value > 0)
    ).all()
