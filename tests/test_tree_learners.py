"""Test boosting, forests and stumps against naive row-level reference implementations."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext

from tests.samples import (
    collect_sorted_by_key,
    capture_stages,
    generate_classification_data,
    create_features_df,
)
from txnrisk.functions.numbers import seeded_hash
from txnrisk.models import boosting, forests, passes, training
from txnrisk.models.binning import Binning, BalancedSampler, ColumnarBlock
from txnrisk.models.boosting import Boosting
from txnrisk.models.catalog import MODELS
from txnrisk.models.forests import Forest
from txnrisk.models.shapley import Explainer
from txnrisk.models.stumps import BoostedStumps
from txnrisk.models.training import TrainingSample, TrainingSet, draw_uniform
from txnrisk.models.trees import LEAF, Tree
from txnrisk.session import run_concurrently
from txnrisk.vectors import sigmoid

POINTS, LABELS = generate_classification_data(1500)
COLUMNS = np.ascontiguousarray(POINTS.T)


@pytest.fixture(scope="module")
def train(spark):
    with TrainingSet(create_features_df(spark, POINTS, LABELS)) as training_set:
        yield training_set


def candidate_splits(train: TrainingSet, max_bins: int) -> list[np.ndarray]:
    edges = train.run(lambda blocks: Binning.fit(blocks, max_bins)).edges
    return [
        column < edge
        for column, column_edges in zip(COLUMNS, edges)
        for edge in column_edges
    ]


def greedy_leaves(
    splits: list[np.ndarray],
    score_fn: Callable,
    max_depth: int,
    max_leaves: int,
    min_rows: int,
) -> list:
    """Grow a tree best-first, always taking the highest-gain split, and return each leaf's row mask."""
    leaves = [(np.ones(len(LABELS), bool), 0)]
    while len(leaves) < max_leaves:
        candidates = [
            (
                score_fn(mask & split) + score_fn(mask & ~split) - score_fn(mask),
                leaf_index,
                split,
            )
            for leaf_index, (mask, depth) in enumerate(leaves)
            for split in splits
            if depth < max_depth
            and min((mask & split).sum(), (mask & ~split).sum()) >= min_rows
        ]
        gain, leaf_index, split = max(
            candidates, key=lambda candidate: candidate[0], default=(0, 0, 0)
        )
        if gain <= 1e-9:
            break
        mask, depth = leaves.pop(leaf_index)
        leaves += [(mask & split, depth + 1), (mask & ~split, depth + 1)]
    return [mask for mask, _ in leaves]


def get_node_depths(tree: Tree) -> np.ndarray:
    depths = np.zeros(len(tree.feature), int)
    for node in np.flatnonzero(tree.feature != LEAF):
        depths[[tree.left[node], tree.right[node]]] = depths[node] + 1
    return depths


@pytest.mark.parametrize(
    "shape",
    [
        {"max_depth": 3},
        {"num_leaves": 7},
        {"num_leaves": 6, "max_depth": 3, "reg_alpha": 2.0},
    ],
)
def test_sequential_boosting_matches_greedy_reference(train, shape):
    plan = Boosting(
        3, 0.3, class_weight="positive", min_child_samples=25, reg_lambda=1.0, **shape
    )
    splits = candidate_splits(train, plan.max_bins)
    log_odds = np.zeros(len(LABELS))
    weights = np.where(LABELS, (LABELS == 0).sum() / LABELS.sum(), 1.0)

    def regularized_sums(mask: np.ndarray) -> tuple[float, float]:
        probability = sigmoid(log_odds[mask])
        gradient = weights[mask] @ (probability - LABELS[mask])
        hessian = weights[mask] @ (probability - probability**2)
        return np.sign(gradient) * max(abs(gradient) - plan.reg_alpha, 0), hessian + 1

    for _ in range(3):
        for mask in greedy_leaves(
            splits,
            lambda m: regularized_sums(m)[0] ** 2 / regularized_sums(m)[1],
            plan.max_depth or 99,
            plan.num_leaves or 99,
            25,
        ):
            log_odds[mask] -= 0.3 * np.divide(*regularized_sums(mask))
    np.testing.assert_allclose(plan.fit(train).total(POINTS), log_odds, atol=1e-5)


def replay_boosting_rounds(plan: Boosting, train: TrainingSet):
    """Yield each tree with its sampled features and the per-row gradient, hessian and count it was fitted on."""
    base, *trees = plan.fit(train).trees
    weights = train.class_weights(plan.class_weight != "none")
    weights = (weights / weights[0] if plan.class_weight == "positive" else weights)[
        LABELS
    ]
    row_hashes = collect_sorted_by_key(
        train.rows.withColumn("lot", seeded_hash(0, "lot", "txn_id")), "lot"
    ).view(np.uint64)
    log_odds = base.predict(COLUMNS)
    num_features = len(COLUMNS)
    assert len(trees) == plan.n_estimators
    for tree_index, tree in enumerate(trees):
        probability = sigmoid(log_odds)
        sampled = draw_uniform(row_hashes, plan.seed, tree_index) < plan.subsample
        features = np.random.default_rng([plan.seed, tree_index]).permutation(
            num_features
        )[: int(plan.colsample_bytree * num_features)]
        gradient = weights * (probability - LABELS)
        hessian = weights * probability * (1 - probability)
        yield tree, features, sampled * np.array([gradient, hessian, sampled])
        log_odds = log_odds + tree.predict(COLUMNS)


@pytest.mark.parametrize(
    "name", ["gradient", "hist_gradient", "weighted", "leafwise", "symmetric"]
)
def test_catalog_boosters_split_greedily_on_current_gradients(train, monkeypatch, name):
    monkeypatch.setattr(passes, "PASSES_PER_CHECKPOINT", 7)
    plan = replace(MODELS[f"{name}_boosting"].learner, n_estimators=5)
    all_splits = np.reshape(
        candidate_splits(train, plan.max_bins), (len(COLUMNS), -1, len(LABELS))
    )

    def compute_gains(stats: np.ndarray, splits: np.ndarray) -> np.ndarray:
        sums = np.array([stats @ splits.T, stats @ ~splits.T])
        child_weight = sums[:, 1 if plan.second_order else 2]
        penalty = plan.reg_lambda + 1e-12
        gain = (sums[:, 0] ** 2 / (child_weight + penalty)).sum(0) - sums[:, 0].sum(
            0
        ) ** 2 / (child_weight.sum(0) + penalty)
        allowed = (sums[:, 1] >= plan.min_child_weight) & (
            sums[:, 2] >= plan.min_child_samples
        )
        return gain if plan.symmetric else gain * allowed.all(0)

    for tree, features, stats in replay_boosting_rounds(plan, train):
        splits, depths, node_masks = (
            np.vstack(all_splits[features]),
            get_node_depths(tree),
            {0: np.ones(len(LABELS), bool)},
        )
        candidate_gains, actual_gains, is_internal = [], [], tree.feature != LEAF
        for node in range(len(is_internal)):
            node_stats = stats * node_masks[node]
            goes_left = COLUMNS[tree.feature[node]] < tree.cut[node]
            node_masks[tree.left[node]], node_masks[tree.right[node]] = (
                node_masks[node] & goes_left,
                node_masks[node] & ~goes_left,
            )
            candidate_gains.append(compute_gains(node_stats, splits))
            actual_gains.append(compute_gains(node_stats, goes_left[None]).item())
            gradient, hessian, row_count = node_stats.sum(axis=1)
            expected_value = (
                0
                if is_internal[node]
                else -plan.learning_rate * gradient / (hessian + plan.reg_lambda)
            )
            assert (tree.value[node], tree.cover[node]) == pytest.approx(
                (expected_value, hessian), rel=1e-4, abs=1e-6
            )
            assert plan.symmetric or (
                hessian >= plan.min_child_weight - 1e-5
                and row_count >= plan.min_child_samples
            )
        candidate_gains, actual_gains = np.array(candidate_gains), np.array(
            actual_gains
        )
        split_groups = (
            [depths == depth for depth in range(depths.max())]
            if plan.symmetric
            else np.diag(is_internal)[is_internal]
        )
        for nodes in split_groups:
            assert actual_gains[nodes].sum() == pytest.approx(
                candidate_gains[nodes].sum(axis=0).max(), rel=1e-4, abs=1e-4
            )
        remaining_gains = candidate_gains[~is_internal & (depths != plan.max_depth)]
        if (~is_internal).sum() == plan.num_leaves:
            # Best-first expansion must reach every leaf before it selects a node that was not split.
            frontier = {0}
            while is_internal[
                best := max(
                    frontier,
                    key=lambda node: (
                        round(candidate_gains[node].max(), 4),
                        is_internal[node],
                    ),
                )
            ]:
                frontier = frontier - {best} | {tree.left[best], tree.right[best]}
            assert len(frontier) == plan.num_leaves
        else:
            assert (
                remaining_gains.sum(axis=0) if plan.symmetric else remaining_gains
            ).max(initial=0) < 1e-4


def test_boosted_tree_shap_values_sum_to_raw_prediction(train):
    for plan in Boosting(6, max_depth=4, min_child_weight=1), Boosting(
        3, max_depth=7, symmetric=True, reg_lambda=3
    ):
        model = plan.fit(train)
        reconstructed = Explainer(model).base_value + Explainer(model).explain(POINTS)[
            :, :-1
        ].sum(axis=1)
        np.testing.assert_allclose(reconstructed, model.total(POINTS), atol=1e-9)
        assert min(tree.cover.min() for tree in model.trees) > 0


def count_spark_jobs(spark, action: Callable) -> tuple[int, object]:
    """Run ``action`` and return the number of Spark jobs it triggered, along with its result."""
    jobs_before = spark._jsc.sc().dagScheduler().numTotalJobs()
    result = action()
    return spark._jsc.sc().dagScheduler().numTotalJobs() - jobs_before, result


@pytest.mark.parametrize(
    "learner", [Boosting(15, max_depth=3, subsample=0.8), Forest(5, max_depth=8)]
)
def test_concurrent_fits_share_spark_jobs(spark, train, learner):
    learners = [replace(learner, seed=seed) for seed in range(8)]
    learners[0].fit(train)
    single_jobs, single_model = count_spark_jobs(spark, lambda: learners[3].fit(train))
    concurrent_jobs, models = count_spark_jobs(
        spark,
        lambda: run_concurrently(
            spark, lambda estimator: estimator.fit(train), learners
        ),
    )
    assert concurrent_jobs <= 1.5 * single_jobs + 2
    np.testing.assert_array_equal(
        models[3].predict(POINTS), single_model.predict(POINTS)
    )


def test_failed_pass_does_not_abort_other_passes_in_same_job(spark, train):
    def count_rows(divisor: int) -> object:
        try:
            return train.run(
                lambda blocks: blocks.sum(lambda block: len(block.labels) // divisor)
            )
        except Exception as error:
            return "ZeroDivisionError" in str(error)

    assert run_concurrently(spark, count_rows, [1, 1, 0, 1]) == [
        len(LABELS),
        len(LABELS),
        True,
        len(LABELS),
    ]


@pytest.mark.parametrize("random_cuts", [False, True])
def test_deep_level_of_tree_batch_is_distributed_across_reducers(
    train, monkeypatch, random_cuts
):
    learner = Forest(6, max_depth=6, random_cuts=random_cuts)
    key_counts = []
    original_reduce = passes.DistributedBlocks.reduce_by_key
    expected = learner.fit(train).predict(POINTS)
    monkeypatch.setattr(forests, "COUNTS_PER_KEY", 16)
    monkeypatch.setattr(passes, "SHUFFLE_FAN_IN", 1)
    monkeypatch.setattr(
        passes.DistributedBlocks,
        "reduce_by_key",
        lambda *args: key_counts.append(args[2]) or original_reduce(*args),
    )
    np.testing.assert_array_equal(learner.fit(train).predict(POINTS), expected)
    assert max(key_counts) > 20


def test_symmetric_trees_share_one_split_per_level(train):
    for tree in (
        Boosting(4, max_depth=4, symmetric=True, reg_lambda=3.0).fit(train).trees[1:]
    ):
        assert len(tree.feature) == 31
        assert len(set(zip(get_node_depths(tree), tree.feature, tree.cut))) == 5


@pytest.mark.parametrize(
    "learner",
    [
        Boosting(
            12,
            num_leaves=9,
            subsample=0.7,
            colsample_bytree=0.5,
            class_weight="balanced",
        ),
        Forest(12, max_depth=4),
        Forest(12, max_depth=4, sample="balanced", random_cuts=True),
        BoostedStumps(5, members=2, undersample="per_member"),
    ],
    ids=["boosting", "forest", "random cuts", "stumps"],
)
def test_model_is_independent_of_row_order_and_partitioning(spark, train, learner):
    with TrainingSet(train.rows.repartition(3)) as repartitioned:
        expected = learner.fit(repartitioned).predict(POINTS)
        assert (
            replace(learner, seed=7).fit(repartitioned).predict(POINTS) != expected
        ).any()
    np.testing.assert_allclose(learner.fit(train).predict(POINTS), expected, rtol=1e-12)


def test_sample_is_bounded_stratified_and_matches_distributed_fit(train, monkeypatch):
    sample = TrainingSample.draw(train.rows, 500)
    assert (
        sample.counts == train.counts.part(500)
        and TrainingSample.draw(train.rows, 10**6).counts == train.counts
    )
    monkeypatch.setattr(training, "block_count", lambda row_count: 1)
    with TrainingSet(sample.rows) as distributed:
        for learner in Boosting(5, num_leaves=9, subsample=0.7), Forest(
            12, max_depth=3, random_cuts=True
        ):
            np.testing.assert_array_equal(
                learner.fit(sample).predict(POINTS),
                learner.fit(distributed).predict(POINTS),
            )


def test_tree_reduce_sums_many_blocks(spark, train, monkeypatch):
    monkeypatch.setattr(training, "BLOCK_ROWS", 16)
    monkeypatch.setattr(passes, "REDUCE_FAN_IN", 3)
    with TrainingSet(train.rows) as training_set:
        total = training_set.run(
            lambda blocks: blocks.sum(lambda block: block.features.sum(axis=0))
        )
    np.testing.assert_allclose(total, POINTS.sum(axis=0))


def test_passes_recover_from_task_failures_and_cache_eviction(
    spark, train, monkeypatch
):
    monkeypatch.setattr(passes, "PASSES_PER_CHECKPOINT", 3)
    learner = Boosting(8, max_depth=2, subsample=0.8)
    expected = learner.fit(train).predict(POINTS)
    original_sum_all = passes.DistributedBlocks._sum_all

    def sum_all_with_faults(
        blocks: passes.DistributedBlocks, map_fns: list[Callable]
    ) -> object:
        def fail_once(*block_and_states: object) -> int:
            if (
                TaskContext.get().partitionId()
                == TaskContext.get().attemptNumber()
                == 0
            ):
                raise RuntimeError("made-up loss of a task")
            return 0

        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_sum_all(blocks, [*map_fns, fail_once])[:-1]

    monkeypatch.setattr(passes.DistributedBlocks, "_sum_all", sum_all_with_faults)
    with TrainingSet(train.rows) as training_set:
        np.testing.assert_array_equal(
            learner.fit(training_set).predict(POINTS), expected
        )


def test_tree_without_sampling_matches_greedy_gini_reference(train):
    weights = train.class_weights(True)[LABELS]
    expected = np.zeros(len(LABELS))

    def gini_purity(mask: np.ndarray) -> float:
        return (np.bincount(LABELS[mask], weights[mask]) ** 2).sum() / weights[
            mask
        ].sum()

    for mask in greedy_leaves(candidate_splits(train, 32), gini_purity, 3, 99, 30):
        expected[mask] = np.average(LABELS[mask], weights=weights[mask])
    model = Forest(
        1, max_depth=3, max_features="all", sample="all", min_samples_leaf=30
    ).fit(train)
    np.testing.assert_allclose(model.predict(POINTS), expected)


def test_extra_trees_leaf_values_equal_leaf_fraud_rate(train):
    plan = Forest(
        11,
        max_depth=7,
        sample="all",
        random_cuts=True,
        balanced=False,
        min_samples_split=12,
        min_samples_leaf=3,
    )
    trees = plan.fit(train).trees
    assert len({tree.cut[0] for tree in trees}) == 11
    for tree in trees:
        leaves = tree.leaves(COLUMNS)
        is_leaf = tree.feature == LEAF
        leaf_sizes = np.bincount(leaves)[is_leaf]
        np.testing.assert_allclose(
            tree.value[is_leaf], np.bincount(leaves, LABELS)[is_leaf] / leaf_sizes
        )
        assert (
            leaf_sizes.min() >= 3
            and (tree.cover[~is_leaf] >= 12).all()
            and get_node_depths(tree).max() <= 7
        )


def test_balanced_forest_trains_each_tree_on_equal_class_counts(train):
    for tree in (
        Forest(5, max_depth=3, sample="balanced", balanced=False).fit(train).trees
    ):
        assert (tree.cover[0], tree.value @ tree.cover) == (
            2 * LABELS.sum(),
            pytest.approx(LABELS.sum()),
        )


def test_balanced_sampler_is_exact_and_uniform_across_blocks():
    blocks = np.split(LABELS[:200], [3, 50, 51, 140])
    offsets = np.cumsum(
        [[0, 0], *(np.bincount(block, minlength=2) for block in blocks)], axis=0
    )
    sampler = BalancedSampler(offsets, int(offsets[-1, 1]))
    draw_counts = np.zeros(200)
    for seed in range(1000):
        indices = np.concatenate(
            [
                offsets[i].sum() + sampler.for_block(i).draw(block, False, seed)
                for i, block in enumerate(blocks)
            ]
        )
        assert np.bincount(LABELS[np.unique(indices)]).tolist() == [sampler.size] * 2
        draw_counts[indices] += 1
    np.testing.assert_allclose(
        draw_counts[LABELS[:200] == 0] / 1000, sampler.size / offsets[-1, 0], atol=0.05
    )


def test_boosted_stumps_match_adaboost_reference(train):
    splits, weights, votes, total_alpha = (
        candidate_splits(train, 16),
        np.ones(len(LABELS)),
        np.zeros(len(LABELS)),
        0.0,
    )

    def gini_purity(mask: np.ndarray) -> float:
        return (np.bincount(LABELS[mask], weights[mask]) ** 2).sum() / weights[
            mask
        ].sum()

    for _ in range(8):
        predictions = np.zeros(len(LABELS))
        for mask in greedy_leaves(splits, gini_purity, 1, 2, 1):
            predictions[mask] = np.average(LABELS[mask], weights=weights[mask]) > 0.5
        error = np.average(predictions != LABELS, weights=weights)
        alpha = 0.5 * np.log((1 - error) / error)
        weights *= np.exp(alpha * (predictions != LABELS))
        votes = votes + alpha * (2 * predictions - 1)
        total_alpha = total_alpha + alpha
    model = BoostedStumps(8, learning_rate=0.5, max_bins=16).fit(train)
    np.testing.assert_allclose(model.predict(POINTS), sigmoid(2 * votes / total_alpha))


@pytest.mark.parametrize(
    "learner",
    [
        Boosting(3, max_depth=2),
        Forest(2),
        Forest(2, random_cuts=True),
        BoostedStumps(3),
    ],
)
def test_constant_features_produce_constant_score(spark, learner):
    with TrainingSet(
        create_features_df(spark, np.ones((40, 3)), [0, 1] * 20)
    ) as training_set:
        scores = learner.fit(training_set).predict(np.ones((2, 3)))
    assert 0.3 < scores[0] == scores[1] < 0.7


def test_gradients_below_root_are_computed_only_for_requested_nodes(monkeypatch):
    bins = np.random.default_rng(0).integers(0, 32, (3, len(LABELS)), np.uint8)
    block = ColumnarBlock(
        np.arange(len(LABELS), dtype=np.uint64), LABELS.astype(np.uint8), bins, None
    )
    stump = Tree(
        *map(
            np.array,
            (
                [0, LEAF, LEAF],
                [2, 0, 0],
                [1, LEAF, LEAF],
                [2, LEAF, LEAF],
                [0.0, 0.5, -0.5],
            ),
        )
    )
    sigmoid_inputs = []
    monkeypatch.setattr(
        boosting,
        "sigmoid",
        lambda log_odds: sigmoid_inputs.extend(log_odds) or sigmoid(log_odds),
    )
    margins = boosting._MarginState.start(np.ones(2), 0.0, block)
    margins.measure(
        block,
        Boosting(max_depth=2),
        {0: stump},
        boosting._HistogramRequest(1, np.arange(3), stump, [1]),
    )
    assert sigmoid_inputs == [0.5] * (bins[0] < 2).sum()


@pytest.mark.parametrize(("nodes", "width"), [(1, 32), (3, 5), (4, 8), (9, 32)])
def test_joint_histograms_reduce_to_per_feature_histograms(nodes, width):
    rng = np.random.default_rng(1)
    bins = rng.integers(0, width, (5, 4000), np.uint8)
    node_indices = rng.integers(0, nodes, 4000)
    grad_hess = rng.integers(-9, 9, 4000) + 1j
    expected = np.zeros((nodes, 5, width), complex)
    np.add.at(
        expected,
        (node_indices, np.arange(5)[:, None], bins),
        np.tile(grad_hess, (5, 1)),
    )
    np.testing.assert_array_equal(
        boosting._build_histograms(bins, node_indices, grad_hess, nodes, width),
        expected,
    )


def test_large_trees_match_between_single_task_and_distributed_fit(spark, monkeypatch):
    monkeypatch.setattr(training, "block_count", lambda row_count: 1)
    df = create_features_df(
        spark, POINTS, np.random.default_rng(2).integers(0, 2, len(POINTS))
    )
    learner = Boosting(2, max_depth=10, symmetric=True, subsample=0.9, reg_lambda=1.0)
    with TrainingSet(df) as train:
        model = learner.fit(train)
    assert len(model.trees[-1].feature) > 1024
    np.testing.assert_array_equal(
        model.predict(POINTS), learner.fit(TrainingSample(df)).predict(POINTS)
    )


def test_collected_histograms_are_compressed(spark):
    learner = Boosting(2, max_depth=6, symmetric=True, reg_lambda=3.0)
    with TrainingSet(
        create_features_df(spark, *generate_classification_data(2000, 32))
    ) as training_set:
        replace(learner, n_estimators=1, max_depth=1).fit(training_set)
        stages, _ = capture_stages(spark, lambda: learner.fit(training_set))
    num_tasks = max(stage.numTasks() for stage in stages)
    num_nodes = 2 * 32
    cells_per_node = 3 * 32 * learner.max_bins
    assert (
        sum(stage.resultSize() for stage in stages)
        < num_tasks * num_nodes * cells_per_node * 8 / 3
    )


def test_sum_preserves_full_int64_range(train):
    values = np.array([[0, -1, 255], [2**63 - 1, -(2**63), 2**40]]).T
    np.testing.assert_array_equal(
        train.run(
            lambda blocks: blocks.sum(lambda block: values * (block.number == 0))
        ),
        values,
    )
