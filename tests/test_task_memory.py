"""Training tasks use little memory beyond the block they process."""

from __future__ import annotations

import tracemalloc
import weakref
from collections.abc import Callable

import numpy as np

from tests.samples import generate_classification_data, create_features_df
from txnrisk.models import anomaly, passes
from txnrisk.models.forests import Forest
from txnrisk.models.linear import PenalizedLinear, StochasticLogistic
from txnrisk.models.passes import BLOCK_ROWS, Block, LocalBlocks
from txnrisk.models.training import TrainingSample
from txnrisk.models.trees import LEAF, Tree

POINTS, LABELS = generate_classification_data(BLOCK_ROWS, 32)
BLOCK = Block(
    0, np.arange(BLOCK_ROWS, dtype=np.uint64), LABELS.astype(np.uint8), POINTS
)


def measure_peak_memory(action: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_block_is_serialized_in_small_chunks_and_reassembled(spark):
    train = TrainingSample(create_features_df(spark, POINTS[:25_000], LABELS[:25_000]))
    assert train._packed(1).selectExpr("max(length(features))").first()[0] <= 1 << 20
    block = train.run(lambda blocks: blocks.sum(lambda full_block: full_block))
    assert (np.sort(block.lots.view(np.int64)) == block.lots.view(np.int64)).all()
    output_order = block.features[:, 0].argsort()
    input_order = POINTS[:25_000, 0].argsort()
    np.testing.assert_array_equal(block.features[output_order], POINTS[input_order])
    np.testing.assert_array_equal(block.labels[output_order], LABELS[input_order])


def test_newton_pass_does_not_copy_block():
    learner = PenalizedLinear("squared_hinge", max_iter=2)
    assert (
        measure_peak_memory(lambda: learner._solve(np.ones(2), 32, LocalBlocks(BLOCK)))
        < POINTS.nbytes / 4
    )


def test_sgd_epoch_copies_block_at_most_once():
    learner = StochasticLogistic(max_epochs=1)
    assert (
        measure_peak_memory(
            lambda: learner._solve(np.ones(2), BLOCK_ROWS, 32, LocalBlocks(BLOCK))
        )
        < 1.5 * POINTS.nbytes
    )


def test_merged_class_counts_use_narrow_dtype_without_overflow(spark, monkeypatch):
    merged = []
    original_reduce = passes.LocalBlocks.reduce_by_key

    def record_self_merge(
        blocks: LocalBlocks,
        map_fn: Callable,
        num_keys: int,
        merge: Callable,
        finalize: Callable,
    ) -> dict:
        merged.extend(
            (counts.values, merge(counts, counts).values)
            for _, counts in blocks.sum(map_fn)
        )
        return original_reduce(blocks, map_fn, num_keys, merge, finalize)

    monkeypatch.setattr(passes.LocalBlocks, "reduce_by_key", record_self_merge)
    monkeypatch.setattr(
        TrainingSample,
        "run",
        lambda _, fit: fit(
            LocalBlocks(Block(0, *(field[:4000] for field in BLOCK[1:])))
        ),
    )
    Forest(2, max_depth=6).fit(
        TrainingSample(create_features_df(spark, POINTS[:4000], LABELS[:4000]))
    )
    assert max(total.itemsize for _, total in merged) == 2
    assert all((total == 2 * single.astype(int)).all() for single, total in merged)


def test_smoothed_hinge_loss_does_not_materialize_full_kernel_matrix():
    landmarks = POINTS[:128]
    weights = np.append(np.full(128, 1 / 128), 0.05)
    smoothing = 0.002
    assert (
        measure_peak_memory(
            lambda: anomaly._smoothed_hinge_loss(
                landmarks, 1 / 32, weights, smoothing, BLOCK
            )
        )
        < POINTS.nbytes / 4
    )
    kernel = anomaly._rbf_kernel(POINTS[LABELS == 0], landmarks, 1 / 32)
    design = np.column_stack([-kernel, np.ones(len(kernel))])
    violation = design @ weights / smoothing
    slope = 1 / (1 + np.exp(-violation))
    expected = (
        smoothing * np.logaddexp(0, violation).sum(),
        slope @ design,
        (design.T * slope * (1 - slope) / smoothing) @ design,
    )
    for actual, reference in zip(
        anomaly._smoothed_hinge_loss(landmarks, 1 / 32, weights, smoothing, BLOCK),
        expected,
        strict=True,
    ):
        np.testing.assert_allclose(actual, reference, rtol=1e-10)


def test_tree_predict_does_not_retain_reference_to_input():
    stump = Tree(
        *map(
            np.array,
            (
                [0, LEAF, LEAF],
                [0.0] * 3,
                [1, LEAF, LEAF],
                [2, LEAF, LEAF],
                [0.0, -1.0, 1.0],
            ),
        )
    )
    columns = POINTS.T.copy()
    columns_ref = weakref.ref(columns)
    np.testing.assert_array_equal(
        stump.predict(columns), np.where(POINTS[:, 0] < 0, -1, 1)
    )
    del columns
    assert columns_ref() is None
