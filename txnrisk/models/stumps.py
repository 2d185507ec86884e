"""AdaBoost over decision stumps (Freund and Schapire, 1997), with optional balanced undersampling.

Any number of stumps can be summed into one small table of votes per feature and bin. Sample weights
are derived from that table, so a pass needs no per-row state and a failed task can simply be retried.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np

from txnrisk.functions.numbers import DEFAULT_SEED
from txnrisk.models.base import Learner
from txnrisk.models.binning import (
    Binning,
    BalancedSampler,
    ColumnarBlock,
    to_columnar_blocks,
)
from txnrisk.models.passes import DistributedBlocks
from txnrisk.models.training import TrainingSet
from txnrisk.models.trees import LEAF, Tree, TreeEnsemble
from txnrisk.operators.splitting import ClassCounts
from txnrisk.vectors import gather

PERFECT_ERROR = 1e-12


@dataclass(frozen=True)
class BoostedStumps(Learner):
    """Hyperparameters for an averaged ensemble of ``members`` boosted models of up to ``n_estimators`` stumps each.

    ``undersample`` is ``never``; ``per_member``, where each member is trained on its own balanced sample
    (Liu, Wu and Zhou, 2009); or ``per_stump``, where each stump is fitted on a new balanced sample but
    evaluated on all rows (Seiffert et al., 2010).
    """

    n_estimators: int = 300
    learning_rate: float = 0.05
    members: int = 1
    undersample: str = "never"
    max_bins: int = 128
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.undersample not in ("never", "per_member", "per_stump"):
            raise ValueError(f"Unknown undersample {self.undersample!r}")

    def fit(self, train: TrainingSet) -> TreeEnsemble:
        train.require_both_classes()
        return train.run(partial(_fit_boosted_stumps, self, train.counts))


def _histogram(
    labels: np.ndarray, bins: np.ndarray, weights: np.ndarray, num_bins: int
) -> np.ndarray:
    """Sum the weights by feature, class and bin."""
    offsets = labels.astype(np.intp) * num_bins
    return np.array(
        [np.bincount(offsets + column, weights, 2 * num_bins) for column in bins]
    ).reshape(-1, 2, num_bins)


def _weighted_histograms(
    plan: BoostedStumps, votes: dict[int, np.ndarray], step: int, block: ColumnarBlock
) -> list:
    """Build each member's histogram for evaluating the next stump and, if different, the one for fitting it."""
    results = []
    for member, vote_table in votes.items():
        labels, bins, sampler = block.labels, block.columns, block.quota
        if plan.undersample == "per_member":
            rows = sampler.draw(labels, False, plan.seed, member)
            labels, bins = labels[rows], bins[:, rows]
        fraud_vote = sum(
            gather(lookup, column)
            for lookup, column in zip(vote_table, bins, strict=True)
            if lookup.any()
        )
        weights = np.exp((0.5 - labels) * fraud_vote)
        results.append([_histogram(labels, bins, weights, plan.max_bins)])
        if plan.undersample == "per_stump":
            rows = sampler.draw(labels, False, plan.seed, member, step)
            results[-1].append(
                _histogram(labels[rows], bins[:, rows], weights[rows], plan.max_bins)
            )
    return results


def _split_weight_fractions(histogram: np.ndarray) -> np.ndarray:
    """Return weight fractions indexed by split side, class, feature and threshold."""
    cumulative = (histogram / histogram[0].sum()).cumsum(axis=-1).transpose(1, 0, 2)
    return np.array([cumulative[..., :-1], cumulative[..., -1:] - cumulative[..., :-1]])


def _fit_next_stump(
    plan: BoostedStumps, eval_histogram: np.ndarray, fit_histogram: np.ndarray
) -> tuple[Tree, float]:
    """Return the lowest-impurity stump and its weighted error. Each leaf votes for its weighted majority class."""
    fit_fractions = _split_weight_fractions(fit_histogram)
    impurity = (fit_fractions.prod(axis=1) / (fit_fractions.sum(axis=1) + 1e-300)).sum(
        axis=0
    )
    # Round so that floating-point noise from summation order cannot break ties between equally good splits.
    feature, last_left_bin = np.unravel_index(
        impurity.round(13).argmin(), impurity.shape
    )
    predicts_fraud = (
        fit_fractions[:, 1, feature, last_left_bin]
        > fit_fractions[:, 0, feature, last_left_bin]
    )
    eval_fractions = _split_weight_fractions(eval_histogram)[
        :, :, feature, last_left_bin
    ]
    error = float(
        np.clip(eval_fractions[[0, 1], 1 - predicts_fraud].sum(), PERFECT_ERROR, 0.5)
    )
    vote = plan.learning_rate * math.log((1 - error) / error)
    covers = np.maximum(eval_fractions.sum(axis=1), PERFECT_ERROR)
    nodes = [(feature, last_left_bin + 1, 1, 2, 0.0, covers.sum())]
    nodes += [
        (LEAF, 0, LEAF, LEAF, vote if fraud else -vote, cover)
        for fraud, cover in zip(predicts_fraud, covers)
    ]
    return Tree(*map(np.array, zip(*nodes, strict=True))), error


def _normalize_votes(stumps: list[Tree]) -> list[Tree]:
    """Scale the votes so that a tie gives log-odds of 0 and a unanimous vote gives plus or minus 2."""
    nonzero_stumps = [stump for stump in stumps if stump.value.any()]
    total = sum(abs(stump.value[1]) for stump in nonzero_stumps)
    return [
        stump._replace(value=2 * stump.value / total) for stump in nonzero_stumps
    ] or stumps[:1]


def _fit_boosted_stumps(
    plan: BoostedStumps, counts: ClassCounts, blocks: DistributedBlocks
) -> TreeEnsemble:
    binning = Binning.of(blocks, plan.max_bins)
    sampler = (
        None
        if plan.undersample == "never"
        else BalancedSampler.balanced(blocks, counts)
    )

    members: list[list[Tree]] = [[] for _ in range(plan.members)]
    votes = {
        member: np.zeros((len(binning.edges), plan.max_bins))
        for member in range(plan.members)
    }
    binned = to_columnar_blocks(blocks, binning, sampler, light=True)
    for step in range(plan.n_estimators):
        histograms = binned.sum(partial(_weighted_histograms, plan, votes, step))
        for member, member_histograms in zip(list(votes), histograms, strict=True):
            stump, error = _fit_next_stump(
                plan, member_histograms[0], member_histograms[-1]
            )
            members[member].append(stump)
            votes[member][stump.feature[0]] += np.where(
                np.arange(plan.max_bins) < stump.cut[0], *stump.value[1:]
            )
            # Stop early on a perfect stump, or on one no better than chance unless the next step resamples.
            if error == PERFECT_ERROR or (
                error == 0.5 and plan.undersample != "per_stump"
            ):
                del votes[member]
        if not votes:
            break

    members = list(map(_normalize_votes, members))
    trees = tuple(binning.restore(stump) for stumps in members for stump in stumps)
    return TreeEnsemble(
        trees, member_sizes=tuple(map(len, members)) if plan.members > 1 else ()
    )
