"""Anomaly detectors trained on legitimate rows only."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, lit, pmod, sequence

from txnrisk.columns import FEATURES_COLUMN, KEY_COLUMN
from txnrisk.functions.numbers import DEFAULT_SEED, seeded_hash, seeded_uniform
from txnrisk.models.base import OUTPUT, ArrayModel, Learner, apply_to_feature_batches
from txnrisk.models.optimize import ObjectiveEvaluation, minimize
from txnrisk.models.passes import Block, DistributedBlocks, add
from txnrisk.models.training import TrainingSet, iter_batches
from txnrisk.models.trees import LEAF, Tree, TreeEnsemble, collect_trees, to_node_table
from txnrisk.operators.relational import top_n_per_group
from txnrisk.operators.rows import filter_by_class
from txnrisk.session import ship_package, get_min_parallelism
from txnrisk.sources.tables import SCHEMAS
from txnrisk.vectors import rowwise_product, sigmoid, to_matrix

KERNEL_BATCH_ROWS = 1 << 9

# Oversample each tree's candidate rows by this factor so sampling variance does not leave it with too few.
_OVERSAMPLING_FACTOR = 3

# Below this curvature of the smoothed hinge loss, a row's contribution to the Hessian is lost to rounding.
_MIN_VARIANCE = 1e-20


def _normal_rows(train: TrainingSet) -> DataFrame:
    if not train.counts.non_frauds:
        raise ValueError("The training set has no legitimate rows to learn from")
    return filter_by_class(train.rows, 0)


def expected_path_length(n: int) -> float:
    """Return the mean depth at which a random tree isolates one of ``n`` rows."""
    return (
        max(n - 1.0, 0.0)
        if n <= 2
        else 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    )


@dataclass(frozen=True)
class IsolationForest(Learner):
    """Random trees fitted on small subsamples; anomalies have shorter path lengths (Liu, Ting and Zhou, 2008)."""

    n_estimators: int = 300
    sample_rows: int = 256
    seed: int = DEFAULT_SEED

    def _samples(self, normal_df: DataFrame, num_rows: int) -> DataFrame:
        """Draw a uniform sample for each tree. Only rows that are candidates for at least one tree are shuffled."""
        draws_per_row = (
            _OVERSAMPLING_FACTOR
            * max(self.sample_rows, 64)
            * self.n_estimators
            / num_rows
        )
        if draws_per_row >= self.n_estimators:
            tree_ids = sequence(lit(0), lit(self.n_estimators - 1))
        else:
            normal_df = normal_df.filter(
                seeded_uniform(self.seed, "offered", KEY_COLUMN) < draws_per_row
            )
            draws = sequence(lit(1), lit(math.ceil(draws_per_row)))
            tree_ids = F.transform(
                draws,
                lambda draw: pmod(
                    seeded_hash(self.seed, "tree", KEY_COLUMN, draw), self.n_estimators
                ),
            )
        candidates_df = normal_df.withColumn(
            "tree_no", explode(array_distinct(tree_ids))
        )
        sort_key = seeded_hash(self.seed, "sample", "tree_no", KEY_COLUMN)
        return top_n_per_group(
            candidates_df, ["tree_no"], [sort_key], self.sample_rows, "sample_no"
        )

    def _grow(self, key: tuple, sample: pa.Table) -> pa.Table:
        """Build one isolation tree. Leaf values are path lengths normalized by the expected path length."""
        tree_no = key[0].as_py()
        rng = np.random.default_rng([self.seed, tree_no])
        max_depth = math.ceil(math.log2(max(len(sample), 2)))
        expected_length = expected_path_length(len(sample))
        queue = [(to_matrix(sample[FEATURES_COLUMN]), 0)]
        nodes = []
        for rows, depth in queue:
            splittable_features = (
                np.flatnonzero((rows != rows[0]).any(axis=0))
                if depth < max_depth and len(rows) > 1
                else []
            )
            if len(splittable_features) == 0:
                normalized_length = (
                    (depth + expected_path_length(len(rows))) / expected_length
                    if expected_length
                    else 1.0
                )
                nodes.append((LEAF, 0.0, LEAF, LEAF, normalized_length, len(rows)))
                continue
            feature = splittable_features[rng.integers(len(splittable_features))]
            low = rows[:, feature].min()
            high = rows[:, feature].max()
            threshold = max(rng.uniform(low, high), np.nextafter(low, high))
            nodes.append(
                (feature, threshold, len(queue), len(queue) + 1, 0.0, len(rows))
            )
            queue += [
                (rows[rows[:, feature] < threshold], depth + 1),
                (rows[rows[:, feature] >= threshold], depth + 1),
            ]
        return to_node_table((Tree(*map(np.array, zip(*nodes, strict=True))),), tree_no)

    def fit(self, train: TrainingSet) -> TreeEnsemble:
        ship_package(train.spark)
        samples_df = self._samples(_normal_rows(train), train.counts.non_frauds).select(
            "tree_no", FEATURES_COLUMN
        )
        by_tree = samples_df.repartition(
            min(self.n_estimators, get_min_parallelism(train.spark)), "tree_no"
        ).groupBy("tree_no")
        nodes_df = by_tree.applyInArrow(
            lambda key, sample: self._grow(key, sample), SCHEMAS["serving_trees"]
        )
        return TreeEnsemble(collect_trees(nodes_df), link="isolation")


def _rbf_kernel(
    rows: np.ndarray, landmarks: np.ndarray, gamma: float, matmul=np.matmul
) -> np.ndarray:
    sq_distances = (rows**2).sum(axis=1)[:, None] + (landmarks**2).sum(axis=1)
    sq_distances -= matmul(rows, 2 * landmarks.T)
    np.maximum(sq_distances, 0.0, out=sq_distances)
    return np.exp(np.multiply(sq_distances, -gamma, out=sq_distances), out=sq_distances)


@dataclass(frozen=True)
class OneClassSvmModel(ArrayModel):
    """Outputs ``level`` minus a weighted sum of RBF kernels centered on the landmarks. Positive values are outliers."""

    landmarks: np.ndarray
    weights: np.ndarray
    gamma: float
    level: float

    @property
    def output_kind(self) -> str:
        return "anomaly"

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's decision value, which is positive outside the decision boundary."""
        batches = np.split(
            features, range(KERNEL_BATCH_ROWS, len(features), KERNEL_BATCH_ROWS)
        )
        kernels = (
            _rbf_kernel(batch, self.landmarks, self.gamma, rowwise_product)
            for batch in batches
        )
        return self.level - np.concatenate(
            [(kernel * self.weights).sum(axis=1) for kernel in kernels]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            OUTPUT, apply_to_feature_batches(df.sparkSession, self.predict)
        )


@dataclass(frozen=True)
class OneClassSvm(Learner):
    """An RBF one-class SVM that treats a fraction ``nu`` of the legitimate rows as outliers (Schoelkopf et al., 2001).

    ``nu`` defaults to the training set's fraud rate. The exact problem needs the full kernel matrix, so this uses
    a Nystroem approximation with random landmarks (Williams and Seeger, 2001) and a hinge loss with progressively
    less smoothing. All legitimate rows contribute to the loss.
    """

    nu: float | None = None
    landmarks: int = 128
    smoothings: tuple[float, ...] = (0.2, 0.05, 0.0125)
    seed: int = DEFAULT_SEED

    def fit(self, train: TrainingSet) -> OneClassSvmModel:
        normal_df = _normal_rows(train)
        num_rows = train.counts.non_frauds
        nu = self.nu or max(train.counts.frauds, 0.5) / train.counts.total
        landmarks_df = (
            normal_df.orderBy(seeded_hash(self.seed, "landmark", KEY_COLUMN))
            .limit(self.landmarks)
            .select(FEATURES_COLUMN)
        )
        model = train.run(
            partial(
                self._solve,
                to_matrix(landmarks_df.toArrow()[FEATURES_COLUMN]),
                nu,
                num_rows,
            )
        )
        # Without smoothing, the optimal offset leaves exactly a fraction nu of the rows outside the boundary.
        (correction,) = model.transform(normal_df).approxQuantile(
            OUTPUT, [1 - nu], nu / 50
        )
        return OneClassSvmModel(
            model.landmarks, model.weights, model.gamma, model.level - correction
        )

    def _solve(
        self, landmarks: np.ndarray, nu: float, num_rows: int, blocks: DistributedBlocks
    ) -> OneClassSvmModel:
        def compute_power_sums(block: Block) -> np.ndarray:
            rows = block.features[block.labels == 0]
            return np.array([rows.sum(), (rows**2).sum()])

        mean, mean_square = blocks.sum(compute_power_sums) / (
            num_rows * landmarks.shape[1]
        )
        gamma = (
            float(1 / (landmarks.shape[1] * (mean_square - mean**2)))
            if mean_square > mean**2
            else 1.0
        )
        gram = _rbf_kernel(landmarks, landmarks, gamma)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        is_significant = eigenvalues > 1e-9 * eigenvalues[-1]
        basis = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        # The parameter vector holds the coefficients in this basis, followed by the offset (``level``).
        to_weights = np.block(
            [[basis, np.zeros((len(basis), 1))], [np.zeros(basis.shape[1]), 1.0]]
        )
        penalty = np.append(np.ones(basis.shape[1]), 0.0)

        def evaluate(width: float, params: np.ndarray) -> ObjectiveEvaluation:
            hinge_totals = blocks.sum(
                partial(
                    _smoothed_hinge_loss, landmarks, gamma, to_weights @ params, width
                )
            )
            value, gradient, hessian = (
                total / (nu * num_rows) for total in hinge_totals
            )
            loss = ObjectiveEvaluation(
                value - params[-1],
                gradient @ to_weights - (1 - penalty),
                to_weights.T @ hessian @ to_weights,
            )
            return loss.penalized(params, penalty)

        params = np.append(
            gram.mean(axis=0) @ basis, np.quantile(gram.mean(axis=0), nu)
        )
        for smoothing in self.smoothings:
            width = smoothing * max(float(params[:-1] @ params[:-1]), 1e-12)
            params, _ = minimize(partial(evaluate, width), params, 1e-3, 30)
        return OneClassSvmModel(
            landmarks, basis @ params[:-1], gamma, float(params[-1])
        )


def _smoothed_hinge_loss(
    landmarks: np.ndarray, gamma: float, weights: np.ndarray, width: float, block: Block
) -> tuple:
    """Return the total softplus loss of legitimate rows, and its gradient and Hessian w.r.t. the weights and offset."""
    # One matrix product computes all kernel exponents. The last column is 0, which gives the constant term for the offset.
    factors = np.vstack(
        [2 * landmarks.T, -np.ones(len(landmarks)), -(landmarks**2).sum(axis=1)]
    )
    factors, signs = np.pad(gamma * factors, ((0, 0), (0, 1))), np.append(
        -np.ones(len(landmarks)), 1.0
    )

    def evaluate_batch(batch: Block) -> tuple:
        features = batch.features[batch.labels == 0]
        kernel = (
            np.column_stack(
                [
                    features,
                    np.einsum("ij,ij->i", features, features),
                    np.ones(len(features)),
                ]
            )
            @ factors
        )
        np.exp(np.minimum(kernel, 0.0, out=kernel), out=kernel)
        margins = kernel @ (signs * weights) / width
        slope = sigmoid(margins)
        curvature = slope * (1 - slope)
        hessian_factor = kernel[curvature > _MIN_VARIANCE]
        hessian_factor *= np.sqrt(curvature[curvature > _MIN_VARIANCE] / width)[:, None]
        return (
            width * np.logaddexp(0.0, margins).sum(),
            slope @ kernel,
            hessian_factor.T @ hessian_factor,
        )

    value, gradient, hessian = reduce(
        add, map(evaluate_batch, iter_batches(block, KERNEL_BATCH_ROWS))
    )
    return value, signs * gradient, np.outer(signs, signs) * hessian
