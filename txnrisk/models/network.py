"""A feed-forward ReLU network, trained with local Adam updates that are averaged every epoch."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from txnrisk.functions.numbers import DEFAULT_SEED
from txnrisk.models.base import OUTPUT, ArrayModel, Learner, apply_to_feature_batches
from txnrisk.models.passes import Block, DistributedBlocks
from txnrisk.models.training import TrainingSet, draw_uniform
from txnrisk.operators.splitting import ClassCounts
from txnrisk.vectors import rowwise_product, sigmoid

# Adam's moment decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
ADAM_EPSILON = 1e-8


@dataclass(frozen=True)
class NetworkModel(ArrayModel):
    """A network with the given layer ``sizes``, with all weights and biases flattened into one vector."""

    parameters: np.ndarray
    sizes: list[int]

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return views of each layer's weights and biases."""
        end_offsets = np.cumsum(
            [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self.sizes)]
        )
        layer_params = zip(
            np.split(self.parameters, end_offsets[:-1]), self.sizes[1:], strict=True
        )
        return [
            (params[:-fan_out].reshape(-1, fan_out), params[-fan_out:])
            for params, fan_out in layer_params
        ]

    def activations(self, features: np.ndarray, matmul=np.matmul) -> list[np.ndarray]:
        """Run a forward pass and return each layer's input, followed by the log-odds."""
        *hidden_layers, (weights, biases) = self.layers()
        layer_inputs = [features]
        for hidden_weights, hidden_biases in hidden_layers:
            layer_inputs.append(
                np.maximum(
                    matmul(layer_inputs[-1], hidden_weights) + hidden_biases, 0.0
                )
            )
        return [*layer_inputs, (matmul(layer_inputs[-1], weights) + biases)[:, 0]]

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, l2: float
    ) -> np.ndarray:
        """Return the gradient of (summed log loss + ``l2`` / 2 * squared weights), divided by the batch size."""
        *layer_inputs, log_odds = self.activations(features)
        error = (sigmoid(log_odds) - labels)[:, None]
        gradients = []
        for layer_input, (weights, _) in zip(
            reversed(layer_inputs), reversed(self.layers()), strict=True
        ):
            gradients += [
                error.sum(axis=0),
                (layer_input.T @ error + l2 * weights).ravel(),
            ]
            error = (error @ weights.T) * (layer_input > 0)
        return np.concatenate(gradients[::-1]) / len(labels)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the fraud probability of each row."""
        return sigmoid(self.activations(features, rowwise_product)[-1])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            OUTPUT, apply_to_feature_batches(df.sparkSession, self.predict)
        )


@dataclass(frozen=True)
class NeuralNetwork(Learner):
    """Trains the network with early stopping, keeping the parameters with the lowest validation loss."""

    hidden_sizes: tuple[int, ...] = (64, 32)
    l2: float = 1e-4
    learning_rate: float = 1e-3
    batch_size: int = 512
    max_epochs: int = 50
    held_back_share: float = 0.1
    patience: int = 10
    seed: int = DEFAULT_SEED

    def fit(self, train: TrainingSet) -> NetworkModel:
        train.require_both_classes()
        return train.run(
            partial(self._train, self._initial(train.feature_count, train.counts))
        )

    def _initial(self, feature_count: int, counts: ClassCounts) -> NetworkModel:
        """Initialise the weights uniformly (Glorot and Bengio, 2010) and the output bias to the training log-odds."""
        sizes = [feature_count, *self.hidden_sizes, 1]
        rng = np.random.default_rng(self.seed)
        layers = [
            rng.uniform(-1, 1, (n + 1) * m) * np.sqrt(6 / (n + m))
            for n, m in pairwise(sizes)
        ]
        layers[-1][-1] = np.log(counts.frauds / counts.non_frauds)
        return NetworkModel(np.concatenate(layers), sizes)

    def _local_epoch(
        self,
        sizes: list[int],
        state: np.ndarray,
        steps: float,
        epoch: int,
        block: Block,
    ) -> tuple:
        """Run one epoch of Adam on a block.

        Returns the validation loss before the epoch, the updated Adam state and step count (both multiplied
        by the training row count), and the training row count.
        """
        validation_mask = draw_uniform(block.lots, self.seed) < self.held_back_share
        state = state.copy()
        parameters, first_moment, second_moment = state
        model = NetworkModel(parameters, sizes)
        log_odds = model.activations(block.features[validation_mask])[-1]
        loss = (
            np.logaddexp(0.0, log_odds) - block.labels[validation_mask] * log_odds
        ).sum()

        train_indices = np.random.default_rng(
            [self.seed, epoch, block.number]
        ).permutation(np.flatnonzero(~validation_mask))
        for start in range(0, len(train_indices), self.batch_size):
            batch = train_indices[start : start + self.batch_size]
            gradient = model.gradient(
                block.features[batch], block.labels[batch], self.l2
            )
            steps += 1
            first_moment += (1 - FIRST_DECAY) * (gradient - first_moment)
            second_moment += (1 - SECOND_DECAY) * (gradient**2 - second_moment)
            step_size = (
                self.learning_rate
                * np.sqrt(1 - SECOND_DECAY**steps)
                / (1 - FIRST_DECAY**steps)
            )
            parameters -= (
                step_size * first_moment / (np.sqrt(second_moment) + ADAM_EPSILON)
            )
        return (
            loss,
            state * len(train_indices),
            steps * len(train_indices),
            len(train_indices),
        )

    def _train(
        self, initial_model: NetworkModel, blocks: DistributedBlocks
    ) -> NetworkModel:
        state = np.vstack(
            [initial_model.parameters, np.zeros((2, len(initial_model.parameters)))]
        )
        steps = 0.0
        best_parameters = initial_model.parameters
        best_epoch = 0
        best_loss = np.inf
        # The extra pass is only needed for the final epoch's validation loss.
        for epoch in range(self.max_epochs + 1):
            loss, state_sum, step_sum, row_count = blocks.sum(
                partial(self._local_epoch, initial_model.sizes, state, steps, epoch)
            )
            if loss <= best_loss:
                best_parameters = state[0]
                best_epoch = epoch
                best_loss = loss
            if epoch - best_epoch == self.patience or not row_count:
                break
            state = state_sum / row_count
            steps = step_sum / row_count
        return NetworkModel(best_parameters, initial_model.sizes)
