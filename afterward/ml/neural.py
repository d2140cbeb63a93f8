"""A feed-forward network with sigmoid hidden layers, trained with full-batch L-BFGS.

The initial weights, loss, optimisation steps and fitted model match Spark ML's
``MultilayerPerceptronClassifier``, which caches eight bytes per feature per row. Here a cached row takes
about thirty bytes, and each task accumulates the gradient by unpacking one block at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import add

import numpy as np
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.lbfgs import minimize
from afterward.ml.batches import BatchScorer
from afterward.ml.logistic import cached_blocks, unpack_block
from afterward.runtime import tree_reduce, register_pickle_by_value

register_pickle_by_value(__name__)

# The loss is the average of the per-batch mean losses. A partition's last batch may have fewer rows.
_BATCH_ROWS = 128


@dataclass(frozen=True)
class NeuralNetwork:
    hidden_layers: Sequence[int]
    iterations: int
    seed: int

    def fit(
        self, train_df: DataFrame, num_features: int
    ) -> MultilayerPerceptronClassificationModel:
        """Fit the network on the ``slots, values, label`` columns, without class weights."""
        spark = train_df.sparkSession
        layers = [num_features, *self.hidden_layers, 2]
        with cached_blocks(
            train_df.withColumn("class_weight", F.lit(1.0)), num_features
        ) as blocks:
            task_rows = blocks.mapPartitions(
                lambda partition: [sum(num_rows for *_, num_rows in partition)]
            ).collect()
            num_batches = sum(
                math.ceil(num_rows / _BATCH_ROWS) for num_rows in task_rows
            )

            def compute_loss_and_gradient(
                point: np.ndarray,
            ) -> tuple[float, np.ndarray]:
                partition_sums = blocks.mapPartitionsWithIndex(
                    partial(_sum_gradient_and_loss, layers, point, task_rows)
                )
                means = tree_reduce(partition_sums, add) / num_batches
                return means[-1], means[:-1]

            weights = minimize(
                compute_loss_and_gradient,
                self._as_model(spark, layers).weights.toArray(),
                self.iterations,
            )
        return self._as_model(spark, layers, initialWeights=weights)

    def _as_model(
        self, spark: SparkSession, layers: list[int], **params: np.ndarray
    ) -> MultilayerPerceptronClassificationModel:
        """Build a Spark ML model with a zero-iteration fit, using ``initialWeights`` if given or else seeded weights."""
        zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), layers[0]))
        dummy_df = spark.range(0, 1, 1, 1).select(
            zero_vector.alias("features"), F.lit(0.0).alias("label")
        )
        model = MultilayerPerceptronClassifier(
            layers=layers, maxIter=0, seed=self.seed, **params
        ).fit(dummy_df)
        model.clear(model.initialWeights)
        model.set(model.maxIter, self.iterations)
        return model


def build_network_scorer(model: MultilayerPerceptronClassificationModel) -> BatchScorer:
    matrices = _layer_matrices(model.getLayers(), model.weights.toArray())
    return BatchScorer(
        np.arange(model.numFeatures),
        partial(_predict_risks, [matrix.T.copy() for matrix in matrices]),
    )


def _layer_matrices(layers: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    """Split the flat weight vector into one matrix view per layer, with a row per input and a final bias row."""
    offsets = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(layers)])
    return [
        chunk.reshape(-1, n_out)
        for chunk, n_out in zip(
            np.split(weights, offsets)[:-1], layers[1:], strict=True
        )
    ]


def _sigmoid_of_negated(values: np.ndarray) -> np.ndarray:
    """Compute ``sigmoid(-values)`` in place."""
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    return np.divide(1, values, out=values)


def _predict_risks(by_output: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    # Unlike matmul, einsum gives the same floating-point rounding regardless of a row's position in the batch.
    for matrix in [*by_output[:-1], np.diff(by_output[-1], axis=0)]:
        values = _sigmoid_of_negated(
            -matrix[:, -1] - np.einsum("ij,kj->ik", values, matrix[:, :-1])
        )
    return values[:, 0]


def _sum_gradient_and_loss(
    layers: list[int],
    point: np.ndarray,
    task_rows: list[int],
    task: int,
    blocks: Iterator[tuple],
) -> Iterator[np.ndarray]:
    """Yield one array holding the gradient followed by the loss, both summed over a partition's batches."""
    sums = np.zeros(len(point) + 1)
    row_offset = 0
    remainder = task_rows[task] % _BATCH_ROWS
    (first_layer, *later_layers), (first_grad, *later_grads) = _layer_matrices(
        layers, point
    ), _layer_matrices(layers, sums)
    for active_slots, columns in map(unpack_block, blocks):
        x, label = columns[:-2], columns[-2]
        row_weights = 1 / np.where(
            row_offset + np.arange(len(label)) < task_rows[task] - remainder,
            _BATCH_ROWS,
            remainder,
        )
        row_offset += len(label)
        neg_preactivation = -first_layer[active_slots].T @ x
        hidden_activations = []
        for matrix in later_layers:
            hidden_activations.append(_sigmoid_of_negated(neg_preactivation))
            neg_preactivation = -matrix[:-1].T @ hidden_activations[-1]
            neg_preactivation -= matrix[-1][:, None]
        logit = neg_preactivation[0] - neg_preactivation[1]
        sums[-1] += row_weights @ np.logaddexp(0, logit * (1 - 2 * label))
        errors = np.outer([-1, 1], row_weights * (_sigmoid_of_negated(-logit) - label))
        for matrix, grad, values in zip(
            later_layers[::-1], later_grads[::-1], hidden_activations[::-1], strict=True
        ):
            grad[:-1] += values @ errors.T
            grad[-1] += errors.sum(axis=1)
            errors = matrix[:-1] @ errors
            errors *= values
            errors *= np.subtract(1, values, out=values)
        first_grad[active_slots] += x @ errors.T
    yield sums
