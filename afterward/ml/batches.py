"""Vectorized batch scoring for fitted Spark ML models, a few hundred rows at a time.

Spark ML's ``transform`` needs a vector for every row and traverses the model once per row. Here each row stays
a sparse list of feature indices and values until a task expands it into a small dense matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.functions.sql import exprs
from afterward.runtime import create_scratch_dir, register_pickle_by_value

register_pickle_by_value(__name__)

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class BatchScorer:
    """Vectorized scorer: ``risks`` scores a feature matrix, and ``columns`` maps feature indices to its columns."""

    columns: np.ndarray
    risks: Callable[[np.ndarray], np.ndarray]

    def score(self, df: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
        """Add ``risk_score``, given SQL expressions for the feature indices and feature values."""
        columns = self.columns
        predict_risks = self.risks
        n_columns = self.columns.max() + 1

        @F.arrow_udf("double")
        def score_batch(feature_indices: pa.Array, values: pa.Array) -> pa.Array:
            scores = np.empty(len(feature_indices))
            for start in range(0, len(feature_indices), _ROWS_PER_BATCH):
                batch_slice = slice(start, start + _ROWS_PER_BATCH)
                sizes = feature_indices[batch_slice].value_lengths().to_numpy()
                matrix = np.zeros((len(sizes), n_columns))
                row_indices = np.arange(len(sizes)).repeat(sizes)
                matrix[
                    row_indices,
                    columns.take(feature_indices[batch_slice].flatten().to_numpy()),
                ] = (
                    values[batch_slice].flatten().to_numpy()
                )
                scores[batch_slice] = predict_risks(matrix)
            return pa.array(scores)

        return df.withColumn("risk_score", score_batch(*exprs(*feature_exprs)))


def build_tree_scorer(
    spark: SparkSession, model: GBTClassificationModel
) -> BatchScorer | None:
    """Build a scorer from a GBT model's saved node table, or return ``None`` if it has categorical splits."""
    path = f"{create_scratch_dir(spark, 'trees')}/model"
    model.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID",
        *(
            f"nodeData.{name}"
            for name in (
                "id",
                "leftChild",
                "rightChild",
                "prediction",
                "split.featureIndex",
            )
        ),
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "nodeData.split.numCategories",
    )
    sorted_nodes = nodes_df.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    (
        tree_ids,
        node_ids,
        left,
        right,
        predictions,
        feature_indices,
        thresholds,
        n_categories,
    ) = (column.to_numpy() for column in sorted_nodes.columns)
    if (n_categories > 0).any():
        return None
    roots = np.flatnonzero(node_ids == 0)
    children = np.where(
        left < 0, np.arange(len(node_ids)), roots[tree_ids] + [right, left]
    ).T.ravel()
    # Features that no tree uses all map to column 0.
    columns = np.zeros(model.numFeatures, np.intp)
    used_features = np.unique(feature_indices[left >= 0])
    columns[used_features] = np.arange(1, len(used_features) + 1)
    log_odds = 2 * np.array(model.treeWeights)[tree_ids] * predictions
    predict_risks = partial(
        _predict_tree_risks,
        model.getMaxDepth(),
        roots,
        children,
        columns[feature_indices],
        thresholds,
        log_odds,
    )
    return BatchScorer(columns, predict_risks)


def _predict_tree_risks(
    depth: int,
    roots: np.ndarray,
    children: np.ndarray,
    columns: np.ndarray,
    thresholds: np.ndarray,
    log_odds: np.ndarray,
    matrix: np.ndarray,
) -> np.ndarray:
    """Traverse all trees and return the predicted probability for each row of ``matrix``.

    Node n's right child is ``children[2n]`` and its left child is ``children[2n + 1]``. Leaves point to themselves.
    """
    nodes = np.tile(roots, (len(matrix), 1))
    row_offsets = np.arange(0, matrix.size, matrix.shape[1])[:, None]
    for _ in range(depth):
        flat_indices = columns.take(nodes)
        flat_indices += row_offsets
        is_left = matrix.take(flat_indices) <= thresholds.take(nodes)
        nodes += nodes
        nodes += is_left
        nodes = children.take(nodes)
    return 1 / (1 + np.exp(-log_odds.take(nodes).sum(axis=1)))
