"""Weighted, L2-regularised logistic regression that converges in about five passes over the data.

One-hot encoded features are collinear, so Spark ML's L-BFGS needs about ninety passes. It is far cheaper to
aggregate the exact Hessian across tasks and take Newton steps. The Hessian is sparse, with entries only for
features that co-occur, so the same solver handles any number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.functions.sql import literal, sum_of
from afterward.newton import SparseSymmetric, minimise
from afterward.runtime import tree_reduce, register_pickle_by_value
from afterward.sources.files import Folder

register_pickle_by_value(__name__)

_BLOCK_ROWS = 1_000

# A sparse matrix as flat indices in ascending order and their values.
_SparseEntries = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LinearModel:
    coefficients: list[float]
    intercept: float

    def risk_score(self, weighted_sum: str) -> str:
        return f"1 / (1 + exp(-({literal(self.intercept)} + {weighted_sum}))) AS risk_score"

    def score_vectors(self, vectors: DataFrame) -> DataFrame:
        terms = (
            f"_values[{index}] * {literal(weight)}"
            for index, weight in enumerate(self.coefficients)
        )
        unpacked = vectors.withColumn("_values", vector_to_array(F.col("features")))
        return unpacked.selectExpr("*", self.risk_score(sum_of(terms))).drop("_values")

    def save(self, path: str) -> None:
        Folder(SparkSession.active(), path).create_json(
            "coefficients.json", asdict(self)
        )

    @classmethod
    def load(cls, path: str) -> LinearModel:
        return cls(**Folder(SparkSession.active(), path).read_json("coefficients.json"))


@dataclass(frozen=True)
class RidgeLogistic:
    """Minimises ``loss_weight`` times the weighted log loss plus half the sum of squared coefficients."""

    loss_weight: float
    width: int

    def fit(self, entries: DataFrame) -> LinearModel:
        """Fit the model to rows of ``slots, values, label, class_weight``."""
        with cached_blocks(entries, self.width) as blocks:
            initial_point = np.zeros(self.width + 1)
            solution, _ = minimise(
                partial(self._derivatives, blocks),
                initial_point,
                1e-8,
                solve=SparseSymmetric.solve,
            )
        return LinearModel(solution[:-1].tolist(), float(solution[-1]))

    def _derivatives(
        self, blocks: RDD[tuple], point: np.ndarray
    ) -> tuple[float, np.ndarray, SparseSymmetric]:
        flat_indices, sums = tree_reduce(
            blocks.map(partial(_block_sums, point)), _add_sparse_entries
        )
        size, sums = len(point), sums * self.loss_weight
        rows, columns = np.divmod(flat_indices, size)
        diagonal, gradient, loss = (
            np.bincount(columns, sums * (rows == row), size)
            for row in (columns, size, size + 1)
        )
        is_upper = rows < columns
        # The intercept is effectively unregularised; its tiny penalty keeps it finite when only one class is present.
        penalty = np.append(np.ones(self.width), 1e-10)
        return (
            loss[0] + penalty @ point**2 / 2,
            gradient + penalty * point,
            SparseSymmetric(
                diagonal + penalty, rows[is_upper], columns[is_upper], sums[is_upper]
            ),
        )


@contextmanager
def cached_blocks(entries: DataFrame, width: int) -> Iterator[RDD[tuple]]:
    """Pack and cache rows of ``slots, values, label, class_weight``. Each block's last field is its row count."""
    schema = "slots binary, is_bit binary, nonzero binary, numbers binary, codes binary, rows bigint"
    packed = entries.mapInArrow(partial(_to_blocks, width), schema)
    # Cache as an RDD: the DataFrame cache and Arrow batch thousands of rows, which would be all of a task's blocks.
    blocks = packed.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def unpack_block(block: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature indices (intercept last) and a matrix with a row for each, then label and weight."""
    return np.frombuffer(block[0], np.int64), _from_block(*block[1:])


def _to_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack rows into matrices of their active features, an intercept term of 1, label and weight.

    A bitmap marks the non-zero values. Those in non-binary columns are also dictionary-encoded.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            rows = batch.slice(start, _BLOCK_ROWS)
            feature_idx = rows["slots"].flatten().to_numpy()
            row_idx = rows["slots"].value_parent_indices().to_numpy()
            is_active = np.bincount(feature_idx, minlength=width) > 0
            features = np.zeros((is_active.sum(), rows.num_rows))
            features[np.cumsum(is_active)[feature_idx] - 1, row_idx] = (
                rows["values"].flatten().to_numpy()
            )
            columns = np.vstack(
                [features, np.ones(rows.num_rows), rows["label"], rows["class_weight"]]
            )
            nonzero = columns != 0
            is_bit = (columns == nonzero).all(axis=1)
            encoded = pa.array(columns[~is_bit][nonzero[~is_bit]]).dictionary_encode()
            fields = {
                "slots": np.append(np.flatnonzero(is_active), width),
                "is_bit": is_bit,
                "nonzero": np.packbits(nonzero),
                "numbers": encoded.dictionary.to_numpy(),
                "codes": encoded.indices.to_numpy().astype(
                    np.min_scalar_type(len(encoded.dictionary))
                ),
            }
            packed = {name: [values.tobytes()] for name, values in fields.items()}
            yield pa.record_batch({**packed, "rows": [rows.num_rows]})


def _from_block(
    is_bit: bytes, nonzero: bytes, numbers: bytes, codes: bytes, rows: int
) -> np.ndarray:
    """Decode a packed block into a dense matrix with one row per input column."""
    is_encoded = ~np.frombuffer(is_bit, bool)
    dictionary = np.frombuffer(numbers)
    bits = (
        np.unpackbits(np.frombuffer(nonzero, np.uint8), count=len(is_encoded) * rows)
        .reshape(-1, rows)
        .view(bool)
    )
    columns = bits.astype(float)
    decoded = np.zeros(is_encoded.sum() * rows)
    decoded[np.flatnonzero(bits[is_encoded])] = dictionary.take(
        np.frombuffer(codes, np.min_scalar_type(len(dictionary)))
    )
    columns[is_encoded] = decoded.reshape(-1, rows)
    return columns


def _block_sums(point: np.ndarray, block: tuple) -> _SparseEntries:
    """Return a block's sums as one sparse matrix: the Hessian's upper triangle, a gradient row, then the loss."""
    (active, columns), size = unpack_block(block), len(point)
    x = columns[:-2]
    label = columns[-2]
    weight = columns[-1]
    logit = point[active] @ x
    probability = np.exp(-np.logaddexp(0, -logit))
    scaled = x * np.sqrt(weight * probability * (1 - probability))
    hessian = scaled @ scaled.T
    row_idx, col_idx = np.nonzero(np.triu(hessian != 0))
    loss = weight @ np.logaddexp(0, logit * (1 - 2 * label))
    return (
        np.concatenate(
            [
                active[row_idx] * size + active[col_idx],
                size * size + active,
                [(size + 1) * size],
            ]
        ),
        np.concatenate(
            [hessian[row_idx, col_idx], x @ (weight * (probability - label)), [loss]]
        ),
    )


def _add_sparse_entries(one: _SparseEntries, other: _SparseEntries) -> _SparseEntries:
    flat_indices, values = map(np.concatenate, zip(one, other, strict=True))
    order = flat_indices.argsort(kind="stable")
    flat_indices = flat_indices.take(order)
    is_first = np.append(True, flat_indices[1:] != flat_indices[:-1])
    return flat_indices.compress(is_first), np.bincount(
        is_first.cumsum() - 1, values.take(order)
    )
