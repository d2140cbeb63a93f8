"""Discretise training rows into blocks of bin indices for repeated scans during tree training."""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from afterward.functions.sql import exprs
from afterward.runtime import (
    materialize,
    register_pickle_by_value,
    compute_num_partitions,
)

register_pickle_by_value(__name__)

MAX_BINS = 32

_BLOCK_ROWS = 60_000
_BLOCK_CELLS = 16_000_000
_TASK_CELLS = 160_000_000
# Histogram buckets per unit of feature value. Bucketing limits the histogram size for continuous features.
_RESOLUTION = 4_096


class BinnedBlock(NamedTuple):
    """A block of binned rows. A value's bin index is the number of its slot's thresholds that lie below it."""

    number: int
    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def build_binned_blocks(
    train_df: DataFrame, num_features: int
) -> tuple[RDD[BinnedBlock], list[np.ndarray]]:
    """Return evenly partitioned blocks of binned rows and the bin thresholds for each slot.

    Expects the columns ``slots, values, label, class_weight``. The input is evaluated twice, because recomputing
    the arrays from stored features is cheaper than writing them out and reading them back.
    """
    num_rows, total_weight = train_df.selectExpr(
        "count(*)", "sum(class_weight)"
    ).first()
    thresholds = _fit_thresholds(train_df, num_features, num_rows, total_weight)
    packed_df = materialize(
        train_df.mapInArrow(partial(_pack_blocks, thresholds), "block binary")
    )
    indexed_blocks = packed_df.rdd.zipWithIndex().map(
        lambda pair: (pair[1], pair[0].block)
    )
    num_partitions = compute_num_partitions(
        train_df.sparkSession, num_rows, _BLOCK_ROWS // 2, _TASK_CELLS // num_features
    )
    return (
        indexed_blocks.partitionBy(num_partitions, int).map(_unpack_block),
        thresholds,
    )


def split_gain(
    left_weight: np.ndarray,
    left_sum: np.ndarray,
    weight: np.ndarray,
    total_sum: np.ndarray,
) -> np.ndarray:
    """Return a split's reduction in weighted target variance. For binary labels, this is half the Gini gain."""
    weight_product = left_weight * (weight - left_weight)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            weight_product > 0,
            (left_sum - left_weight * total_sum / weight) ** 2 / weight_product,
            0,
        )


def _fit_thresholds(
    train_df: DataFrame, num_features: int, rows: int, weight: float
) -> list[np.ndarray]:
    histogram_df = (
        train_df.selectExpr(
            "class_weight", "inline(arrays_zip(slots, values)) AS (slot, value)"
        )
        .filter("value != 0")
        .groupBy(*exprs("slot", f"floor(value * {_RESOLUTION}) AS span"))
        .agg(
            *exprs(
                "min(value) AS low",
                "max(value) AS high",
                "sum(class_weight) AS weight",
                "count(*) AS rows",
            )
        )
    )

    def fit_slot(buckets: pa.Table) -> pa.Table:
        stats = np.column_stack(
            [buckets[name].to_numpy() for name in ("low", "high", "weight")]
        )
        if buckets["rows"].to_numpy().sum() < rows:
            stats = np.vstack([stats, [0, 0, weight - stats[:, 2].sum()]])
        return pa.table(
            {
                "slot": buckets["slot"][:1],
                "thresholds": [_quantile_thresholds(*stats[stats[:, 0].argsort()].T)],
            }
        )

    fitted = dict(
        histogram_df.groupBy("slot")
        .applyInArrow(fit_slot, "slot int, thresholds array<double>")
        .collect()
    )
    return [np.array(fitted.get(slot, []), float) for slot in range(num_features)]


def _quantile_thresholds(
    lows: np.ndarray, highs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the midpoints between sorted values, using weighted quantiles if they would exceed ``MAX_BINS`` bins."""
    midpoints = (highs[:-1] + lows[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    scaled_cdf = np.cumsum(weights) / weights.sum() * MAX_BINS
    selected = []
    for i in range(len(midpoints)):
        if abs(scaled_cdf[i] - len(selected) - 1) < abs(
            scaled_cdf[i + 1] - len(selected) - 1
        ):
            selected.append(i)
    return midpoints[selected]


def _pack_blocks(
    thresholds: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def serialize_block(chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        arrays = [np.concatenate(column) for column in zip(*chunks, strict=True)]
        return pa.record_batch({"block": [zlib.compress(pickle.dumps(arrays), 1)]})

    block_size, buffer = min(_BLOCK_ROWS, math.ceil(_BLOCK_CELLS / len(thresholds))), []
    for rows in (
        batch.slice(start, block_size)
        for batch in batches
        for start in range(0, batch.num_rows, block_size)
    ):
        buffer.append(
            (
                _assign_bins(thresholds, rows),
                rows["label"].to_numpy() > 0,
                rows["class_weight"].to_numpy(),
            )
        )
        if sum(len(chunk[0]) for chunk in buffer) >= block_size:
            yield serialize_block(buffer)
            buffer = []
    if buffer:
        yield serialize_block(buffer)


def _assign_bins(thresholds: list[np.ndarray], rows: pa.RecordBatch) -> np.ndarray:
    slots = rows["slots"].flatten().to_numpy()
    row_indices = rows["slots"].value_parent_indices().to_numpy()
    values = rows["values"].flatten().to_numpy()
    counts = np.bincount(slots)
    bins = np.tile(
        np.array([edges.searchsorted(0) for edges in thresholds], np.uint8),
        (rows.num_rows, 1),
    )
    sort_order = slots.astype(np.min_scalar_type(len(thresholds))).argsort(
        kind="stable"
    )
    ends = counts.cumsum()
    for slot in np.flatnonzero(counts):
        indices = sort_order[ends[slot] - counts[slot] : ends[slot]]
        bins[row_indices[indices], slot] = thresholds[slot].searchsorted(
            values[indices]
        )
    return bins


def _unpack_block(numbered: tuple[int, bytes]) -> BinnedBlock:
    return BinnedBlock(numbered[0], *pickle.loads(zlib.decompress(numbered[1])))
