"""Gradient-boosted trees with log loss, grown level by level from histograms over all training rows.

The algorithm and fitted model match Spark ML's ``GBTClassifier``, which scans every slot of every row at each
level. This implementation bundles adjacent slots into one byte, reducing a row to about a dozen values. It also
uses histogram subtraction: only the smaller child of a split is aggregated, and its sibling is derived from the parent.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import add
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from afterward.ml.binning import BinnedBlock, build_binned_blocks, split_gain
from afterward.runtime import (
    create_local_df,
    tree_reduce,
    create_scratch_dir,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Cached blocks use a built-in type so that executors can deserialise them without this package installed.
_BundledRows = SimpleNamespace

_ROUNDS_PER_CHECKPOINT = 20
_BLOCK_CELLS = 12_000_000
# Gains below this are floating-point noise.
_MIN_GAIN = 1e-20
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,"
    " rawCount: bigint, gain: double, leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class _Tree(NamedTuple):
    """A regression tree with heap indexing: the root is node 1, and node n has children 2n and 2n + 1.

    ``cuts`` holds split indices, numbered across all slots. ``sums`` holds row count, weight and weighted target sum.
    """

    cuts: dict[int, int]
    sums: dict[int, np.ndarray]

    def value(self, node: int) -> float:
        return float(self.sums[node][2] / self.sums[node][1])


@dataclass(frozen=True)
class BoostedTrees:
    rounds: int
    depth: int
    step: float
    min_leaf_rows: int
    seed: int

    def fit(self, train_df: DataFrame, num_features: int) -> GBTClassificationModel:
        blocks, thresholds = build_binned_blocks(train_df, num_features)
        tree_weights = [1.0] + [self.step] * (self.rounds - 1)
        rows = prev_rows = blocks.mapPartitions(_group_by_label).map(
            partial(_bundle_features, [len(edges) for edges in thresholds])
        )
        trees = []
        try:
            for iteration, tree_weight in enumerate(tree_weights, 1):
                rows.persist(StorageLevel.MEMORY_AND_DISK)
                if iteration % _ROUNDS_PER_CHECKPOINT == 0 and iteration < self.rounds:
                    rows.checkpoint()
                trees.append(self._grow(rows))
                if prev_rows is not rows:
                    prev_rows.unpersist()
                rows, prev_rows = (
                    rows.map(partial(_add_tree, trees[-1], tree_weight)),
                    rows,
                )
        finally:
            rows.unpersist()
            prev_rows.unpersist()
        return self._as_model(train_df.sparkSession, trees, tree_weights, thresholds)

    def _grow(self, rows: RDD[_BundledRows]) -> _Tree:
        tree, histograms, active_nodes = _Tree({}, {}), {}, [1]
        for _ in range(self.depth):
            aggregated = tree_reduce(
                rows.map(partial(_compute_histograms, dict(tree.cuts), active_nodes)),
                add,
            )
            by_node = dict(zip(active_nodes, aggregated, strict=True))
            histograms = by_node | {
                node ^ 1: histograms[node // 2] - hist
                for node, hist in by_node.items()
                if node > 1
            }
            active_nodes = []
            for node, hist in histograms.items():
                left = hist[:, :-1]
                totals = tree.sums.setdefault(node, hist[:, -1].copy())
                is_valid_split = (
                    np.minimum(left[0], totals[0] - left[0]) >= self.min_leaf_rows
                )
                gains = np.where(is_valid_split, split_gain(*left[1:], *totals[1:]), 0)
                if gains.max(initial=0) > _MIN_GAIN:
                    # Break ties by the lowest split index, with a tolerance for floating-point error.
                    split = tree.cuts[node] = int(
                        np.argmax(gains >= gains.max() * (1 - 1e-9))
                    )
                    tree.sums[2 * node], tree.sums[2 * node + 1] = (
                        left[:, split].copy(),
                        totals - left[:, split],
                    )
                    active_nodes.append(2 * node + int(2 * left[0, split] > totals[0]))
            if not active_nodes:
                break
        return tree

    def _as_model(
        self,
        spark: SparkSession,
        trees: list[_Tree],
        shares: list[float],
        thresholds: list[np.ndarray],
    ) -> GBTClassificationModel:
        """Convert the trees to a Spark ML model by writing and loading them in its persistence format."""
        path = create_scratch_dir(spark, "trees")
        params = dict(
            impurity="variance",
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )
        common = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
        }
        tree_metadata = {
            **common,
            "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
            "uid": "tree",
        }
        model_metadata = {
            **common,
            "class": "org.apache.spark.ml.classification.GBTClassificationModel",
            "uid": "boosted_trees",
            "paramMap": {
                **params,
                "maxIter": self.rounds,
                "stepSize": self.step,
                "weightCol": "class_weight",
            },
            "numFeatures": len(thresholds),
            "numTrees": len(trees),
        }
        splits = [
            (slot, [threshold], -1)
            for slot, edges in enumerate(thresholds)
            for threshold in edges.tolist()
        ]
        node_rows = (
            (tree_id, node)
            for tree_id, tree in enumerate(trees)
            for node in _node_records(tree, splits)
        )
        tree_rows = (
            (tree_id, json.dumps(tree_metadata), tree_weight)
            for tree_id, tree_weight in enumerate(shares)
        )
        create_local_df(
            spark, [[json.dumps(model_metadata)]], "value string"
        ).write.text(f"{path}/metadata")
        create_local_df(spark, node_rows, _NODE_SCHEMA).coalesce(1).write.parquet(
            f"{path}/data"
        )
        trees_df = create_local_df(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        trees_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
        return GBTClassificationModel.load(path)


def _node_records(
    tree: _Tree, splits: list[tuple], node: int = 1, record_id: int = 0
) -> list[tuple]:
    """Return a subtree's nodes in pre-order. Impurities stay 0, as no score, explanation or importance uses them."""
    count, weight, target_sum = tree.sums[node].tolist()
    record = (
        record_id,
        tree.value(node),
        0.0,
        [weight, target_sum, target_sum**2 / weight],
        round(count),
    )
    if node not in tree.cuts:
        return [(*record, -1.0, -1, -1, (-1, [], -1))]
    left = _node_records(tree, splits, 2 * node, record_id + 1)
    right = _node_records(tree, splits, 2 * node + 1, record_id + 1 + len(left))
    gain = float(split_gain(*tree.sums[2 * node][1:], weight, target_sum))
    return [
        (
            *record,
            gain,
            record_id + 1,
            record_id + 1 + len(left),
            splits[tree.cuts[node]],
        ),
        *left,
        *right,
    ]


def _group_by_label(blocks: Iterator[BinnedBlock]) -> Iterator[BinnedBlock]:
    """Regroup a partition's rows into single-label blocks, which usually also have a uniform weight."""

    def merge_chunks(chunks: list[list[np.ndarray]]) -> BinnedBlock:
        return BinnedBlock(0, *map(np.concatenate, zip(*chunks, strict=True)))

    buffers = {}
    for block in blocks:
        for label in np.unique(block.labels).tolist():
            buffers.setdefault(label, []).append(
                [column[block.labels == label] for column in block[1:]]
            )
            if sum(bins.size for bins, _, _ in buffers[label]) >= _BLOCK_CELLS:
                yield merge_chunks(buffers.pop(label))
    yield from map(merge_chunks, buffers.values())


def _bundle_features(cuts_per_slot: list[int], block: BinnedBlock) -> _BundledRows:
    """Greedily bundle adjacent slots while their observed bin combinations can be encoded in one byte.

    ``codes[bundle]`` holds each row's combination code; ``goes_left[bundle][split, code]`` gives its split direction.
    The block must have a single label. A row's weight is ``weight``, times its entry in ``factors`` if weights vary.
    """
    codes = [np.zeros(len(block.labels), np.uint8)]
    goes_left = [np.empty((0, 1), bool)]
    for num_splits, bins in zip(
        cuts_per_slot, np.ascontiguousarray(block.bins.T), strict=True
    ):
        if not num_splits:
            continue
        slot_goes_left = np.arange(num_splits + 1) <= np.arange(num_splits)[:, None]
        combined_codes = codes[-1].astype(np.intp) * (num_splits + 1) + bins
        is_observed = np.bincount(combined_codes) > 0
        if is_observed.sum() <= 256:
            prev_codes, new_bins = np.divmod(
                np.flatnonzero(is_observed), num_splits + 1
            )
            codes[-1] = (is_observed.cumsum() - 1).astype(np.uint8).take(combined_codes)
            goes_left[-1] = np.vstack(
                [goes_left[-1][:, prev_codes], slot_goes_left[:, new_bins]]
            )
        else:
            codes.append(bins.copy())
            goes_left.append(slot_goes_left)
    weight, factors = (
        (1.0, block.weights)
        if np.ptp(block.weights)
        else (float(block.weights[0]), None)
    )
    sign = 1 if block.labels[0] else -1
    return _BundledRows(
        codes=codes,
        goes_left=goes_left,
        sign=sign,
        weight=weight,
        factors=factors,
        margins=None,
    )


def _route_rows_to_nodes(
    cuts: dict[int, int], wanted: list[int], rows: _BundledRows
) -> list[np.ndarray]:
    """Return the indices of the rows that reach each node in ``wanted``, skipping unrelated branches."""
    splits = [
        (codes, table)
        for codes, tables in zip(rows.codes, rows.goes_left, strict=True)
        for table in tables
    ]
    path_nodes = {
        node >> shift for node in wanted for shift in range(node.bit_length())
    }
    indices_by_node = {1: np.arange(len(rows.codes[0]))}
    for node in sorted(path_nodes.difference(wanted)):
        indices, (codes, table) = indices_by_node.pop(node), splits[cuts[node]]
        node_codes = codes.take(indices) if node > 1 else codes
        is_left = np.frombuffer(
            node_codes.tobytes().translate(table.tobytes().ljust(256)), bool
        )
        for child, mask in ((2 * node, is_left), (2 * node + 1, ~is_left)):
            if child in path_nodes:
                indices_by_node[child] = indices.compress(mask)
    return [indices_by_node[node] for node in wanted]


def _compute_histograms(
    cuts: dict[int, int], wanted: list[int], rows: _BundledRows
) -> np.ndarray:
    """For each node in ``wanted``, sum the count, weight and weighted target left of each split, with node totals last.

    The first tree fits the label encoded as -1 or 1. Later trees fit the negative gradient of the loss.
    """
    node_rows = _route_rows_to_nodes(cuts, wanted, rows)
    histograms = []
    indices = np.concatenate(node_rows)
    offsets = np.repeat(np.arange(len(wanted)) * 256, list(map(len, node_rows)))
    factors = None if rows.factors is None else rows.factors.take(indices)
    targets = rows.sign
    if rows.margins is not None:
        targets = 4 * targets / (1 + np.exp(2 * targets * rows.margins.take(indices)))
    # Pack each row's count and target into a complex number to accumulate both in a single pass.
    row_stats = np.ones(len(indices), complex)
    row_stats.imag = targets if factors is None else factors * targets
    for codes, goes_left in zip(rows.codes, rows.goes_left, strict=True):
        hist_indices = offsets + codes.take(indices) if cuts else codes
        hist = np.zeros(len(wanted) * 256, complex)
        np.add.at(hist, hist_indices, row_stats)
        weighted_counts = (
            hist.real
            if factors is None
            else np.bincount(hist_indices, factors, len(hist))
        )
        by_code = np.concatenate(
            [hist.real, rows.weight * weighted_counts, rows.weight * hist.imag]
        ).reshape(-1, 256)
        histograms.append(by_code[:, : goes_left.shape[1]] @ goes_left.T.astype(float))
    histograms.append(by_code.sum(axis=1, keepdims=True))
    return np.hstack(histograms).reshape(3, len(wanted), -1).swapaxes(0, 1)


def _add_tree(tree: _Tree, share: float, rows: _BundledRows) -> _BundledRows:
    updates = np.empty(len(rows.codes[0]))
    leaves = [node for node in tree.sums if node not in tree.cuts]
    for node, indices in zip(
        leaves, _route_rows_to_nodes(tree.cuts, leaves, rows), strict=True
    ):
        updates[indices] = share * tree.value(node)
    return _BundledRows(
        **{
            **vars(rows),
            "margins": updates if rows.margins is None else rows.margins + updates,
        }
    )
