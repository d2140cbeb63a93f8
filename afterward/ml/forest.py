"""A random forest that grows all trees by one level per pass over the training data.

As in Spark ML, each tree uses Poisson bootstrap weights, and each node takes the best Gini split among a random
subset of sqrt(n) feature slots. Rows use one byte per slot. Bootstrap weights and node assignments are recomputed
in each pass instead of being stored per row and tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.ml.binning import MAX_BINS, BinnedBlock, build_binned_blocks, split_gain
from afterward.runtime import materialize_as_parquet, register_pickle_by_value
from afterward.sources.files import Folder

register_pickle_by_value(__name__)

# Gains below this are floating-point noise.
_MIN_GAIN = 1e-14


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest, stored as arrays with one row per tree.

    The root is node 1. Values above node n's threshold go to node 2n + 1, and all others go to node 2n.
    Leaves are extended through left children to the last level, whose predictions are stored in ``risks``.
    """

    slots: np.ndarray
    thresholds: np.ndarray
    risks: np.ndarray

    def score_vectors(self, df: DataFrame) -> DataFrame:
        return self.score_arrays(
            df.withColumn("features", vector_to_array(F.col("features")))
        )

    def score_arrays(self, df: DataFrame) -> DataFrame:
        broadcast_trees = df.sparkSession.sparkContext.broadcast(
            (self.slots, self.thresholds, self.risks)
        )

        @F.arrow_udf("double")
        def mean_risk(features: pa.Array) -> pa.Array:
            values = features.flatten().to_numpy()
            offsets = features.offsets.to_numpy().astype(np.intp)
            row_offsets = offsets[:-1] - offsets[0]
            risk_sum = np.zeros(len(features))
            for slots, thresholds, risks in zip(*broadcast_trees.value, strict=True):
                risk_sum += risks.take(
                    _traverse_tree(slots, thresholds, values, row_offsets)
                )
            return pa.array(risk_sum / len(broadcast_trees.value[0]))

        return df.withColumn("risk_score", mean_risk("features"))

    def save(self, path: str) -> None:
        trees = pa.table(
            {
                "tree": np.arange(len(self.slots)),
                **{name: list(rows) for name, rows in vars(self).items()},
            }
        )
        SparkSession.active().createDataFrame(trees).write.parquet(f"{path}/trees")

    @classmethod
    def load(cls, path: str) -> ForestModel | RandomForestClassificationModel:
        """Load a saved forest. Also supports Spark ML's persistence format."""
        if Folder(SparkSession.active(), path).has("metadata"):
            return RandomForestClassificationModel.load(path)
        trees = (
            SparkSession.active()
            .read.parquet(f"{path}/trees")
            .toArrow()
            .sort_by("tree")
            .drop_columns("tree")
        )
        return cls(
            **{name: np.stack(trees[name].to_numpy()) for name in trees.column_names}
        )


@dataclass(frozen=True)
class RandomForest:
    trees: int
    depth: int
    seed: int

    def fit(self, train_df: DataFrame, num_features: int) -> ForestModel:
        blocks, thresholds = build_binned_blocks(
            materialize_as_parquet(train_df, "train-rows"), num_features
        )
        bins_per_slot = np.array([len(edges) + 1 for edges in thresholds])
        num_partitions = min(self.trees, blocks.context.defaultParallelism)
        slots = np.zeros((self.trees, 1), np.int32)
        cuts = np.zeros((self.trees, 1), np.uint8)
        risks = [np.zeros((self.trees, 1))]
        is_open = np.ones((self.trees, 1), bool)
        for _ in range(self.depth):
            sampler = partial(
                _sample_split_candidates, self.seed, bins_per_slot, is_open
            )
            histograms = blocks.mapPartitions(
                partial(_compute_histograms, self.seed, sampler, slots, cuts)
            )
            # Partition by tree before reducing, so that no task has to hold the histograms of all trees.
            splits_rdd = (
                histograms.partitionBy(num_partitions, int)
                .reduceByKey(add, num_partitions, int)
                .map(partial(_find_best_splits, sampler))
            )
            best_splits = splits_rdd.collect()
            level_offset = is_open.shape[1]
            slots = np.hstack([slots, np.zeros_like(slots)])
            cuts = np.hstack([cuts, np.full_like(cuts, MAX_BINS)])
            risks = [*risks, risks[-1].repeat(2, axis=1)]
            is_open = np.zeros_like(cuts, bool)
            for (
                tree,
                nodes,
                best_slots,
                best_cuts,
                node_risks,
                child_risks,
            ) in best_splits:
                slots[tree, level_offset + nodes], cuts[tree, level_offset + nodes] = (
                    best_slots,
                    best_cuts,
                )
                children = 2 * nodes[:, None] + [0, 1]
                risks[-2][tree, nodes], risks[-1][tree, children] = (
                    node_risks,
                    child_risks,
                )
                is_open[tree, children] = (
                    (best_cuts[:, None] < MAX_BINS)
                    & (child_risks > 0)
                    & (child_risks < 1)
                )
            if not is_open.any():
                break
        padded = np.array(
            [
                np.append(edges, [np.inf] * (MAX_BINS + 1 - len(edges)))
                for edges in thresholds
            ]
        )
        return ForestModel(slots, padded[slots, cuts], _prune_leaves(risks, cuts))


def _prune_leaves(risks_by_level: list[np.ndarray], cuts: np.ndarray) -> np.ndarray:
    """Merge sibling leaves that predict the same label, as Spark ML does, and return the last level's risks."""
    *upper_levels, risks = risks_by_level
    child_risks = risks
    is_leaf = np.ones(risks.shape, bool)
    for level in reversed(upper_levels):
        num_nodes = level.shape[1]
        span = risks.shape[1] // level.shape[1]
        same_label = (child_risks[:, ::2] > 0.5) == (child_risks[:, 1::2] > 0.5)
        is_leaf = (cuts[:, num_nodes : 2 * num_nodes] == MAX_BINS) | (
            is_leaf[:, ::2] & is_leaf[:, 1::2] & same_label
        )
        child_risks = level
        risks = np.where(
            is_leaf.repeat(span, axis=1), level.repeat(span, axis=1), risks
        )
    return risks


def _traverse_tree(
    slots: np.ndarray,
    thresholds: np.ndarray,
    values: np.ndarray,
    row_offsets: np.ndarray,
) -> np.ndarray:
    """Return each row's node index in the level below the given nodes. Rows start at ``row_offsets`` in ``values``."""
    nodes = np.ones(len(row_offsets), np.intp)
    slots = slots.astype(np.intp)
    for _ in range(len(slots).bit_length() - 1):
        value_indices = slots.take(nodes)
        value_indices += row_offsets
        goes_right = values.take(value_indices) > thresholds.take(nodes)
        nodes += nodes
        nodes += goes_right
    return nodes - len(slots)


def _sample_split_candidates(
    seed: int, sizes: np.ndarray, is_open: np.ndarray, tree: int
) -> tuple[np.ndarray, ...]:
    """Return a tree's open nodes and, per draw and node, a candidate slot, its bin count and its histogram offset.

    Slots are sampled without replacement using Floyd's algorithm, seeded so that every task gets the same sample.
    """
    nodes = np.flatnonzero(is_open[tree])
    num_features = len(sizes)
    rng = np.random.default_rng([seed, tree, 1, is_open.shape[1]])
    candidates = np.empty((math.ceil(math.sqrt(num_features)), len(nodes)), np.intp)
    for draw, max_slot in enumerate(
        range(num_features - len(candidates), num_features)
    ):
        sampled = rng.integers(0, max_slot + 1, len(nodes))
        candidates[draw] = np.where(
            (candidates[:draw] == sampled).any(axis=0), max_slot, sampled
        )
    num_bins = sizes[candidates]
    return nodes, candidates, num_bins, num_bins.cumsum(axis=1) - num_bins


def _compute_histograms(
    seed: int,
    level: partial,
    slots: np.ndarray,
    cuts: np.ndarray,
    blocks: Iterator[BinnedBlock],
) -> Iterator[tuple[int, np.ndarray]]:
    """For each tree, sum this partition's row weights by candidate slot, open node, bin and label."""
    partition_blocks = list(blocks)
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(12)]
    )
    poisson_table = poisson_cdf.searchsorted(
        (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    for tree in range(len(slots)):
        nodes, candidates, num_bins, bin_offsets = level(tree)
        if not len(nodes):
            continue
        node_ranks = np.full(slots.shape[1], -1)
        node_ranks[nodes] = np.arange(len(nodes))
        histograms = [np.zeros(2 * count) for count in num_bins.sum(axis=1)]
        slot_lookups = candidates.repeat(2, axis=1)
        offset_lookups = (2 * bin_offsets[..., None] + [0, 1]).reshape(
            len(candidates), -1
        )
        for block in partition_blocks:
            rng = np.random.default_rng([seed, tree, 2, block.number])
            bootstrap_counts = poisson_table.take(
                rng.integers(0, 2**16, len(block.labels), np.uint16)
            )
            rows = np.flatnonzero(bootstrap_counts > 0)
            values = block.bins.ravel()
            num_features = block.bins.shape[1]
            node_indices = node_ranks.take(
                _traverse_tree(slots[tree], cuts[tree], values, rows * num_features)
            )
            rows = rows.compress(node_indices >= 0)
            node_indices = node_indices.compress(node_indices >= 0)
            keys = 2 * node_indices + block.labels.take(rows)
            row_offsets = rows * num_features
            weights = block.weights.take(rows) * bootstrap_counts.take(rows)
            for hist, slot_by_key, offset_by_key in zip(
                histograms, slot_lookups, offset_lookups, strict=True
            ):
                value_indices = slot_by_key.take(keys)
                hist_indices = offset_by_key.take(keys)
                value_indices += row_offsets
                hist_indices += 2 * values.take(value_indices)
                hist += np.bincount(hist_indices, weights, len(hist))
        yield tree, np.concatenate(histograms, dtype=np.float32)


def _find_best_splits(level: partial, summed: tuple[int, np.ndarray]) -> tuple:
    """Return each open node's best slot and cut, its risk and its children's risks. A ``MAX_BINS`` cut marks a leaf."""
    tree, histograms = summed
    nodes, candidates, num_bins, _ = level(tree)
    bin_weights = np.zeros((*num_bins.shape, MAX_BINS, 2))
    bin_mask = np.arange(MAX_BINS) < num_bins[..., None]
    bin_weights[bin_mask] = histograms.reshape(-1, 2)
    cumulative = bin_weights.cumsum(axis=2)
    left = cumulative[bin_mask]
    totals = cumulative[:, :, -1].reshape(-1, 2).repeat(num_bins.ravel(), axis=0)
    gains = np.zeros(bin_mask.shape)
    gains[bin_mask] = split_gain(
        left.sum(axis=1), left[:, 1], totals.sum(axis=1), totals[:, 1]
    )
    gains = gains.swapaxes(0, 1).reshape(len(nodes), -1)
    node_indices = np.arange(len(nodes))
    draws, cuts = np.divmod(gains.argmax(axis=1), MAX_BINS)
    is_split = gains.max(axis=1) > _MIN_GAIN
    left_weights = cumulative[draws, node_indices, np.where(is_split, cuts, -1)]
    node_weights = cumulative[draws, node_indices, -1]
    label_weights = np.stack(
        [node_weights, left_weights, node_weights - left_weights], axis=1
    )
    risks = label_weights[..., 1] / np.maximum(
        label_weights.sum(axis=2), np.finfo(float).tiny
    )
    return (
        tree,
        nodes,
        candidates[draws, node_indices],
        np.where(is_split, cuts, MAX_BINS),
        risks[:, 0],
        risks[:, 1:],
    )
