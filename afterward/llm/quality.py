"""Quality classification using logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Tokens are case-sensitive words and runs of punctuation. A token equal to the previous one is replaced by a special
repeat token, so that repetition produces the same feature for any word. Each feature value is the square root of
its relative frequency among the text's n-grams, so vectors have unit L2 norm regardless of text length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.llm.arrays import (
    extend_hash,
    offsets_to_segment_ids,
    run_offsets,
    run_start_mask,
)
from afterward.llm.corpus import apply_preserving_columns, sample_training_documents
from afterward.llm.tasks import TEXT_BYTES, Columns, add_columns, map_batches
from afterward.llm.texts import byte_classes, rebatch, rebatch_texts, split_words
from afterward.runtime import create_local_df, materialize

_TOKEN_BYTES = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")
# Sentinel hash for the repeat token, which does not occur in any text.
_REPEAT_TOKEN_HASH = np.uint64(0xD6E8FEB86659FD93)
_BATCH_BYTES = 1 << 20


class Ftrl(NamedTuple):
    """FTRL-Proximal with per-coordinate rates ``alpha / (beta + sqrt(n))`` and L1/L2 penalties (McMahan et al., 2013).

    The optimiser state is ``z``, the sum of adjusted gradients, and ``n``, the sum of squared gradients.
    """

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss; exactly 0 where ``abs(z) <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        slots: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one sparse example, given as distinct slots and their values."""
        n_old = n[slots]
        weights = self.weights(z[slots], n_old)
        gradient = (_sigmoid(weights @ values) - label) * values
        n_new = n[slots] = n_old + gradient**2
        z[slots] += gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights


class NgramHasher(NamedTuple):
    """Hashes n-grams of up to ``max_length`` tokens into ``n_slots`` slots. Slot 0 is reserved for the intercept."""

    max_length: int = 2
    n_slots: int = 1 << 18

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors in CSR format: slot indices, values and per-text offsets."""
        words = split_words(texts, _TOKEN_BYTES)
        tokens = words.hashes()
        positions = words.places()
        text_id_bits = offsets_to_segment_ids(words.offsets) << 32
        tokens = np.where(
            run_start_mask(tokens) | (positions == 0), tokens, _REPEAT_TOKEN_HASH
        )
        ngrams = np.zeros_like(tokens)
        packed_keys = [np.arange(len(texts)) << 32]
        for history_length in range(self.max_length):
            ngrams = extend_hash(np.roll(ngrams, 1), tokens)
            slots = 1 + ((ngrams >> 32) * np.uint64(self.n_slots - 1) >> 32).view(
                np.int64
            )
            packed_keys.append((text_id_bits | slots)[positions >= history_length])
        packed_keys = np.sort(np.concatenate(packed_keys))
        group_offsets = run_offsets(packed_keys)
        slots = packed_keys[group_offsets[:-1]] & 0xFFFFFFFF
        counts = np.diff(group_offsets)
        offsets = np.append(np.flatnonzero(slots == 0), len(slots))
        totals = np.repeat(np.diff(group_offsets[offsets]) - 1, np.diff(offsets))
        return slots, np.sqrt(counts / np.where(slots == 0, 1, totals)), offsets


class QualityClassifier(NamedTuple):
    """A fitted quality classifier with one weight per slot."""

    features: NgramHasher
    weights: np.ndarray


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    features: NgramHasher = NgramHasher(),
    ftrl: Ftrl = Ftrl(),
    epochs: int = 4,
    learners: int = 4,
    max_rows: int = 20_000,
) -> QualityClassifier:
    """Fit a classifier on the full text of a uniform sample of at most ``max_rows`` labelled documents.

    ``labels`` contains ``doc_id`` and ``label``: 1 for high quality, 0 for low quality; other values are ignored.
    Each epoch runs online updates on ``learners`` partitions and averages the resulting states. Partitioning and
    ordering are hash-based, so the model does not depend on the cluster. With no examples, all weights are 0.
    """
    sample = sample_training_documents(
        documents, labels.filter("label IN (0, 1)"), max_rows
    )
    examples = sample.selectExpr(
        f"{TEXT_BYTES} AS text",
        "int(label) AS label",
        "xxhash64(label, doc_id) AS turn",
    )
    partitioned = examples.repartitionById(
        learners, F.expr(f"int(pmod(turn, {learners}))")
    )
    shards = materialize(partitioned.sortWithinPartitions("turn"))
    state = np.zeros((2, features.n_slots))
    for _ in range(epochs):
        train_partition = partial(_train_epoch, features, ftrl, state)
        if results := map_batches(
            shards, train_partition, "examples long, state binary"
        ).collect():
            states = [
                np.frombuffer(result.state).reshape(state.shape) for result in results
            ]
            state = np.average(
                states, axis=0, weights=[result.examples for result in results]
            )
    return QualityClassifier(features, ftrl.weights(*state))


def score_quality(documents: DataFrame, model: QualityClassifier) -> DataFrame:
    """Add ``score``, the predicted probability that the text is high quality.

    Each row is scored independently using only its text. Null or empty texts are scored by the intercept alone.
    Empty input returns no rows, and an existing ``score`` column is overwritten.
    """
    return add_columns(documents, partial(_score_batches, model), "score double")


def drop_low_quality(
    documents: DataFrame, model: QualityClassifier, min_score: float = 0.5
) -> DataFrame:
    """Keep documents that score at least ``min_score``, preserving all input columns."""
    return apply_preserving_columns(
        documents,
        lambda df: score_quality(df, model).filter(F.col("score") >= min_score),
    )


def save_classifier(spark: SparkSession, model: QualityClassifier, folder: str) -> None:
    """Save a classifier as Parquet in a new folder so that later jobs can score without refitting."""
    fields = (*model.features, model.weights)
    create_local_df(
        spark, [fields], "max_length int, n_slots int, weights array<double>"
    ).write.parquet(folder)


def load_classifier(spark: SparkSession, folder: str) -> QualityClassifier:
    row = spark.read.parquet(folder).first()
    return QualityClassifier(
        NgramHasher(row.max_length, row.n_slots), np.array(row.weights)
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _train_epoch(
    features: NgramHasher,
    ftrl: Ftrl,
    start: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    state, n_examples = start.copy(), 0
    for batch in rebatch(batches, _BATCH_BYTES):
        slots, values, offsets = features.of(batch["text"])
        for label, (row_start, row_end) in zip(
            batch["label"].to_pylist(), pairwise(offsets), strict=True
        ):
            ftrl.update(
                *state, slots[row_start:row_end], values[row_start:row_end], label
            )
        n_examples += len(batch)
    if n_examples:
        yield {"examples": [n_examples], "state": [state.tobytes()]}


def _score_batches(
    model: QualityClassifier, batches: Iterable[pa.Array]
) -> Iterator[Columns]:
    for texts in rebatch_texts(batches, _BATCH_BYTES):
        slots, values, offsets = model.features.of(texts)
        yield {
            "score": _sigmoid(
                np.add.reduceat(model.weights[slots] * values, offsets[:-1])
            )
        }
