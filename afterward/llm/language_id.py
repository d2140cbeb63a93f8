"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length, shared by two
texts, normalised by the geometric mean of their distinct n-gram counts. The Nystroem approximation restricts the
solution to a small set of landmark passages. Tasks compute partial sums of the normal equations, and solving one
small linear system yields a one-vs-rest regression for each language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterward.functions.sql import lookup
from afterward.llm.arrays import GOLDEN_GAMMA, distinct
from afterward.llm.corpus import sample_training_documents
from afterward.llm.tasks import TEXT_BYTES, Columns, add_columns, map_batches
from afterward.llm.texts import rebatch, rebatch_texts
from afterward.runtime import create_local_df

UNDETERMINED = "und"

_HAS_LETTER = r"text RLIKE '\\p{L}'"
_HASH_BITS = 22
# Limit batches to 256 texts so that a text index and an n-gram hash can be packed into 32 bits.
_BATCH_BYTES, _MIN_ROW_BYTES = 1 << 18, 1 << 10
_LANDMARK_CHARS = 1000
_TILE_SIZE = 4096
_FITTING_TASKS = 8


class LanguageClassifier(NamedTuple):
    """A fitted language classifier.

    A text's kernel values are the product of its presence vector and the landmark matrix. Multiplying them by the
    dual coefficients gives its decision values. ``weights`` is the precomputed product of the last two factors,
    with one row per hash in ``ngrams`` and one column per language.
    """

    languages: list[str]
    max_length: int
    ngrams: np.ndarray
    weights: np.ndarray


def fit_language_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_length: int = 4,
    n_landmarks: int = 384,
    ridge: float = 0.01,
    max_rows: int = 20_000,
) -> LanguageClassifier:
    """Fit a classifier on the full text of at most ``max_rows`` documents, roughly balanced by language.

    ``labels`` contains ``doc_id`` and the language as ``label``. Nulls and texts without letters are ignored; if no
    examples remain, the model always predicts ``und``. Landmarks are distinct passages of up to 1,000 characters,
    selected round-robin across languages. Their number and length bound the model size.
    """
    labels = labels.selectExpr("doc_id", "string(label) AS label")
    sample = sample_training_documents(
        documents, labels, max_rows, balanced=True
    ).filter(_HAS_LETTER)
    languages = sorted(
        label for (label,) in sample.select("label").distinct().collect()
    )
    if not languages:
        return LanguageClassifier(
            [UNDETERMINED], max_length, np.empty(0, np.uint32), np.empty((0, 1))
        )
    landmark_hashes = [
        _ngram_sets([passage], max_length)[1]
        for passage in _choose_landmarks(sample, n_landmarks)
    ]
    ngrams = distinct(np.concatenate(landmark_hashes))
    landmarks = _landmark_matrix(ngrams, landmark_hashes)
    scale = 1 / np.sqrt(landmarks.sum(axis=0))

    language_index_expr = lookup(
        "label", {name: index for index, name in enumerate(languages)}
    )
    examples = sample.selectExpr(
        f"{TEXT_BYTES} AS text", f"{language_index_expr} AS language"
    ).coalesce(_FITTING_TASKS)
    compute_partial_sums = partial(
        _normal_equations, max_length, ngrams, landmark_hashes, len(languages)
    )
    partial_sums = map_batches(examples, compute_partial_sums, "sums binary").collect()
    gram, moments = np.hsplit(
        sum(np.frombuffer(row.sums) for row in partial_sums).reshape(len(scale), -1),
        [len(scale)],
    )
    landmark_kernel = _tiled_matmul(landmarks.T, landmarks, np.float32) * np.outer(
        scale, scale
    )
    dual_coef = np.linalg.lstsq(gram + ridge * landmark_kernel, moments, rcond=1e-12)[0]
    weights = [
        tile @ (scale[:, None] * dual_coef)
        for tile in np.split(landmarks, range(_TILE_SIZE, len(ngrams), _TILE_SIZE))
    ]
    return LanguageClassifier(languages, max_length, ngrams, np.concatenate(weights))


def identify_languages(documents: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred``, the highest-scoring language, and ``score``, its decision value clipped to [0, 1].

    Each row is classified independently using only its text. Null texts and texts without letters get ``und`` with
    score 0. Ties go to the language that sorts first. Empty input returns no rows, and existing columns with the
    same names are overwritten.
    """
    return add_columns(
        documents, partial(_predict, model), "lang_pred string, score double"
    )


def save_classifier(
    spark: SparkSession, model: LanguageClassifier, folder: str
) -> None:
    """Save a classifier as Parquet in a new folder so that later jobs can predict without refitting."""
    fields = (
        model.languages,
        model.max_length,
        model.ngrams.tolist(),
        model.weights.ravel(),
    )
    schema = "languages array<string>, max_length int, ngrams array<int>, weights array<double>"
    create_local_df(spark, [fields], schema).write.parquet(folder)


def load_classifier(spark: SparkSession, folder: str) -> LanguageClassifier:
    row = spark.read.parquet(folder).first()
    weights = np.reshape(row.weights, (len(row.ngrams), len(row.languages)))
    return LanguageClassifier(
        row.languages, row.max_length, np.array(row.ngrams, np.uint32), weights
    )


def _choose_landmarks(sample: DataFrame, count: int) -> list[str]:
    start_expr = f"1 + int(pmod(xxhash64(text), greatest(length(text) - {_LANDMARK_CHARS}, 0) + 1))"
    passages = sample.selectExpr(
        "label",
        f"make_valid_utf8(substring(text, {start_expr}, {_LANDMARK_CHARS})) AS passage",
    )
    rank_in_label = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("passage"), "passage")
    )
    ranked = (
        passages.distinct()
        .withColumn("turn", rank_in_label)
        .filter(F.col("turn") <= count)
    )
    return [
        row.passage for row in ranked.orderBy("turn", "label").limit(count).collect()
    ]


def _ngram_sets(texts: list[str], max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, n-gram hash) pairs as two arrays. Texts are lowercased and padded with spaces."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    text_id_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _HASH_BITS, list(map(len, padded))
    )
    hashes = np.ones(len(code_points), np.uint64)
    keys_by_length = []
    for offset in range(min(max_length, len(code_points))):
        count = len(code_points) - offset
        hashes = (hashes[:count] + code_points[offset:]) * GOLDEN_GAMMA
        hashes ^= hashes >> 29
        keys = text_id_bits[:count] | (hashes >> (64 - _HASH_BITS)).astype(np.uint32)
        keys_by_length.append(
            distinct(keys[text_id_bits[:count] == text_id_bits[offset:]])
        )
    keys = distinct(np.concatenate(keys_by_length))
    return keys >> _HASH_BITS, keys & ((1 << _HASH_BITS) - 1)


def _landmark_matrix(ngrams: np.ndarray, contents: list[np.ndarray]) -> np.ndarray:
    """Build a boolean presence matrix with one row per n-gram and one column per landmark."""
    matrix = np.zeros((len(ngrams), len(contents)), bool)
    for column, hashes in enumerate(contents):
        matrix[np.searchsorted(ngrams, hashes), column] = True
    return matrix


def _tiled_matmul(left: np.ndarray, right: np.ndarray, dtype: type) -> np.ndarray:
    """Multiply two matrices, casting only one tile of each to ``dtype`` at a time."""
    product = np.zeros((len(left), right.shape[1]))
    for start in range(0, len(right), _TILE_SIZE):
        product += left[:, start : start + _TILE_SIZE].astype(dtype) @ right[
            start : start + _TILE_SIZE
        ].astype(dtype)
    return product


class _PresenceMultiplier:
    """Multiplies the L2-normalised presence vectors of a batch of texts by a matrix with one row per known n-gram."""

    def __init__(self, ngrams: np.ndarray, max_length: int) -> None:
        self._max_length = max_length
        # Out-of-vocabulary n-grams all map to one extra column, but each still contributes to the vector norm.
        self._column = np.full(
            1 << _HASH_BITS, len(ngrams), np.min_scalar_type(len(ngrams))
        )
        self._column[ngrams] = np.arange(len(ngrams))

    def times(self, texts: list[str], matrix: np.ndarray, dtype: type) -> np.ndarray:
        text_ids, hashes = _ngram_sets(texts, self._max_length)
        presence = np.zeros((len(texts), len(matrix) + 1), bool)
        presence[text_ids, self._column[hashes]] = True
        return (
            _tiled_matmul(presence[:, :-1], matrix, dtype)
            / np.sqrt(np.bincount(text_ids))[:, None]
        )


def _normal_equations(
    max_length: int,
    ngrams: np.ndarray,
    contents: list[np.ndarray],
    n_languages: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    """Accumulate [K'K | K'Y] for one partition, where K is the text-landmark kernel and Y the one-hot targets."""
    multiplier = _PresenceMultiplier(ngrams, max_length)
    landmarks = _landmark_matrix(ngrams, contents)
    landmark_norms = np.sqrt(list(map(len, contents)))
    sums = np.zeros((len(contents), len(contents) + n_languages))
    for batch in rebatch(batches, _BATCH_BYTES, _MIN_ROW_BYTES):
        # float32 is exact here because the product is an integer count of shared n-grams.
        kernel = (
            multiplier.times(
                batch["text"].cast(pa.large_string()).to_pylist(), landmarks, np.float32
            )
            / landmark_norms
        )
        targets = batch["language"].to_numpy()[:, None] == np.arange(n_languages)
        sums += kernel.T @ np.hstack([kernel, targets])
    yield {"sums": [sums.tobytes()]}


def _predict(
    model: LanguageClassifier, batches: Iterable[pa.Array]
) -> Iterator[Columns]:
    multiplier = _PresenceMultiplier(model.ngrams, model.max_length)
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in rebatch_texts(batches, _BATCH_BYTES, _MIN_ROW_BYTES):
        texts = batch.cast(pa.large_string()).to_pylist()
        scores = multiplier.times(texts, model.weights, np.float64)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        yield {
            "lang_pred": labels.take(
                np.where(has_letter, scores.argmax(axis=1), len(model.languages))
            ),
            "score": np.where(has_letter, scores.max(axis=1).clip(0, 1), 0.0),
        }
