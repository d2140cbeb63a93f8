"""Text scoring with an n-gram language model represented as a weighted backoff automaton.

Texts are split on ASCII whitespace, with A to Z lowercased. An end token is appended to each text and also serves
as the history of its first word. With N training tokens and a vocabulary of size V, the model is

    P(w)     = (c(w) + 1/2) / (N + (V + 1) / 2)                 all unknown words share one extra vocabulary entry
    P(w | h) = (c(h w) + m(h) P(w | h')) / (c(h) + m(h))        h' is h without its first token

that is, Dirichlet smoothing towards the next lower order. The prior mass ``m(h) = strength * c(h) ** growth``
follows Heaps' law: more frequent histories are followed by more distinct words.

All training n-grams are counted without pruning, so the model is as large as the corpus and is never collected
on a single node. Each text block receives the counts of the n-grams it contains, compiles that part of the
automaton and uses it to score its texts. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.llm.arrays import extend_hash, concat_ranges, run_offsets, sort_keys
from afterward.llm.blocks import BLOCK_BYTES, TextBlocks
from afterward.llm.tasks import TEXT_BYTES, Columns
from afterward.llm.texts import split_words

_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
# Sentinel hash for the end token; any random value works.
_END_TOKEN_HASH = np.uint64(0xA0761D6478BD642F)
_ROOT = 0
# Tokens per lane in the vectorised traversal; all lanes of a block advance in lockstep.
_LANE_SIZE = 128


class Smoothing(NamedTuple):
    """Dirichlet smoothing parameters. A history seen ``count`` times has prior mass ``strength * count ** growth``."""

    strength: float = 8.0
    growth: float = 0.7

    def backoff_share(self, counts: np.ndarray) -> np.ndarray:
        """Return the fraction of probability mass that each history assigns to the next lower order."""
        return self.strength / (self.strength + counts ** (1 - self.growth))


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows.

    Returns one row per input row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (N), the log10 probabilities ``base_score`` (unigram model) and ``score`` (full model), and
    ``perplexity``. To score one corpus with a model trained on another, pass their union and hold out the first.

    A null or empty text contains only the end token. A null ``held_out`` is treated as false. Duplicate rows are each
    counted and scored. With no training rows, all scores are 0. Empty input returns no rows; other columns are ignored.
    """
    if order < 1 or smoothing.strength <= 0 or not 0 <= smoothing.growth < 1:
        raise ValueError(
            "The order and the prior's strength must be positive, and its growth in [0, 1)."
        )
    flagged = documents.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.expr(TEXT_BYTES).alias("text"),
    )
    blocks = TextBlocks(flagged, block_bytes)
    counts = [
        blocks.combine(partial(_training_ngrams, size), np.add)
        for size in range(1, order + 1)
    ]
    n_tokens, n_distinct = (
        counts[0].agg(F.sum("value_sum"), F.sum("nonzero_keys")).fillna(0).first()
    )
    scores = blocks.finish(
        partial(_score_block, smoothing, n_tokens, n_distinct), _SCORE_SCHEMA, counts
    )
    return scores.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


class BackoffAutomaton(NamedTuple):
    """A backoff automaton stored as parallel arrays indexed by n-gram. Index 0 is the root (the empty n-gram).

    Each n-gram is an arc from its history state, with a ``weight`` and a ``target`` state. N-grams below the
    highest order are also states, each with a ``failure`` arc to the state one token shorter. Index 0 also
    serves as the arc for unknown words. Weights are log10 probabilities.
    """

    keys: pd.Index
    weight: np.ndarray
    target: np.ndarray
    failure: np.ndarray
    failure_weight: np.ndarray
    memory: int

    def arcs(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the outgoing arc index for each (state, token) pair, or 0 if there is no such arc."""
        return np.maximum(
            self.keys.get_indexer(extend_hash(self.keys.values[states], tokens)), _ROOT
        )

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one token, following failure arcs as needed, and return the summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current_states = states[pending]
            arcs = self.arcs(current_states, tokens[pending])
            is_consumed = (arcs != _ROOT) | (current_states == _ROOT)
            weights[pending] += np.where(
                is_consumed, self.weight[arcs], self.failure_weight[current_states]
            )
            states[pending] = np.where(
                is_consumed, self.target[arcs], self.failure[current_states]
            )
            pending = pending[~is_consumed]
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's weight from a left-to-right pass over texts terminated by the end token.

        A state depends only on the last ``memory`` tokens, so the stream is split into lanes that overlap by that
        many tokens. After reading the overlap, each lane is in the state that a sequential pass would have reached.
        """
        padded = np.concatenate(
            [
                np.full(self.memory, _END_TOKEN_HASH),
                tokens,
                np.full(-len(tokens) % _LANE_SIZE, _END_TOKEN_HASH),
            ]
        )
        lanes = sliding_window_view(padded, self.memory + _LANE_SIZE)[::_LANE_SIZE]
        states = np.full(len(lanes), _ROOT)
        weights = [
            self.step(states, step_tokens)
            for step_tokens in np.ascontiguousarray(lanes.T)
        ]
        return np.column_stack(weights[self.memory :]).ravel()[: len(tokens)]


class _TokenStream(NamedTuple):
    """The concatenated token hashes of a block, with offsets marking the text boundaries."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenStream:
        words = split_words(texts, lower=True)
        return cls(
            np.insert(words.hashes(), words.offsets[1:], _END_TOKEN_HASH),
            words.offsets + np.arange(len(words.offsets)),
        )

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hash keys of the n-grams of each size up to ``order``.

        An n-gram may start at the previous text's end token. The first text wraps around to the stream's last token.
        """
        positions_in_text = concat_ranges(0, np.diff(self.offsets))
        keys = np.zeros_like(self.tokens)
        for size in range(1, order + 1):
            keys = extend_hash(np.roll(keys, 1), self.tokens)
            positions = np.flatnonzero(positions_in_text >= size - 2)
            yield positions, keys[positions]


def _training_ngrams(size: int, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and count increments for a block's n-grams of one size. Held-out n-grams are looked up but add 0."""
    stream = _TokenStream.of(rows["text"])
    *_, (positions, keys) = stream.ngrams(size)
    is_training = ~rows["held_out"].to_numpy(zero_copy_only=False)
    return keys, np.repeat(is_training, np.diff(stream.offsets))[positions]


class _Ngrams(NamedTuple):
    """A block's n-grams that were seen in training, sorted by size and preceded by the empty n-gram.

    ``history`` is the index of the n-gram without its last token, and ``suffix`` the index without its first.
    """

    key: np.ndarray
    size: np.ndarray
    seen: np.ndarray
    history: np.ndarray
    suffix: np.ndarray
    ends_text: np.ndarray


def _collect_seen_ngrams(
    stream: _TokenStream, counts: tuple[np.ndarray, ...]
) -> tuple[_Ngrams, np.ndarray]:
    """Return the n-grams seen in training and each token's unigram index. Unknown words map to the root."""
    levels = [
        _Ngrams(
            *(
                np.zeros(1, dtype)
                for dtype in (np.uint64, np.int8, np.int64, np.int32, np.int32, bool)
            )
        )
    ]
    # For each size, the index of the n-gram ending at each position.
    indices = [np.full(len(stream.tokens), _ROOT, np.int32)]
    last_index = _ROOT
    is_end = stream.tokens == _END_TOKEN_HASH
    for (positions, keys), count in zip(
        stream.ngrams(len(counts)), counts, strict=True
    ):
        sort_order, keys = sort_keys(keys)
        positions = positions[sort_order]
        group_offsets = run_offsets(keys)
        is_seen = count > 0
        group_starts = group_offsets[:-1][is_seen]
        prev_indices = indices[-1]
        end_pos = positions[group_starts]
        size = np.full(len(group_starts), len(levels), np.int8)
        levels.append(
            _Ngrams(
                keys[group_starts],
                size,
                count[is_seen],
                prev_indices[end_pos - 1],
                prev_indices[end_pos],
                is_end[end_pos],
            )
        )
        indices.append(np.zeros_like(prev_indices))
        indices[-1][positions] = np.repeat(
            (last_index + np.cumsum(is_seen, dtype=np.int32)) * is_seen,
            np.diff(group_offsets),
        )
        last_index += len(group_starts)
    return _Ngrams(*map(np.concatenate, zip(*levels, strict=True))), indices[1]


def _compile_automaton(
    ngrams: _Ngrams, order: int, smoothing: Smoothing, unigram_mass: float
) -> BackoffAutomaton:
    """Compute smoothed probabilities from the lowest order up and build the state transitions."""
    backoff = smoothing.backoff_share(ngrams.seen)
    probability = (ngrams.seen + 0.5) / unigram_mass
    # States hold at most order - 1 tokens and never carry context from the previous text.
    is_state = (ngrams.size < order) & ((ngrams.size == 1) | ~ngrams.ends_text)
    target = np.where(is_state, np.arange(len(is_state), dtype=np.int32), _ROOT)
    for size in range(2, order + 1):
        level = slice(*np.searchsorted(ngrams.size, [size, size + 1]))
        history = ngrams.history[level]
        suffix = ngrams.suffix[level]
        backoff_weight = backoff[history]
        relative_freq = ngrams.seen[level] / ngrams.seen[history]
        probability[level] = (
            1 - backoff_weight
        ) * relative_freq + backoff_weight * probability[suffix]
        target[level] = np.where(is_state[level], target[level], target[suffix])
    weight = np.log10(probability, out=probability)
    failure_weight = np.log10(backoff, out=backoff)
    return BackoffAutomaton(
        pd.Index(ngrams.key), weight, target, ngrams.suffix, failure_weight, order - 1
    )


def _score_block(
    smoothing: Smoothing,
    n_tokens: int,
    n_distinct: int,
    rows: pa.RecordBatch,
    *counts: np.ndarray,
) -> Columns:
    stream = _TokenStream.of(rows["text"])
    ngrams, unigram_indices = _collect_seen_ngrams(stream, counts)
    automaton = _compile_automaton(
        ngrams, len(counts), smoothing, n_tokens + 0.5 * (n_distinct + 1)
    )
    sum_per_text = partial(np.add.reduceat, indices=stream.offsets[:-1])
    return {
        "doc_id": rows["doc_id"],
        "held_out": rows["held_out"],
        "n_tokens": np.diff(stream.offsets),
        "n_known": sum_per_text(unigram_indices != _ROOT, dtype=np.int64),
        "train_tokens": np.full(len(rows), n_tokens),
        "base_score": sum_per_text(automaton.weight[unigram_indices]),
        "score": sum_per_text(automaton.traverse(stream.tokens)),
    }
