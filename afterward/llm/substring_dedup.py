"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions fall in the set after a
common shift smaller than the period. Two equal windows therefore share an anchor: a slightly shorter n-gram
that starts at a cover position in both documents. Only anchors are hashed and compared across the corpus,
three in seven positions by default. Repeated anchors are then extended to the full windows that contain them,
and the minimum ``doc_id`` is aggregated per distinct window. Occurrences are never compared pairwise.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from afterward.llm.arrays import (
    binary_array,
    interval_mask,
    flatten_binary,
    group_keys,
    list_array,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    struct_array,
)
from afterward.llm.blocks import BLOCK_BYTES, TextBlocks
from afterward.llm.corpus import DOC_ORDER
from afterward.llm.tasks import TEXT_BYTES, Columns
from afterward.llm.texts import Words, split_words

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed_spans array<struct<first_word long, n_words long>>"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    period: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and not normalized; windows are compared by a 128-bit hash. Matching uses
    the original input, not the text left after removal. ``period`` defaults to half the window and affects only
    performance: a longer period gives fewer but shorter anchors, which repeat more often by chance.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its original spacing, ``n_words``,
    ``n_removed``, and the maximal ``removed_spans`` as zero-based ``first_word`` and ``n_words``. Null text becomes
    empty. Rows that share an id are not deduplicated against each other, and null ids sort last. Empty input
    returns no rows; other columns are ignored.
    """
    period = period or (window + 1) // 2
    if not 1 <= period <= window:
        raise ValueError("The period must lie between 1 and the window's length.")
    scheme = _AnchorScheme(window, period, difference_cover(period))
    blocks = TextBlocks(
        documents.selectExpr("doc_id", f"{DOC_ORDER} AS doc", f"{TEXT_BYTES} AS text"),
        block_bytes,
    )
    anchor_counts = blocks.combine(partial(_count_anchors, scheme), np.add)
    min_doc_ids = blocks.combine(
        partial(_emit_candidate_windows, scheme), np.minimum, [anchor_counts]
    )
    return blocks.finish(
        partial(_remove_duplicate_spans, scheme),
        _RESULT_SCHEMA,
        [anchor_counts, min_doc_ids],
    )


def difference_cover(period: int) -> list[int]:
    """Greedily build a small set of residues whose differences cover every residue modulo ``period``."""
    cover, uncovered = [0], set(range(1, period))

    def get_newly_covered(candidate: int) -> set[int]:
        return uncovered & {
            sign * (candidate - member) % period for member in cover for sign in (1, -1)
        }

    while uncovered:
        best = max(
            range(period), key=lambda candidate: len(get_newly_covered(candidate))
        )
        uncovered -= get_newly_covered(best)
        cover.append(best)
    return sorted(cover)


class _AnchorScheme(NamedTuple):
    window: int
    period: int
    cover: list[int]

    def anchors(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every anchor."""
        length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), self.cover)[
            words.places() % self.period
        ]
        starts = np.flatnonzero(in_cover & (words.remaining() >= length))
        return starts, _hash_sequences(hashes, starts, length)

    def extended(
        self, words: Words, anchor_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and two 64-bit hashes of every window that contains a repeated anchor."""
        hashes = words.hashes()
        anchor_starts, keys = self.anchors(words, hashes)
        repeated_starts = anchor_starts[anchor_counts[group_keys(keys)[1]] > 1]
        is_candidate = interval_mask(
            np.maximum(repeated_starts - self.period + 1, 0),
            repeated_starts + 1,
            len(hashes),
        )
        starts = np.flatnonzero(is_candidate & (words.remaining() >= self.window))
        return starts, np.column_stack(
            [
                _hash_sequences(word_hashes, starts, self.window)
                for word_hashes in (hashes, mix64(hashes))
            ]
        )


def _hash_sequences(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    total = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(
        mix64(np.arange(1, length + 1, dtype=np.uint64)) | 1
    ):
        total += hashes[offset:][starts] * multiplier
    return mix64(total)


def _count_anchors(
    scheme: _AnchorScheme, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(rows["text"])
    _, keys = scheme.anchors(words, words.hashes())
    return keys, np.ones(len(keys), np.int64)


def _emit_candidate_windows(
    scheme: _AnchorScheme, rows: pa.RecordBatch, anchor_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(rows["text"])
    starts, keys = scheme.extended(words, anchor_counts)
    return keys, np.repeat(rows["doc"].to_numpy(), words.counts())[starts]


def _remove_duplicate_spans(
    scheme: _AnchorScheme,
    rows: pa.RecordBatch,
    anchor_counts: np.ndarray,
    first_holders: np.ndarray,
) -> Columns:
    words = split_words(rows["text"])
    row_indices = offsets_to_segment_ids(words.offsets)
    starts, keys = scheme.extended(words, anchor_counts)
    duplicate_starts = starts[
        first_holders[group_keys(keys)[1]] < rows["doc"].to_numpy()[row_indices[starts]]
    ]
    is_removed = interval_mask(
        duplicate_starts, duplicate_starts + scheme.window, len(row_indices)
    )
    runs = run_offsets(np.where(is_removed, row_indices, -1))
    span_starts = runs[:-1][is_removed[runs[:-1]]]
    span_stops = runs[1:][is_removed[runs[:-1]]]
    spans = struct_array(
        first_word=span_starts - words.offsets[row_indices[span_starts]],
        n_words=span_stops - span_starts,
    )
    span_offsets = np.searchsorted(span_starts, words.offsets)

    # Also remove each span's trailing whitespace, up to the next word or the end of the text.
    data, byte_offsets = flatten_binary(rows["text"])
    start_bytes = words.starts[span_starts]
    stop_bytes = np.minimum(
        np.append(words.starts, len(data))[span_stops],
        byte_offsets[row_indices[span_starts] + 1],
    )
    segment_sizes = np.diff(
        np.column_stack([start_bytes, stop_bytes]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    ]
    return {
        "doc_id": rows["doc_id"],
        "text": binary_array(
            retained_bytes,
            byte_offsets - sizes_to_offsets(stop_bytes - start_bytes)[span_offsets],
        ),
        "n_words": words.counts(),
        "n_removed": np.diff(sizes_to_offsets(span_stops - span_starts)[span_offsets]),
        "removed_spans": list_array(spans, span_offsets),
    }
