"""Batches of UTF-8 texts inside a task: bounding their size, and finding and hashing their words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from afterward.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    flatten_binary,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_classes(*patterns: bytes) -> bytes:
    """A table that gives each byte the number, from 1, of the first pattern that matches it, or else 0."""
    return bytes(
        next(
            (
                number
                for number, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_WHITESPACE = byte_classes(rb"[^\x20\x09-\x0D]")


class Words(NamedTuple):
    """The words of a batch: their byte ranges in ``data``, and the ``offsets`` of each text's words."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.offsets)

    def places(self) -> np.ndarray:
        """Each word's position in its text, from 0."""
        return concat_ranges(0, self.counts())

    def remaining(self) -> np.ndarray:
        """For each word, how many its text has from there on, itself included."""
        return np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self.starts))

    def strings(self) -> pa.Array:
        words_and_gaps = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        return binary_array(self.data, words_and_gaps).take(
            np.arange(0, 2 * len(self.starts), 2)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, read eight bytes at a time."""
        eights = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )

        def hash_parts(at: np.ndarray, left: np.ndarray) -> np.ndarray:
            return mix64(
                (eights[at] & _LOW_BYTE_MASKS.take(left, mode="clip"))
                + left.view(np.uint64) * GOLDEN_GAMMA
            )

        sizes = self.stops - self.starts
        hashes = hash_parts(self.starts, sizes)
        longer = np.flatnonzero(sizes > 8)
        more = (sizes[longer] - 1) >> 3
        owners = np.repeat(longer, more)
        skipped = 8 * concat_ranges(1, more)
        np.add.at(
            hashes,
            owners,
            hash_parts(self.starts[owners] + skipped, sizes[owners] - skipped),
        )
        return hashes


def split_words(
    texts: pa.Array, classes: bytes = NON_WHITESPACE, lower: bool = False
) -> Words:
    """The longest runs of bytes that share a class other than 0. ``lower`` first lower-cases A to Z."""
    data, bounds = flatten_binary(texts)
    content = data.tobytes().lower() if lower else data.tobytes()
    kinds = np.frombuffer(content.translate(classes), np.uint8)
    is_edge = np.ones(len(kinds) + 1, bool)
    is_edge[1:-1] = kinds[1:] != kinds[:-1]
    is_edge[bounds] = True
    edges = np.flatnonzero(is_edge)
    words = np.flatnonzero(kinds[edges[:-1]] != 0)
    starts = edges[words]
    return Words(
        np.frombuffer(content, np.uint8),
        starts,
        edges[words + 1],
        np.searchsorted(starts, bounds),
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int, min_row_bytes: int = 32
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, in order, into batches that end once their ``text`` reaches ``max_bytes``.

    No text is cut. A row counts as ``min_row_bytes`` at least, which bounds the number of rows too.
    """
    held, room = [], max_bytes
    for batch in batches:
        filled = sizes_to_offsets(
            np.maximum(pc.binary_length(batch["text"]).to_numpy(), min_row_bytes)
        )
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(filled, filled[start] + room)), len(batch))
            held.append(batch.slice(start, stop - start))
            room = room - (filled[stop] - filled[start])
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], max_bytes
    if held:
        yield pa.concat_batches(held)


def rebatch_texts(
    arrays: Iterable[pa.Array], max_bytes: int, min_row_bytes: int = 32
) -> Iterator[pa.Array]:
    """``rebatch`` for the texts alone."""
    batches = (pa.record_batch({"text": texts}) for texts in arrays)
    return (batch["text"] for batch in rebatch(batches, max_bytes, min_row_bytes))
