"""Vectorized byte-level BPE that applies each merge to many words at once.

Instead of merging word by word, a task stores all distinct words of its partition in one linked list of tokens.
An inverted index maps each mergeable pair to its positions. Merges are applied in rank order, each to all its
positions in one step, and only the adjacent pairs are looked up again. The token ids match those of the tiktoken
library. No shuffle is needed, because each word is tokenized independently.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame

from afterward.llm.arrays import (
    binary_array,
    flatten_binary,
    flatten_lists,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from afterward.llm.chunks import (
    SHARD_BYTES,
    SPLIT_PATTERN,
    ChunkEncoder,
    ids_column,
    ids_type,
    join_chunks,
)
from afterward.llm.tasks import Columns, add_columns
from afterward.llm.texts import rebatch_texts

_NONE = -1


class Vocabulary(NamedTuple):
    """BPE lookup tables: bytes by token id, token id by byte, and the sorted mergeable pairs with their merged ids."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Read a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Derive merges from ranks. All 256 bytes must be tokens, and each longer token a merge of two earlier ones."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        merges = sorted(
            (_find_merge_pair(token, ranks), rank)
            for token, rank in ranks.items()
            if len(token) > 1
        )
        # Append a sentinel larger than any pair, so that a binary search always returns a valid index.
        pairs, merged = np.array([*merges, (2**63 - 1, _NONE)]).T.copy()
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )
        return cls(
            tokens,
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pairs,
            merged,
        )

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id (also its rank) for each pair of ids, or -1 if the pair is not mergeable."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.merged[indices], _NONE)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        tokens = self.tokens.take(ids)
        if tokens.null_count:
            raise IndexError("Some ids are not in the vocabulary.")
        data, byte_offsets = flatten_binary(tokens)
        return binary_array(data, byte_offsets[offsets])


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    as_bytes: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. With ``decode``, also add round-tripped ``decoded`` bytes in the same pass.

    ``as_bytes`` packs the ids as little-endian unsigned 32-bit integers instead of an array. There are no special
    tokens. Null or empty text produces no ids, and invalid UTF-8 is read as U+FFFD. Rows are encoded independently,
    regardless of document id. Empty input returns no rows. Existing columns of the same name are overwritten.
    """
    schema = f"token_ids {ids_type(as_bytes)}, n_tokens long" + (
        ", decoded binary" if decode else ""
    )
    return add_columns(
        documents, partial(_encode_shards, vocabulary, as_bytes, decode), schema
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``token_ids`` array into a binary ``decoded`` column. Nulls yield no bytes; unknown ids raise."""

    def decode_batches(batches: Iterable[pa.Array]) -> Iterator[Columns]:
        return ({"decoded": vocabulary.decode(*flatten_lists(ids))} for ids in batches)

    return add_columns(
        encoded,
        decode_batches,
        "decoded binary",
        source="array_compact(coalesce(token_ids, array()))",
    )


class BpeMerger:
    """Applies BPE merges to a doubly linked list of tokens, using an index from each pending merge to its positions.

    A token's position is that of its first byte. Both ends of every word link to a shared sentinel node.
    """

    def __init__(
        self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        sentinel = len(data)
        positions = np.arange(len(data) + 1, dtype=np.int32)
        self._vocabulary = vocabulary
        self._token = np.append(vocabulary.byte_ids[data], np.int32(_NONE))
        self._before = positions - 1
        self._after = positions + 1
        self._before[offsets] = self._after[offsets - 1] = sentinel
        self._due = np.full_like(positions, _NONE)
        self._index: dict[int, list[np.ndarray]] = {}
        self._queue: list[int] = []
        self._enlist(positions[:-1])

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges, and return the final token ids and their starting byte offsets."""
        while self._queue:
            rank = heapq.heappop(self._queue)
            candidates = np.concatenate(self._index.pop(rank))
            # Skip stale entries: an earlier merge may have consumed one of the pair's tokens.
            valid_positions = candidates[self._due[candidates] == rank]
            if len(valid_positions):
                self._merge(rank, self._without_overlaps(valid_positions))
        positions = np.flatnonzero(self._token != _NONE)
        return self._token[positions], positions

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs: in a run of identical tokens, keep every other pair, starting from the left."""
        if self._token[left[0]] != self._token[self._after[left[0]]]:
            return left
        left = np.sort(left)
        run_boundaries = np.flatnonzero(
            np.concatenate([[True], self._after[left[:-1]] != left[1:], [True]])
        )
        return left[concat_ranges(0, np.diff(run_boundaries)) % 2 == 0]

    def _merge(self, rank: int, left: np.ndarray) -> None:
        right = self._after[left]
        self._token[left] = rank
        self._token[right] = self._due[right] = _NONE
        next_positions = self._after[left] = self._after[right]
        self._before[next_positions] = left
        prev_positions = self._before[left]
        self._enlist(
            np.concatenate([left, prev_positions[self._token[prev_positions] != rank]])
        )

    def _enlist(self, positions: np.ndarray) -> None:
        """Look up the pairs that start at these positions, and add the mergeable ones to the index."""
        ranks = self._due[positions] = self._vocabulary.merge_of(
            self._token[positions], self._token[self._after[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist()), strict=True
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._queue, rank)
            self._index[rank].append(positions[start:stop])


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> int:
    """Apply lower-ranked merges to a token's bytes, and return the two remaining ids packed into one integer."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(left + right, token_rank), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(
                f"The token {token!r} is not a merge of two earlier tokens."
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]] << 32 | ranks[parts[1]]


def encode_chunks(vocabulary: Vocabulary, chunks: pa.Array) -> pa.Array:
    """Return the token ids of each chunk of UTF-8 text, merging all their words in a single run."""
    # Only the regex splitter of ``tokenizers`` is used: its Unicode character classes match tiktoken's.
    splitter = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(SPLIT_PATTERN), "isolated"
    )
    word_sizes = (
        len(word.encode())
        for text in join_chunks(chunks)
        for word, _ in splitter.pre_tokenize_str(text)
    )
    data, chunk_offsets = flatten_binary(chunks)
    ids, positions = BpeMerger(
        vocabulary, data, sizes_to_offsets(np.fromiter(word_sizes, np.int64))
    ).run()
    return list_array(ids, np.searchsorted(positions, chunk_offsets))


def _encode_shards(
    vocabulary: Vocabulary, as_bytes: bool, decode: bool, batches: Iterable[pa.Array]
) -> Iterator[Columns]:
    encoder = ChunkEncoder(partial(encode_chunks, vocabulary))
    for texts in rebatch_texts(batches, SHARD_BYTES):
        ids, offsets = flatten_lists(encoder(texts))
        columns = {
            "token_ids": ids_column(ids, offsets, as_bytes),
            "n_tokens": np.diff(offsets),
        }
        yield (
            {**columns, "decoded": vocabulary.decode(ids, offsets)}
            if decode
            else columns
        )
