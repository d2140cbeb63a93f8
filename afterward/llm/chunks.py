"""Chunk deduplication and caching, so that each distinct word of a shard is tokenized only once.

Byte-level BPE pre-tokenizes text with ``SPLIT_PATTERN``. No match crosses from non-whitespace to whitespace, or
from a letter to a non-letter. Chunks split at these boundaries can be encoded separately without changing the ids.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from afterward.llm.arrays import binary_array, flatten_binary, flatten_lists, list_array

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHARD_BYTES = 4 << 20

# Each task caches the token ids of its most frequent chunks across shards, within these limits.
_MAX_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_BYTES = 48
# Non-ASCII Unicode whitespace characters, and the last two UTF-8 bytes of each.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _MULTIBYTE_SPACES
]


def safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets (end included) of where ASCII whitespace starts or ASCII letters end."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    splits_after_multibyte = np.flatnonzero(is_split[2:] & (data[1:] >= 0x80)) + 2
    suffixes = (
        data[splits_after_multibyte - 2].astype(np.int32) << 8
        | data[splits_after_multibyte - 1]
    )
    is_split[splits_after_multibyte] = ~np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)
    return is_split


def join_chunks(chunks: pa.Array, max_chunks: int = 256) -> list[str]:
    """Join up to ``max_chunks`` consecutive chunks per string, only at safe split points, to reduce library calls."""
    data, offsets = flatten_binary(chunks)
    is_boundary = ~safe_split_mask(data)[offsets]
    is_boundary[::max_chunks] = True
    return binary_array(data, offsets[is_boundary]).cast(pa.large_string()).to_pylist()


class ChunkEncoder:
    """Encodes shards of texts, calling ``encode_chunks`` only for distinct chunks that are not cached."""

    def __init__(
        self,
        encode_chunks: Callable[[pa.Array], pa.Array],
        remembered: int = _MAX_CACHED_CHUNKS,
    ) -> None:
        self._encode_chunks = encode_chunks
        self._remembered = remembered
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.empty(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        data, text_offsets = flatten_binary(texts)
        is_split = safe_split_mask(data)
        is_split[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_split)
        n_cached = len(self._chunks)
        # Dictionary encoding orders values by first occurrence, so cached chunks keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._chunks, binary_array(data, chunk_offsets)]
        ).dictionary_encode()
        chunks = dict_encoded.dictionary
        chunk_indices = dict_encoded.indices[n_cached:]
        ids = pa.concat_arrays([self._ids, self._encode_chunks(chunks[n_cached:])])
        counts = np.bincount(chunk_indices.to_numpy(), minlength=len(chunks))
        counts[:n_cached] += self._uses
        self._remember(chunks, ids, counts)
        tokens, token_offsets = flatten_lists(ids.take(chunk_indices))
        return list_array(
            tokens, token_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _remember(self, chunks: pa.Array, ids: pa.Array, counts: np.ndarray) -> None:
        cache_indices = np.flatnonzero(
            pc.binary_length(chunks).to_numpy() <= _MAX_CACHED_CHUNK_BYTES
        )
        if len(cache_indices) > self._remembered:
            cache_indices = np.sort(
                cache_indices[
                    np.argpartition(-counts[cache_indices], self._remembered)[
                        : self._remembered
                    ]
                ]
            )
        self._chunks, self._ids, self._uses = (
            chunks.take(cache_indices),
            ids.take(cache_indices),
            counts[cache_indices],
        )


def ids_type(as_bytes: bool) -> str:
    return "binary" if as_bytes else "array<int>"


def ids_column(tokens: np.ndarray, offsets: np.ndarray, as_bytes: bool) -> pa.Array:
    """Return each document's token ids as a list, or packed as little-endian unsigned 32-bit integers."""
    return (
        binary_array(tokens.astype("<u4"), offsets)
        if as_bytes
        else list_array(tokens.astype(np.int32), offsets)
    )
