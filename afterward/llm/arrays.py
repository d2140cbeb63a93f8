"""NumPy and Arrow helpers for ragged arrays: variable-length sequences stored as a flat array plus offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The odd 64-bit constant closest to 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Chunk size in 64-bit values, small enough to stay in the CPU cache across multiple passes.
_CACHED_VALUES = 1 << 13


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by at least one half-open interval."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values or matrix rows."""
    is_run_start = np.ones(len(values), bool)
    differs = values[1:] != values[:-1]
    is_run_start[1:] = differs if values.ndim == 1 else differs.any(axis=1)
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. Sorting is much faster here than the hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort values or matrix rows, returning the sort indices and the sorted keys.

    Unsigned 64-bit keys are assumed to be hashes, whose high bits almost always determine the order. Sorting them with
    their index packed into the low bits is several times faster than ``argsort``. A merge sort fixes rare collisions.
    """
    if keys.ndim > 1 or keys.dtype != np.uint64:
        order = np.argsort(keys) if keys.ndim == 1 else np.lexsort(keys.T[::-1])
        return order, keys[order]
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] >= sorted_keys[:-1]).all():
        return order, sorted_keys
    fixup_order = np.argsort(sorted_keys, kind="stable")
    return order[fixup_order], sorted_keys[fixup_order]


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key in ascending key order, and each key's group ID in that order."""
    order, sorted_keys = sort_keys(keys)
    is_group_start = run_start_mask(sorted_keys)
    group_ids = np.empty(len(keys), np.int32)
    group_ids[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    return order[is_group_start], group_ids


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values.copy()
    for start in range(0, len(mixed), _CACHED_VALUES):
        chunk = mixed[start : start + _CACHED_VALUES]
        chunk ^= chunk >> 30
        chunk *= np.uint64(0xBF58476D1CE4E5B9)
        chunk ^= chunk >> 27
        chunk *= np.uint64(0x94D049BB133111EB)
        chunk ^= chunk >> 31
    return mixed


def extend_hash(prefix_hashes: np.ndarray, symbol_hashes: np.ndarray) -> np.ndarray:
    """Extend each prefix hash by one symbol. The symbols must already be well-mixed hashes."""
    hashes = prefix_hashes >> 32
    hashes ^= prefix_hashes
    hashes += symbol_hashes
    hashes *= GOLDEN_GAMMA
    return hashes


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of an Arrow binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each sequence of values or matrix rows."""
    values = np.ascontiguousarray(values)
    bytes_per_row = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * bytes_per_row),
        pa.py_buffer(values.reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric Arrow list array, which must not contain nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
