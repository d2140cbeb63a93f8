"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance d share a variant within half that distance of each. Every distinct
fingerprint therefore emits its Hamming ball of that radius, the variants are shuffled, and colliding fingerprints
are verified and connected by an edge. Only fingerprints within that radius can emit a given variant, so a bucket
holds at most 2,081 distinct fingerprints for d = 3 on any data, and yields one edge per member, not all pairs.

For odd d, one of the two fingerprints must flip one more bit than the other. More than half of their differing
bits are set in one of them, so the outermost layer only needs the variants that clear bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.llm.arrays import (
    binary_array,
    flatten_binary,
    group_keys,
    mix64,
    run_offsets,
    run_start_mask,
)
from afterward.llm.components import connected_components, contract_edges
from afterward.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_EXPRS,
    apply_preserving_columns,
)
from afterward.llm.groups import (
    join_group_summary,
    store_with_partition_id,
    aggregate_groups,
)
from afterward.llm.tasks import Columns, add_columns, map_batches, map_groups
from afterward.llm.texts import rebatch_texts, split_words
from afterward.operators.joins import join_large
from afterward.operators.ordering import deduplicate_by_key
from afterward.runtime import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_BATCH_BYTES = 1 << 20
_VARIANTS_PER_SHARD = 1_000_000
_SHARDS_PER_EMITTING_TASK = 8
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by a space; repeats are counted.
    A shorter text forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return add_columns(
        documents, partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if they differ in at most ``max_distance`` bits, including those of texts without
    words. Duplicate rows each get the same result. ``component_id`` is null only if all ids in the component are
    null. Empty input returns no rows; other columns are ignored.
    """
    components_df = _with_component_roots(documents, shingle_words, max_distance)
    return components_df.selectExpr(
        "document.doc_id", "fingerprint", "root.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns."""

    def keep_roots(df: DataFrame) -> DataFrame:
        root_keys_df = (
            _with_component_roots(df, shingle_words, max_distance)
            .filter("document = root")
            .select("root.*")
        )
        roots_df = df.selectExpr("*", *DOCUMENT_KEY_EXPRS).join(
            root_keys_df.hint("merge"), list(DOCUMENT_KEY_COLUMNS), "left_semi"
        )
        return deduplicate_by_key(roots_df, *DOCUMENT_KEY_COLUMNS)

    return apply_preserving_columns(documents, keep_roots)


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct fingerprints, with the same connectivity as all pairs within ``max_distance``."""
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "Ball hashing supports distances from 0 to 6; beyond that a ball has too many variants."
        )
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    bit_sets = (
        bits
        for size in range(outer_radius + 1)
        for bits in combinations(range(64), size)
    )
    masks = np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)
    variants_per_fingerprint = np.where(
        np.bitwise_count(masks) <= inner_radius, 1, 0.5**outer_radius
    ).sum()
    n_shards = math.ceil(
        max(fingerprints.count(), 1) * variants_per_fingerprint / _VARIANTS_PER_SHARD
    )
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_shards // _SHARDS_PER_EMITTING_TASK, min(n_shards, parallelism)
    )
    partitioned_df = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )
    variants_df = map_batches(
        partitioned_df,
        partial(_emit_hamming_balls, masks, inner_radius, n_shards),
        "shard long, variants binary, flips binary",
    )
    return map_groups(
        variants_df,
        "shard",
        partial(_build_collision_edges, masks, max_distance),
        "a long, b long",
    ).distinct()


def _with_component_roots(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint`` and ``root``, the first document in its component.

    Fingerprints are deduplicated first, so exact duplicates add no cost to the search or to connected components.
    """
    keyed_df = with_fingerprints(
        documents.selectExpr("doc_id", "text", *DOCUMENT_KEY_EXPRS), shingle_words
    )
    fingerprints_df = store_with_partition_id(
        keyed_df.select(
            F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id").alias("document"), "fingerprint"
        ),
        "fingerprints",
    )
    distinct_df = materialize_as_parquet(
        aggregate_groups(fingerprints_df, ["fingerprint"], "min(document) AS node"),
        "distinct-fingerprints",
    )
    edges_df = build_fingerprint_edges(distinct_df, max_distance)
    for endpoint in ("a", "b"):
        nodes_df = distinct_df.selectExpr(f"fingerprint AS {endpoint}", "node")
        edges_df = (
            join_large(edges_df, nodes_df, endpoint, "inner")
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    components_df = join_large(distinct_df, connected_components(edges_df), "node")
    return join_group_summary(
        fingerprints_df,
        components_df.selectExpr(
            "fingerprint", "coalesce(root, node) AS root", "homes"
        ),
        ["fingerprint"],
    )


def _compute_fingerprints(
    shingle_words: int, batches: Iterable[pa.Array]
) -> Iterator[Columns]:
    for texts in rebatch_texts(batches, _BATCH_BYTES, min_row_bytes=256):
        hashes, counts = _shingle_hashes(texts, shingle_words)
        # Per-byte histograms take 8 passes over the hashes, whereas counting bits would take 64.
        bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
        histograms = (
            np.bincount(bin_offsets + byte, minlength=256 * len(texts))
            for byte in hashes[:, None].view(np.uint8).T
        )
        bit_counts = np.hstack(
            [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
        )
        yield {
            "fingerprint": np.packbits(
                2 * bit_counts > counts[:, None], axis=1, bitorder="little"
            )
            .view("<i8")
            .ravel()
        }


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the number of shingles per text."""
    words = split_words(texts, lower=True)
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    word_bytes, byte_offsets = flatten_binary(
        pc.binary_join_element_wise(words.strings(), empty, space)
    )
    remaining = words.remaining()
    start_words = np.flatnonzero((remaining >= shingle_words) | (words.places() == 0))
    stop_bytes = (
        byte_offsets[start_words + np.minimum(remaining[start_words], shingle_words)]
        - 1
    )
    shingles = map(
        word_bytes.tobytes().__getitem__,
        map(slice, memoryview(byte_offsets[start_words]), memoryview(stop_bytes)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(start_words)
    )
    return hashes, np.diff(np.searchsorted(start_words, words.offsets))


def _emit_hamming_balls(
    masks: np.ndarray, inner: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit variants grouped by shard, each with the index of the XOR mask that recovers its source fingerprint."""
    required_bits = np.where(np.bitwise_count(masks) > inner, masks, np.uint64(0))
    chunk_size = 4 * _VARIANTS_PER_SHARD // len(masks)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            fingerprints = (
                batch["fingerprint"][start : start + chunk_size]
                .to_numpy()
                .view(np.uint64)
            )
            row_indices, mask_indices = np.nonzero(
                (~fingerprints[:, None] & required_bits) == 0
            )
            variants = fingerprints[row_indices] ^ masks[mask_indices]
            shard_ids = (mix64(variants) % np.uint64(shards)).astype(
                np.min_scalar_type(shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            offsets = run_offsets(shard_ids[order])
            yield {
                "shard": shard_ids[order[offsets[:-1]]],
                "variants": binary_array(variants[order], offsets),
                "flips": binary_array(mask_indices.astype(np.uint16)[order], offsets),
            }


def _build_collision_edges(
    masks: np.ndarray, max_distance: int, balls: pa.RecordBatch
) -> Columns:
    """Connect the fingerprints that collide on a variant to the one nearest to that variant.

    If the nearest is within half of ``max_distance`` of the variant, all others are within ``max_distance`` of the
    nearest. Otherwise, any near-duplicate pairs among them also collide on a variant where this holds.
    """
    variants = flatten_binary(balls["variants"])[0].view(np.uint64)
    mask_indices = flatten_binary(balls["flips"])[0].view(np.uint16)
    fingerprints = variants ^ masks[mask_indices]
    order = np.argsort(variants)
    is_run_start = run_start_mask(variants[order])
    collision_indices = order[~(is_run_start & np.append(is_run_start[1:], True))]
    collision_indices = collision_indices[
        np.lexsort(
            (
                fingerprints[collision_indices],
                mask_indices[collision_indices],
                variants[collision_indices],
            )
        )
    ]
    members = fingerprints[collision_indices]
    bucket_offsets = run_offsets(variants[collision_indices])
    pairs = np.column_stack(
        [np.repeat(members[bucket_offsets[:-1]], np.diff(bucket_offsets)), members]
    )
    a, b = pairs[group_keys(pairs)[0]].T
    is_near_duplicate = (a != b) & (np.bitwise_count(a ^ b) <= max_distance)
    return dict(
        zip(
            "ab",
            contract_edges(
                a[is_near_duplicate].view(np.int64), b[is_near_duplicate].view(np.int64)
            ),
            strict=True,
        )
    )
