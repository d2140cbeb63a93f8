"""Benchmark contamination detection in training documents, using suffix arrays.

A word-level suffix array is built for each corpus shard. Each suffix of each benchmark item is looked up by
binary search, extending one word at a time until no matches remain. This finds the longest verbatim match at
every position of every document. The search never shuffles or copies the corpus.

Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A match must span at least
``window`` words; shorter items must match in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.llm.arrays import (
    distinct,
    group_keys,
    list_array,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    run_start_mask,
    struct_array,
)
from afterward.llm.blocks import BLOCK_BYTES, TextBlocks
from afterward.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_EXPRS,
    apply_preserving_columns,
)
from afterward.llm.tasks import TEXT_BYTES, Columns, add_columns
from afterward.llm.texts import byte_classes, rebatch_texts, split_words
from afterward.operators.ordering import deduplicate_by_key
from afterward.runtime import materialize_as_parquet

WINDOW = 13
MIN_HIT_RATIO = Fraction(1, 20)

_WORD_BYTES = byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SHARD_BYTES = 4 << 20
_MAX_PAIRS_PER_BATCH = 1 << 21
# Word symbols start at 1. In a shard, 0 marks the end of a document or a word outside the benchmark vocabulary.
_BREAK, _ITEM_END = 0, -1
_MATCH_SCHEMA = """n_words long, item_ids array<string>,
    matches array<struct<first_word long, n_words long, item_id string, item_word long>>"""
_ARRAY_COLUMNS = ("item_ids", "matches")
_HIT_COUNT_EXPR = """aggregate(matches, struct(0L AS hit, 0L AS reach), (so_far, match) -> struct(
    so_far.hit + greatest(match.first_word + match.n_words - greatest(match.first_word, so_far.reach), 0) AS hit,
    greatest(match.first_word + match.n_words, so_far.reach) AS reach)).hit"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_hit_ratio: Fraction = MIN_HIT_RATIO,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``matches`` and ``contaminated`` for each input row.

    ``benchmark`` has columns ``item_id`` and ``text``. It is broadcast ``block_bytes`` at a time; each extra block
    costs a corpus scan, of which only the hits are materialized. ``matches`` lists the longest verbatim matches by
    zero-based ``first_word`` and ``n_words``, each with one source ``item_id`` and ``item_word``. ``n_hit`` counts
    the words they cover, and ``item_ids`` lists all matching items as sorted distinct strings. A document is
    contaminated if it has hits and they cover at least ``min_hit_ratio`` of its words.

    Null text in either input has no words. Rows are evaluated independently, regardless of id. An item with a null
    id produces hits but is omitted from ``item_ids``. An empty benchmark produces no hits, an empty corpus returns
    no rows, and other columns are ignored.
    """
    annotated = _with_matches(
        documents.select("doc_id", "text"),
        benchmark,
        window,
        min_hit_ratio,
        block_bytes,
    )
    return annotated.select(
        "doc_id", "n_words", "n_hit", "item_ids", "matches", "contaminated"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_hit_ratio: Fraction = MIN_HIT_RATIO,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags, preserving all input columns."""

    def filter_uncontaminated(df: DataFrame) -> DataFrame:
        return _with_matches(df, benchmark, window, min_hit_ratio, block_bytes).filter(
            "NOT contaminated"
        )

    return apply_preserving_columns(documents, filter_uncontaminated)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. ``symbols`` must end with ``_BREAK``.

    Matches never cross a ``_BREAK``, so each one is treated as a unique symbol that sorts before all words.
    """
    size = len(symbols)
    order = np.arange(size)
    pending_indices = np.arange(size)
    rank = np.empty(size, np.int64)
    keys = np.where(symbols == _BREAK, pending_indices - size, symbols)
    prefix_length = 1
    while len(pending_indices):
        key_order = np.argsort(keys)
        suffixes = order[pending_indices] = order[pending_indices][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_run_start, pending_indices, 0)
        )
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        pending_indices = pending_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order


def _with_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_hit_ratio: Fraction,
    block_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("A window holds at least one word.")
    items = benchmark.selectExpr("string(item_id) AS item_id", f"{TEXT_BYTES} AS text")
    # Each block costs a corpus scan, so coalesce first in case the benchmark consists of many small files.
    n_blocks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    blocks = TextBlocks(items.coalesce(n_blocks), block_bytes).one_by_one()
    empty_block = pa.record_batch(
        {"item_id": pa.array([], pa.string()), "text": pa.array([], pa.binary())}
    )

    def search_block(df: DataFrame, block: pa.RecordBatch) -> DataFrame:
        return add_columns(
            df,
            partial(_search_shards, _BenchmarkBlock.of(block, window)),
            _MATCH_SCHEMA,
        )

    def materialize_hits(block: pa.RecordBatch) -> DataFrame:
        hits = search_block(
            documents.selectExpr("text", *DOCUMENT_KEY_EXPRS), block
        ).filter("size(matches) > 0")
        return materialize_as_parquet(
            deduplicate_by_key(
                hits.select(*DOCUMENT_KEY_COLUMNS, *_ARRAY_COLUMNS),
                *DOCUMENT_KEY_COLUMNS,
            ),
            "benchmark-hits",
        )

    annotated = search_block(documents, next(blocks, empty_block))
    if additional_hits := [materialize_hits(block) for block in blocks]:
        annotated = _merge_block_hits(
            annotated, reduce(DataFrame.unionByName, additional_hits)
        )
    with_sorted_matches = annotated.withColumns(
        {
            "matches": F.sort_array("matches"),
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
        }
    )
    numerator, denominator = (
        Fraction(min_hit_ratio).limit_denominator().as_integer_ratio()
    )
    with_hit_counts = with_sorted_matches.withColumn("n_hit", F.expr(_HIT_COUNT_EXPR))
    return with_hit_counts.withColumn(
        "contaminated",
        F.expr(f"n_hit > 0 AND {denominator} * n_hit >= {numerator} * n_words"),
    )


def _merge_block_hits(annotated: DataFrame, hits: DataFrame) -> DataFrame:
    """Append the hits from all remaining benchmark blocks to each document's arrays, using a single join."""
    hits_by_document = hits.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        *(
            F.flatten(F.collect_list(name)).alias(f"further_{name}")
            for name in _ARRAY_COLUMNS
        )
    )
    joined = annotated.selectExpr("*", *DOCUMENT_KEY_EXPRS).join(
        hits_by_document.hint("merge"), list(DOCUMENT_KEY_COLUMNS), "left"
    )
    return joined.withColumns(
        {
            name: F.expr(f"concat({name}, coalesce(further_{name}, array()))")
            for name in _ARRAY_COLUMNS
        }
    )


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items. The last four arrays describe each suffix that is long enough to match."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    start: np.ndarray
    item: np.ndarray
    place: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch, window: int) -> _BenchmarkBlock:
        words = split_words(block["text"], _WORD_BYTES, lower=True)
        dict_encoded = words.strings().dictionary_encode()
        symbols = np.insert(
            dict_encoded.indices.to_numpy() + 1, words.offsets[1:], _ITEM_END
        )
        positions = words.places()
        remaining = words.remaining()
        starts = np.flatnonzero((remaining >= window) | (positions == 0))
        item_indices = offsets_to_segment_ids(words.offsets)[starts]
        min_lengths = np.minimum(remaining[starts], window)
        return cls(
            block["item_id"],
            dict_encoded.dictionary,
            symbols,
            starts + item_indices,
            item_indices,
            positions[starts],
            min_lengths,
        )


class _Shard(NamedTuple):
    """A symbol sequence of ``_BREAK``-terminated documents, with its document offsets and suffix array."""

    symbols: np.ndarray
    offsets: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> _Shard:
        words = split_words(texts, _WORD_BYTES, lower=True)
        word_symbols = (
            pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy() + 1
        )
        symbols = np.insert(word_symbols, words.offsets[1:], _BREAK)
        return cls(
            symbols,
            words.offsets + np.arange(len(words.offsets)),
            build_suffix_array(symbols),
        )

    def bisect(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the first index in each suffix array interval whose symbol at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_less = self.symbols[self.suffixes[middle] + depth] < targets[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low

    def search(
        self, items: _BenchmarkBlock
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each match length, the item suffixes with a qualifying match, and their interval starts and sizes."""
        active, depth = np.arange(len(items.start)), 0
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.suffixes))
        while len(active):
            targets = items.symbols[items.start[active] + depth]
            low = self.bisect(targets, low, high, depth)
            high = self.bisect(targets + 1, low, high, depth)
            active, low, high, depth = (
                active[low < high],
                low[low < high],
                high[low < high],
                depth + 1,
            )
            meets_min_length = items.needed[active] <= depth
            if meets_min_length.any():
                yield depth, active[meets_min_length], low[meets_min_length], (
                    high - low
                )[meets_min_length]


def _search_shards(
    items: _BenchmarkBlock, batches: Iterable[pa.Array]
) -> Iterator[Columns]:
    for texts in rebatch_texts(batches, _SHARD_BYTES):
        yield _search_shard(items, _Shard.of(texts, items.vocabulary))


def _search_shard(items: _BenchmarkBlock, shard: _Shard) -> Columns:
    doc_indices = offsets_to_segment_ids(shard.offsets)
    match_lengths, source_suffixes = np.zeros((2, len(doc_indices)), np.int64)
    doc_item_pairs = np.empty(0, np.int64)
    for length, suffixes, starts, sizes in shard.search(items):
        # Item suffixes with the same matched prefix share an interval, so keep one representative per interval.
        representatives = group_keys(starts)[0]
        positions = shard.suffixes[
            concat_ranges(starts[representatives], sizes[representatives])
        ]
        match_lengths[positions], source_suffixes[positions] = length, np.repeat(
            suffixes[representatives], sizes[representatives]
        )
        is_new = items.needed[suffixes] == length
        for item_indices, suffix_ranks in _iter_occurrences(
            items.item[suffixes[is_new]], starts[is_new], sizes[is_new]
        ):
            doc_item_pairs = distinct(
                np.append(
                    doc_item_pairs,
                    doc_indices[shard.suffixes[suffix_ranks]] << 32 | item_indices,
                )
            )

    match_ends = np.where(
        match_lengths > 0, np.arange(len(match_lengths)) + match_lengths, 0
    )
    maximal_starts = np.flatnonzero(
        match_ends > np.append(0, np.maximum.accumulate(match_ends)[:-1])
    )
    matches = struct_array(
        first_word=maximal_starts - shard.offsets[doc_indices[maximal_starts]],
        n_words=match_lengths[maximal_starts],
        item_id=items.ids.take(items.item[source_suffixes[maximal_starts]]),
        item_word=items.place[source_suffixes[maximal_starts]],
    )
    item_offsets = np.searchsorted(doc_item_pairs >> 32, np.arange(len(shard.offsets)))
    return {
        "n_words": np.diff(shard.offsets) - 1,
        "item_ids": list_array(
            items.ids.take(doc_item_pairs & 0xFFFFFFFF), item_offsets
        ),
        "matches": list_array(matches, np.searchsorted(maximal_starts, shard.offsets)),
    }


def _iter_occurrences(
    item_indices: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (item, suffix array index) pairs in batches, since many items may share a frequent n-gram."""
    representatives = group_keys(item_indices << 32 | starts)[0]
    batch_offsets = run_offsets(
        np.cumsum(sizes[representatives]) // _MAX_PAIRS_PER_BATCH
    )
    for batch in np.split(representatives, batch_offsets[1:])[:-1]:
        yield np.repeat(item_indices[batch], sizes[batch]), concat_ranges(
            starts[batch], sizes[batch]
        )
