"""Corpus-wide aggregation over word-level keys, without creating a Spark row per key.

The corpus is materialized once as compressed blocks of roughly equal size. Each block pre-aggregates its keys
and sends one packed request to each shard of the key space. The shard reduces the values from all blocks and
responds in request order, so responses can omit the keys. A key is shuffled at most once per block, regardless
of its frequency, and the number of shards equals the number of blocks, so a shard holds about as much data
as a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.llm.arrays import (
    binary_array,
    flatten_binary,
    sizes_to_offsets,
    run_offsets,
    sort_keys,
)
from afterward.llm.tasks import Columns, map_batches, map_groups
from afterward.llm.texts import rebatch
from afterward.runtime import materialize_as_parquet

# A task needs about 40 times this much memory. Larger blocks put more keys in each message, which lowers the
# per-key overhead. Scale this with the square root of the corpus size, to about 32 MiB for a terabyte.
BLOCK_BYTES = 4 << 20

# Takes a block's rows and its responses from previous exchanges. Returns uniformly distributed unsigned 64-bit
# keys (or a matrix with one wider key per row) and one signed 64-bit value per key.
KeyValueMapper = Callable[..., tuple[np.ndarray, np.ndarray]]

_REQUEST_SCHEMA = "shard long, block long, keys binary, small binary, large binary"
_RESPONSE_SCHEMA = "shard long, block long, small binary, large binary, nonzero_keys long, value_sum long"
# Values are encoded as one byte each; this sentinel means the value is stored in the ``large`` column instead.
_OVERFLOW_MARKER = 255
# Blocks are already compressed, and one row group per block lets a scan split at any block boundary.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": "262144",
    "parquet.page.size.row.check.min": "1",
}


class TextBlocks:
    """Rows with a binary column ``text``, stored in shared scratch space as blocks of ``block_bytes`` of text."""

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        packed = map_batches(rows, partial(_pack_blocks, block_bytes), "content binary")
        self._table = materialize_as_parquet(
            packed.withColumn("block", F.monotonically_increasing_id()),
            "blocks",
            _BLOCK_WRITE_OPTIONS,
        )
        self._count = self._table.count()

    def combine(
        self,
        question: KeyValueMapper,
        reducer: np.ufunc,
        prior_responses: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Reduce values by key across all blocks, and materialize the responses for ``finish`` or a later ``combine``.

        A block's response is an array with the reduced value of each of its distinct keys, in ascending key order.
        Summed over all rows, ``nonzero_keys`` and ``value_sum`` give the count and sum of the nonzero reduced values.
        """
        requests = self._map(
            partial(_build_requests, question, reducer, self._count),
            _REQUEST_SCHEMA,
            prior_responses,
        )
        return materialize_as_parquet(
            map_groups(
                requests, "shard", partial(_reduce_requests, reducer), _RESPONSE_SCHEMA
            ),
            "answers",
        )

    def finish(
        self,
        compute: Callable[..., Columns],
        schema: str,
        responses: Sequence[DataFrame],
    ) -> DataFrame:
        """Apply ``compute`` to each block's rows and responses, and return the resulting rows."""
        return self._map(lambda _, *arguments: compute(*arguments), schema, responses)

    def one_by_one(self) -> Iterator[pa.RecordBatch]:
        """Fetch the blocks of a side table sequentially, so that only one needs to be broadcast at a time."""
        for (block,) in sorted(self._table.select("block").collect()):
            yield _unpack_block(
                self._table.filter(F.col("block") == block).first().content
            )

    def _map(
        self,
        compute: Callable[..., Columns],
        schema: str,
        responses: Sequence[DataFrame],
    ) -> DataFrame:
        if not responses:
            return map_batches(self._table, partial(_map_blocks, compute), schema)
        tagged_responses = (
            response_df.selectExpr(
                "block", f"{exchange_id} AS exchange", "shard", "small", "large"
            )
            for exchange_id, response_df in enumerate(responses)
        )
        parts = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            tagged_responses,
            self._table,
        )
        return map_groups(
            parts,
            "block",
            partial(_compute_with_responses, compute, len(responses)),
            schema,
        )


def _pack_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in rebatch(batches, block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield {"content": [sink.getvalue().to_pybytes()]}


def _unpack_block(content: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        content, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _map_blocks(
    compute: Callable[..., Columns], batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for block, content in zip(batch["block"], batch["content"], strict=True):
            yield compute(block.as_py(), _unpack_block(content.as_py()))


def _compute_with_responses(
    compute: Callable[..., Columns], exchanges: int, parts: pa.RecordBatch
) -> Columns:
    messages = (
        parts.select(["exchange", "shard", "small", "large"])
        .drop_null()
        .sort_by("shard")
    )
    exchange_ids = messages["exchange"].to_numpy()
    responses = [
        _unpack_values(messages.filter(exchange_ids == exchange_id))[0]
        for exchange_id in range(exchanges)
    ]
    return compute(
        parts["block"][0].as_py(),
        _unpack_block(parts["content"].drop_null()[0].as_py()),
        *responses,
    )


def _build_requests(
    question: KeyValueMapper,
    reducer: np.ufunc,
    shards: int,
    block: int,
    *arguments: object,
) -> Columns:
    keys, values = question(*arguments)
    order, keys = sort_keys(keys)
    group_starts = run_offsets(keys)[:-1]
    keys = keys[group_starts]
    values = reducer.reduceat(values[order], group_starts, dtype=np.int64)
    # Range-partition the keys, so that concatenating the responses by shard preserves key order.
    shard_ids = (
        ((keys if keys.ndim == 1 else keys[:, 0]) >> 32) * np.uint64(shards)
    ) >> 32
    offsets = run_offsets(shard_ids)
    routing_columns = {
        "shard": shard_ids[offsets[:-1]],
        "block": np.full(len(offsets) - 1, block),
    }
    return {
        **routing_columns,
        "keys": binary_array(keys, offsets),
        **_pack_values(values, offsets),
    }


def _reduce_requests(reducer: np.ufunc, requests: pa.RecordBatch) -> Columns:
    values, offsets = _unpack_values(requests)
    keys = flatten_binary(requests["keys"])[0].view(np.uint64)
    if len(keys) > len(values):
        keys = keys.reshape(len(values), -1)
    order, keys = sort_keys(keys)
    group_offsets = run_offsets(keys)
    reduced = reducer.reduceat(values[order], group_offsets[:-1])
    values[order] = np.repeat(reduced, np.diff(group_offsets))
    is_first_row = np.arange(len(requests)) == 0
    totals = {
        "nonzero_keys": is_first_row * np.count_nonzero(reduced),
        "value_sum": is_first_row * reduced.sum(),
    }
    return {
        "shard": requests["shard"],
        "block": requests["block"],
        **_pack_values(values, offsets),
        **totals,
    }


def _pack_values(values: np.ndarray, offsets: np.ndarray) -> Columns:
    small = np.minimum(values.view(np.uint64), _OVERFLOW_MARKER).astype(np.uint8)
    is_large = small == _OVERFLOW_MARKER
    return {
        "small": binary_array(small, offsets),
        "large": binary_array(values[is_large], sizes_to_offsets(is_large)[offsets]),
    }


def _unpack_values(messages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    small, offsets = flatten_binary(messages["small"])
    values = small.astype(np.int64)
    values[small == _OVERFLOW_MARKER] = flatten_binary(messages["large"])[0].view(
        np.int64
    )
    return values, offsets
