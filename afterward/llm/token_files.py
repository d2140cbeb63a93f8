"""Read and write bit-packed token ids, using the smallest bit width that fits the vocabulary.

A folder contains ``tokens-*.bin`` files and a Parquet table ``index``. A file is a sequence of blocks, and a block
is a little-endian bit stream of the token ids of whole documents, padded to a multiple of 64 ids. Each group of 64
ids fills exactly ``bits`` 64-bit words, so any id can be reached with one seek and unpacked with shifts.
The index has one row per block:

    file, byte_offset, bits    block location and token id bit width
    start, n_tokens            token offset within the corpus and token count
    doc_ids, lengths           document ids and token count per document

Only files listed in the index belong to the corpus. Each task attempt writes to a unique file name and the index
is committed last, so a lost executor can leave an orphan file but cannot corrupt the corpus.
"""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterward.llm.arrays import (
    flatten_binary,
    flatten_lists,
    list_array,
    sizes_to_offsets,
    run_offsets,
)
from afterward.llm.chunks import (
    SHARD_BYTES,
    ChunkEncoder,
    ids_column,
    ids_type,
    join_chunks,
)
from afterward.llm.corpus import DOCUMENT_KEY_COLUMNS, DOCUMENT_KEY_EXPRS
from afterward.llm.tasks import TEXT_BYTES, Columns, map_batches
from afterward.llm.texts import rebatch
from afterward.operators.joins import join_summary
from afterward.runtime import materialize_as_parquet
from afterward.sources.files import Folder

TEXT_BYTES_PER_FILE = 256 << 20
BLOCK_TOKENS = 1 << 18

_IDS_PER_GROUP = 64
_TOKENS_PER_READING_TASK = 1 << 25
_BLOCK_INDEX_SCHEMA = "file string, byte_offset long, bits int, start long, n_tokens long, doc_ids array<long>, lengths array<long>"


def write_token_files(
    documents: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize all texts with a local ``tokenizers`` JSON file and write them in ascending ``doc_id`` order.

    ``end_id`` is appended to each document. No other special tokens are added, and special token strings in the
    input are encoded as ordinary text. ``folder`` must be on shared storage accessible to PyArrow and must not
    already contain a corpus.

    Null or empty text encodes to just ``end_id``. Duplicate rows are all written, ties are broken by a hash of the
    text, and null ids sort last. Empty input produces an empty index; other columns are ignored.
    """
    spark = documents.sparkSession
    target = Folder(documents.sparkSession, folder)
    if target.has("index"):
        raise FileExistsError(f"{folder} already holds token files.")
    if end_id < 0:
        raise ValueError("Token ids are not negative.")
    definition = Path(tokenizer_file).read_text("utf-8")
    bits = max(
        end_id, 1, *tokenizers.Tokenizer.from_str(definition).get_vocab().values()
    ).bit_length()
    keyed_df = documents.selectExpr(
        "doc_id", *DOCUMENT_KEY_EXPRS, f"{TEXT_BYTES} AS text"
    )
    text_bytes = documents.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + count(*)"
    ).first()[0]
    n_files = _task_count(spark, text_bytes, text_bytes_per_file)
    sorted_df = (
        keyed_df.repartitionByRange(n_files, *DOCUMENT_KEY_COLUMNS)
        .sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
        .drop(*DOCUMENT_KEY_COLUMNS)
    )
    write_partition = partial(
        _write_file, target.uri(), definition, end_id, bits, block_tokens
    )
    blocks_df = materialize_as_parquet(
        map_batches(sorted_df, write_partition, _BLOCK_INDEX_SCHEMA), "token-blocks"
    )

    preceding_files_window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_sizes_df = blocks_df.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    file_offsets_df = file_sizes_df.select(
        "file",
        F.coalesce(F.sum("n_tokens").over(preceding_files_window), F.lit(0)).alias(
            "before"
        ),
    )
    index_df = (
        join_summary(blocks_df, file_offsets_df, ["file"])
        .withColumn("start", F.expr("before + start"))
        .drop("before")
    )
    index_df.write.parquet(target.child("index"))


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, token offset ``start``, ``n_tokens`` and ``token_ids``, including the end id.

    ``as_bytes`` returns the ids as little-endian unsigned 32-bit integers instead of an array.
    """
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type(as_bytes)}"
    read_partition = partial(_read_documents, Folder(spark, folder).uri(), as_bytes)
    return map_batches(_blocks_to_read(spark, folder, "true"), read_partition, schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Return the ids at positions ``[start, stop)`` as chunks with their ``start``, reading only the required bytes."""
    blocks_df = _blocks_to_read(
        spark,
        folder,
        f"start < {stop} AND start + n_tokens > {start} AND {start} < {stop}",
    )
    read_partition = partial(_read_range, Folder(spark, folder).uri(), start, stop)
    return map_batches(blocks_df, read_partition, "start long, token_ids array<int>")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids below ``2 ** bits``, zero-padding to a multiple of 64 ids."""
    groups = np.append(ids, np.zeros(-len(ids) % _IDS_PER_GROUP, ids.dtype)).reshape(
        -1, _IDS_PER_GROUP
    )
    words = np.zeros((bits, len(groups)), "<u8")
    for lane, values in enumerate(groups.T.astype(np.uint64, order="C")):
        word, shift = divmod(lane * bits, 64)
        words[word] |= values << shift
        if shift + bits > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()


def unpack_ids(packed: bytes, bits: int) -> np.ndarray:
    """Unpack complete groups of 64 ids, including any padding."""
    words = np.ascontiguousarray(np.frombuffer(packed, "<u8").reshape(-1, bits).T)
    lanes = np.empty((_IDS_PER_GROUP, words.shape[1]), np.uint32)
    for lane in range(_IDS_PER_GROUP):
        word, shift = divmod(lane * bits, 64)
        values = words[word] >> shift
        if shift + bits > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values & ((1 << bits) - 1)
    return lanes.T.ravel()


def _task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the task count needed to respect ``max_per_task``, scaled up by as much as 100x to use idle cores."""
    min_tasks = total_size / max_per_task
    return max(
        math.ceil(min_tasks),
        min(spark.sparkContext.defaultParallelism, math.ceil(100 * min_tasks)),
        1,
    )


def _blocks_to_read(spark: SparkSession, folder: str, condition: str) -> DataFrame:
    """Read the matching index rows, sizing partitions by token count rather than by the small index itself."""
    blocks_df = (
        spark.read.schema(_BLOCK_INDEX_SCHEMA)
        .parquet(Folder(spark, folder).child("index"))
        .filter(condition)
    )
    n_tokens = blocks_df.agg(F.sum("n_tokens")).first()[0] or 0
    return blocks_df.repartitionByRange(
        _task_count(spark, n_tokens, _TOKENS_PER_READING_TASK), "start"
    )


def _open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def _build_text_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function mapping texts to token id lists. Plain byte-level BPE encodes each distinct chunk only once."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> pa.Array:
        encoded_batches = (
            tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batched(texts, 16)
        )
        return pa.array(
            [
                np.array(encoding.ids, np.int32)
                for encoding in chain.from_iterable(encoded_batches)
            ],
            pa.list_(pa.int32()),
        )

    config = json.loads(definition)
    if not _is_plain_byte_level(config):
        return lambda texts: encode(texts.cast(pa.large_string()).to_pylist())
    # Byte-level tokens use one character per byte, so string length equals byte length.
    vocabulary = config["model"]["vocab"]
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        ids, _ = flatten_lists(encode(join_chunks(chunks)))
        return list_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(token_lengths[ids]), flatten_binary(chunks)[1]
            ),
        )

    return ChunkEncoder(encode_chunks)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and model["type"] == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )


def _write_file(
    uri: str,
    definition: str,
    end_id: int,
    bits: int,
    block_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write a partition to one file, named to sort in partition order. ``start`` is relative to the file."""
    shards = rebatch(batches, SHARD_BYTES)
    first_shard = next(shards, None)
    if first_shard is None:
        return
    encode, (file_system, folder) = _build_text_encoder(definition), _open_folder(uri)
    file_name = f"tokens-{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.bin"
    tokens_written = 0
    file_system.create_dir(folder)
    with file_system.open_output_stream(f"{folder}/{file_name}") as file:
        for shard in chain([first_shard], shards):
            ids, offsets = flatten_lists(encode(shard["text"]))
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            block_doc_offsets = run_offsets(offsets[:-1] // block_tokens)
            block_token_offsets, file_position = offsets[block_doc_offsets], file.tell()
            block_sizes = [
                file.write(pack_ids(ids[start:stop], bits))
                for start, stop in pairwise(block_token_offsets)
            ]
            yield {
                "file": [file_name] * len(block_sizes),
                "byte_offset": file_position + sizes_to_offsets(block_sizes)[:-1],
                "bits": [bits] * len(block_sizes),
                "start": tokens_written + block_token_offsets[:-1],
                "n_tokens": np.diff(block_token_offsets),
                "doc_ids": list_array(shard["doc_id"], block_doc_offsets),
                "lengths": list_array(np.diff(offsets), block_doc_offsets),
            }
            tokens_written += len(ids)


def _read_ids(
    location: tuple[pyarrow.fs.FileSystem, str], block: dict, start: int, stop: int
) -> np.ndarray:
    """Read the token ids at positions ``[start, stop)`` within a block."""
    (file_system, folder), group_bytes = location, 8 * block["bits"]
    start_group = start // _IDS_PER_GROUP
    stop_group = math.ceil(stop / _IDS_PER_GROUP)
    with file_system.open_input_file(f"{folder}/{block['file']}") as file:
        packed = file.read_at(
            (stop_group - start_group) * group_bytes,
            block["byte_offset"] + start_group * group_bytes,
        )
    if len(packed) < (stop_group - start_group) * group_bytes:
        raise EOFError(f"{block['file']} is shorter than its index says.")
    return unpack_ids(packed, block["bits"])[start % _IDS_PER_GROUP :][: stop - start]


def _read_documents(
    uri: str, as_bytes: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    location = _open_folder(uri)
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        offsets = sizes_to_offsets(block["lengths"])
        yield {
            "doc_id": block["doc_ids"],
            "start": block["start"] + offsets[:-1],
            "n_tokens": block["lengths"],
            "token_ids": ids_column(
                _read_ids(location, block, 0, block["n_tokens"]), offsets, as_bytes
            ),
        }


def _read_range(
    uri: str, start: int, stop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    location = _open_folder(uri)
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        start_in_block = max(start - block["start"], 0)
        ids = _read_ids(
            location,
            block,
            start_in_block,
            min(stop - block["start"], block["n_tokens"]),
        )
        yield {"start": [block["start"] + start_in_block], "token_ids": [ids]}
