from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from afterward.llm import queries, token_files
from tests.comparison import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, random_text, turn


def reference_token_ids(tokenizer_name, texts, end_id):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_bit_packing_is_little_endian_and_round_trips(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 150)
    packed = token_files.pack_ids(ids, bits)
    assert packed == sum(
        int(value) << bits * i for i, value in enumerate(ids)
    ).to_bytes(3 * 8 * bits, "little")
    assert token_files.unpack_ids(packed, bits)[:150].tolist() == ids.tolist()


def test_packed_tokens_matches_tokenizers_library(spark, corpus_dir):
    documents = queries.read(spark, corpus_dir).collect()
    encoded = reference_token_ids(
        queries.TOKENIZER_FILE, [row.text for row in documents], end_id=0
    )
    expected = [
        (row.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids in zip(documents, encoded)
    ]
    rows = sorted(
        queries.packed_tokens(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == Counter(expected)
    assert [row.doc_id for row in rows] == sorted(
        (row.doc_id for row in documents), key=turn
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )


@pytest.mark.parametrize(
    ("name", "end_id", "bits"),
    [(queries.TOKENIZER_FILE, 70_000, 17), ("word_bpe_49k.json", 0, 16)],
)
def test_full_and_range_reads_across_multiple_files_and_blocks(
    spark, tmp_path, name, end_id, bits
):
    texts = [*EDGE_CASE_TEXTS, *(random_text(i, 5 * i) for i in range(40))]
    output_dir = tmp_path / "my tokens"
    documents = make_corpus_df(spark, enumerate(texts))
    write_args = (documents, queries.tokenizer_path(name), str(output_dir), end_id)
    token_files.write_token_files(
        *write_args, text_bytes_per_file=800_000, block_tokens=300
    )
    # Simulate an orphaned file from a failed task attempt.
    (output_dir / "tokens-000000000-lost.bin").write_bytes(b"\xff" * 100)

    index = spark.read.parquet(str(output_dir / "index")).toPandas()
    assert set(index.bits) == {bits} and 1 < index.file.nunique() < len(index)
    expected = reference_token_ids(name, texts, end_id)
    stored = token_files.read_token_files(spark, str(output_dir)).select(
        "doc_id", "token_ids"
    )
    assert sorted(collect_rows(stored)) == list(enumerate(expected))
    chunks = sorted(
        collect_rows(token_files.read_token_range(spark, str(output_dir), 777, 6_001))
    )
    assert [token for _, ids in chunks for token in ids] == [
        token for ids in expected for token in ids
    ][777:6_001]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(*write_args)
