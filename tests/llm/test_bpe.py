from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter
from functools import cache, partial
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from afterward.llm import bpe, queries
from afterward.llm.chunks import SPLIT_PATTERN, ChunkEncoder
from tests.comparison import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, binary, make_corpus_df

RANK_FILES = [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]


@cache
def vocabulary(name=queries.RANK_FILE):
    return bpe.Vocabulary.from_rank_file(queries.tokenizer_path(name))


@cache
def library_encoder(name=queries.RANK_FILE):
    lines = map(
        bytes.split, Path(queries.tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_reference_encoder(shards, name=queries.RANK_FILE):
    encoder = ChunkEncoder(partial(bpe.encode_chunks, vocabulary(name)), remembered=3)
    for texts in shards:
        assert encoder(binary(texts)).to_pylist() == list(
            map(library_encoder(name), texts)
        )


def test_round_trip_query_matches_tiktoken(spark, corpus_dir):
    def build_expected_row(doc_id, text):
        token_ids = np.array(library_encoder()(text), "<u4")
        return (
            doc_id,
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    documents = queries.read(spark, corpus_dir).collect()
    result = collect_rows(queries.bpe_round_trip(spark, corpus_dir))
    assert Counter(result) == Counter(
        build_expected_row(row.doc_id, row.text or "") for row in documents
    )


@pytest.mark.parametrize("name", RANK_FILES)
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("aast'0.é  \n\t  \x85\x1c") | st.text(), max_size=5),
        max_size=3,
    )
)
def test_encoder_matches_tiktoken_on_arbitrary_text_across_shards(name, shards):
    assert_matches_reference_encoder(shards, name)


def test_encoder_matches_tiktoken_on_long_runs_and_multiple_unicode_planes():
    rng = random.Random(0)
    characters = [
        chr(code_point)
        for code_point in rng.sample(range(0x40000), 20_000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_reference_encoder(
        [["a" * 10_001, " " * 999 + "x", "=-" * 3_000, "'s".join(characters)]]
    )


def test_token_ids_decode_to_original_text(spark):
    encoded_df = bpe.encode_documents(
        make_corpus_df(spark, enumerate(EDGE_CASE_TEXTS)), vocabulary()
    ).select("doc_id", "token_ids")
    decoded_df = bpe.decode_documents(
        encoded_df.union(spark.sql("SELECT 99, NULL")), vocabulary()
    )
    expected = {
        doc_id: (text or "").encode() for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    assert dict(collect_rows(decoded_df.select("doc_id", "decoded"))) == expected | {
        99: b""
    }


def test_vocabulary_rejects_unknown_token_ids_and_invalid_merges():
    with pytest.raises(IndexError):
        vocabulary().decode(np.array([60_000]), np.array([0, 1]))
    with pytest.raises(ValueError, match="not a merge"):
        bpe.Vocabulary.from_ranks(
            {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
        )
