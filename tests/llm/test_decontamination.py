from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterward.llm import queries
from afterward.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_suffix_array,
)
from afterward.runtime import create_local_df
from tests.comparison import collect_rows
from tests.llm.corpora import (
    assert_retained_documents,
    assert_matches_reference_sql,
    make_corpus_df,
    random_text,
)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def test_benchmark_contamination_matches_reference_sql(spark, corpus_dir):
    assert_matches_reference_sql(
        queries.benchmark_contamination(spark, corpus_dir),
        "benchmark_contamination",
        corpus_dir,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 1, 2]), max_size=60))
def test_suffixes_are_sorted_up_to_first_separator(symbols):
    symbols = [*symbols, 0]
    order = build_suffix_array(np.array(symbols))
    assert sorted(order) == list(range(len(symbols)))
    suffixes = [symbols[start : symbols.index(0, start) + 1] for start in order]
    assert suffixes == sorted(suffixes)


def test_finds_longest_matches_and_offsets_in_multi_block_benchmark(spark):
    items = {i: random_text(i, 2 + 2 * i, vocabulary=3).split() for i in range(12)}
    texts = {i: random_text(100 + i, i, vocabulary=4).split() for i in range(60)}
    documents = make_corpus_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    benchmark = make_benchmark_df(
        spark, [(item_id, ", ".join(words).upper()) for item_id, words in items.items()]
    )
    rows = find_contamination(documents, benchmark, window=5, block_bytes=250).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id]
        expected = {
            (start, length, str(item_id), item_start)
            for item_id, item in items.items()
            for item_start in range(len(item))
            for start in range(len(words))
            if (length := len(commonprefix([words[start:], item[item_start:]])))
            >= min(5, len(item))
        }
        assert set(map(tuple, row.matches)) <= expected
        assert all(
            any(a <= start and start + n <= a + b for a, b, *_ in row.matches)
            for start, n, *_ in expected
        )
        assert row.item_ids == sorted({item_id for _, _, item_id, _ in expected})
        assert row.n_hit == len(
            {
                pos
                for start, length, *_ in expected
                for pos in range(start, start + length)
            }
        )


@pytest.mark.parametrize("block_bytes", [1, 10_000])
def test_drops_documents_with_at_least_five_percent_contamination(spark, block_bytes):
    item = random_text(1, 13)
    clean = [
        (1, f"{item} {'filler ' * 248}"),
        (2, random_text(1, 12)),
        (3, None),
        (None, ""),
        (None, ""),
    ]
    documents = make_corpus_df(
        spark,
        [
            *clean,
            (4, f"{'filler ' * 247}{item}"),
            (None, item),
            (None, item),
            (1, item),
        ],
    )
    benchmark = make_benchmark_df(spark, [(6, "found nowhere"), (7, item), (8, None)])
    assert_retained_documents(
        drop_contaminated(documents, benchmark, block_bytes=block_bytes), clean
    )


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        make_corpus_df(spark, [(1, "two words")]), make_benchmark_df(spark, [])
    )
    assert collect_rows(result) == [(1, 2, 0, [], [], False)]
