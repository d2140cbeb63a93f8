from __future__ import annotations

import pytest

from afterward.llm import queries
from afterward.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.comparison import collect_rows
from tests.llm.corpora import assert_matches_reference_sql, make_corpus_df, random_text


def test_repeated_passages_matches_reference_sql(spark, corpus_dir):
    assert_matches_reference_sql(
        queries.repeated_passages(spark, corpus_dir), "repeated_passages", corpus_dir
    )


@pytest.mark.parametrize("period", [1, 2, 3, 7, 13, 25, 64])
def test_difference_cover_is_complete_and_within_size_bound(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 1.5 * period**0.5 + 1


def test_minimum_removed_passage_is_thirteen_words_at_every_alignment(spark):
    documents, expected = [], []
    for length, offset_a, offset_b in (
        (n, a, b) for n in (12, 13) for a in range(7) for b in range(7)
    ):
        passage = [f"p{length}-{offset_a}-{offset_b}-{i}" for i in range(length)]
        documents += [
            " ".join(["a"] * offset_a + passage),
            " ".join(["b"] * offset_b + passage + ["c"] * offset_a),
        ]
        expected += [[], [{"first_word": offset_b, "n_words": 13}] * (length == 13)]
    result = remove_repeated_passages(
        make_corpus_df(spark, enumerate(documents)), block_bytes=2_000
    )
    assert [
        spans
        for _, spans in sorted(collect_rows(result.select("doc_id", "removed_spans")))
    ] == expected


def test_preserves_remaining_whitespace_and_intra_document_repeats(spark):
    documents = [
        (1, "a b c a b c"),
        (2, " x\ta  b\nc é\n\ny a b c\n"),
        (3, "a b c"),
        (4, "c é y"),
    ]
    result = remove_repeated_passages(
        make_corpus_df(spark, documents, partitions=1), window=3
    )
    assert sorted(collect_rows(result.select("doc_id", "text", "n_removed"))) == [
        (1, "a b c a b c", 0),
        (2, " x\té\n\ny ", 6),
        (3, "", 3),
        (4, "", 3),
    ]
