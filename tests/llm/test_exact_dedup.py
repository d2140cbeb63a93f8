from __future__ import annotations

from collections import Counter

import pytest

from afterward.llm import queries
from afterward.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import collect_rows
from tests.llm.corpora import (
    assert_retained_documents,
    assert_matches_reference_sql,
    make_corpus_df,
)

HOT_KEY_DOCUMENTS = [
    *((doc_id, "Hot text") for doc_id in range(60)),
    (60, "hot TEXT"),
    (60, "hot TEXT"),
    (None, "HOT text"),
]
RARE_KEY_DOCUMENTS = [
    (70, None),
    (71, ""),
    (72, "É"),
    (73, "é"),
    (None, "alone"),
    (None, "alone"),
    (74, "Twice É"),
    (75, "twice É"),
]


def test_exact_duplicates_matches_reference_sql(spark, corpus_dir):
    assert_matches_reference_sql(
        queries.exact_duplicates(spark, corpus_dir), "exact_duplicates", corpus_dir
    )


@pytest.mark.parametrize("heavy_share", [0.3, 1.0])
def test_result_is_independent_of_hot_key_threshold(spark, heavy_share):
    result = find_exact_duplicates(
        make_corpus_df(spark, HOT_KEY_DOCUMENTS + RARE_KEY_DOCUMENTS), heavy_share
    ).drop("text_sha256")
    expected = [
        *((doc_id, 60, 63, False) for doc_id in [*range(61), None]),
        (60, 60, 63, True),
    ]
    expected += [
        (70, 71, 2, False),
        (71, 71, 2, True),
        (72, 72, 1, True),
        (73, 73, 1, True),
    ]
    expected += [
        (None, None, 2, True),
        (None, None, 2, False),
        (74, 75, 2, False),
        (75, 75, 2, True),
    ]
    assert Counter(collect_rows(result)) == Counter(expected)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    deduplicated = drop_exact_duplicates(
        make_corpus_df(spark, HOT_KEY_DOCUMENTS + RARE_KEY_DOCUMENTS), heavy_share=0.3
    )
    assert_retained_documents(
        deduplicated,
        [
            (60, "hot TEXT"),
            (71, ""),
            (72, "É"),
            (73, "é"),
            (None, "alone"),
            (75, "twice É"),
        ],
    )
