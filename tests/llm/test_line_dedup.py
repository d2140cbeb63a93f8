from __future__ import annotations

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

from afterward.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from afterward.llm.suffix_array import build_suffix_array
from afterward.runtime import create_local_df
from tests.comparison import collect_rows
from tests.llm.corpora import (
    assert_retained_documents,
    edge_case_documents,
    make_corpus_df,
    turn,
)


def reference_removed_lines(documents, min_lines, min_chars):
    """Map each distinct document to the indices of its lines in eligible runs that duplicate an earlier run."""
    seen, removed = set(), {}
    for document in sorted(set(documents), key=lambda document: turn(document[0])):
        lines, removed[document] = (
            [] if document[1] is None else document[1].split("\n")
        ), set()
        for start in range(len(lines)):
            for stop in range(start + min_lines, len(lines) + 1):
                run = "\n".join(lines[start:stop])
                if (
                    len(run) >= min_chars or any(map(str.isalnum, run))
                ) and run in seen:
                    removed[document].update(range(start, stop))
                seen.add(run)
    return removed


def drop_lines(text, indices):
    return text and "\n".join(
        line for i, line in enumerate(text.split("\n")) if i not in indices
    )


def repetitive_documents(max_lines):
    rng = random.Random(3)
    lines = ["", "}", "a short line\r", "é" * 24, "b" * 25, "c" * 49, "d" * 50]
    texts = (
        "\n".join(rng.choices(lines, k=rng.randint(1, max_lines))) for _ in range(80)
    )
    return [
        *enumerate(texts, 200),
        (300, "\n".join(["the same again"] * max_lines)),
        *edge_case_documents(),
    ]


def ruled_documents():
    rng = random.Random(5)
    lines = ["", "}", "—" * 24, "=" * 25, "-" * 49, "_" * 50, "x"]
    texts = ("\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(80))
    return list(enumerate(texts, 400))


def test_suffix_array_and_lcp_match_naive_suffix_sort(sliced_spark):
    rng = random.Random(1)
    sequences = [
        rng.choices([0, 1, 7], [8, 2, 1], k=rng.randint(1, 16)) for _ in range(60)
    ]
    sequences += [sequences[0], [0] * 16, [0] * 9, [0, 1] * 8]
    rows = [
        (seq_id, len(seq), start, symbol)
        for seq_id, seq in enumerate(sequences)
        for start, symbol in enumerate(seq)
    ]
    symbols = create_local_df(
        sliced_spark, rows, "number long, length int, start int, symbol long"
    )
    result = sorted(
        build_suffix_array(symbols, ["number"]).collect(),
        key=lambda row: (row.symbol, row.slot),
    )
    suffixes = [sequences[row.number][row.start :] for row in result]
    assert suffixes == sorted(
        seq[start:] for seq in sequences for start in range(len(seq))
    )
    assert [row.lcp for row in result] == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_deduplicate_lines_matches_brute_force_without_python_udfs(spark):
    documents = repetitive_documents(8) + ruled_documents()
    removed = reference_removed_lines(documents, min_lines=1, min_chars=50)

    def build_expected_row(doc_id, text):
        indices = sorted(removed[doc_id, text])
        runs = [
            [line for _, line in run]
            for _, run in groupby(enumerate(indices), lambda pair: pair[1] - pair[0])
        ]
        spans = [{"first_line": run[0], "n_lines": len(run)} for run in runs]
        return (
            doc_id,
            drop_lines(text, indices),
            0 if text is None else text.count("\n") + 1,
            len(indices),
            spans,
        )

    result = deduplicate_lines(make_corpus_df(spark, documents))
    assert Counter(map(repr, collect_rows(result))) == Counter(
        repr(build_expected_row(*document)) for document in documents
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_isolated_short_lines_are_deduplicated_only_if_they_contain_alphanumerics(
    spark,
):
    # The boilerplate is synthetic test data.
    lines = ["Subscribe to our weekly letter"] * 40 + ["ok", "7", "目次"] * 2
    non_alnum_lines = ["", " \t", "}", "* * *"] * 2
    documents = [
        (doc_id, f"above {doc_id}\n{line}\nbelow {doc_id}")
        for doc_id, line in enumerate(lines + non_alnum_lines)
    ]
    duplicate_ids = [
        doc_id for doc_id, line in enumerate(lines) if line in lines[:doc_id]
    ]
    expected = dict(documents) | {
        doc_id: f"above {doc_id}\nbelow {doc_id}" for doc_id in duplicate_ids
    }
    for operator in (deduplicate_lines, drop_repeated_lines):
        assert {
            row.doc_id: row.text
            for row in operator(make_corpus_df(spark, documents)).collect()
        } == expected


def test_drop_repeated_lines_preserves_columns_and_drops_only_emptied_documents(spark):
    documents = repetitive_documents(4)
    removed = reference_removed_lines(documents, min_lines=2, min_chars=0)
    deduplicated = [
        (doc_id, drop_lines(text, removed[doc_id, text]), removed[doc_id, text])
        for doc_id, text in documents
    ]
    expected = [
        (doc_id, text)
        for doc_id, text, removed_indices in deduplicated
        if not removed_indices or text.strip()
    ]
    assert len(expected) < len(documents)
    assert_retained_documents(
        drop_repeated_lines(make_corpus_df(spark, documents), min_lines=2, min_chars=0),
        expected,
    )
