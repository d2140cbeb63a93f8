from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from afterward.llm import queries
from afterward.llm.language_model import score_documents
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    edge_case_documents,
    make_corpus_df,
    lower_ascii,
    random_text,
    words_of,
)

END_TOKEN = None


class ReferenceModel:
    """Reference n-gram model that computes smoothed probabilities recursively from in-memory counts."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.histories = Counter()
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], token] += 1
                    self.histories[history[start:]] += 1
        self.vocabulary = [token for history, token in self.counts if not history]

    def events(self, text):
        tokens = (END_TOKEN, *words_of(lower_ascii(text)), END_TOKEN)
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        if not history:
            return (self.counts[(), token] + 0.5) / (
                self.histories[()] + 0.5 * (len(self.vocabulary) + 1)
            )
        backoff_prob = self.probability(history[1:], token)
        history_count = self.histories[history]
        prior = 8 * history_count**0.7
        return (
            (self.counts[history, token] + prior * backoff_prob)
            / (history_count + prior)
            if history_count
            else backoff_prob
        )

    def figures(self, text):
        ngrams = self.events(text)
        base_score = sum(math.log10(self.probability((), token)) for _, token in ngrams)
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(self.counts[(), token] > 0 for _, token in ngrams),
            self.histories[()],
            base_score,
            score,
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_automaton_scores_match_reference_model(spark, order):
    documents = [
        *edge_case_documents(),
        *(
            (doc_id, random_text(doc_id, 150, vocabulary=6))
            for doc_id in range(200, 230)
        ),
    ]
    held_out = {
        doc_id: doc_id is not None and doc_id > 0 and doc_id % 4 == 1
        for doc_id, _ in documents
    }
    model = ReferenceModel(
        [text for doc_id, text in documents if not held_out[doc_id]], order
    )
    result = score_documents(
        make_corpus_df(spark, documents),
        F.expr("doc_id % 4 = 1"),
        order,
        block_bytes=3_000,
    )
    expected = [
        (doc_id, held_out[doc_id], *model.figures(text)) for doc_id, text in documents
    ]
    assert_same_rows(collect_rows(result.drop("perplexity")), expected)


@pytest.mark.parametrize(
    "history",
    [
        (END_TOKEN,),
        (END_TOKEN, "w1"),
        ("w1", "w2"),
        ("unknown", "w2"),
        ("w2", "unknown"),
    ],
)
def test_reference_probabilities_sum_to_one_for_each_history(history):
    model = ReferenceModel(
        [random_text(i, i, vocabulary=9) for i in range(30)], order=3
    )
    assert sum(
        model.probability(history, token) for token in [*model.vocabulary, "unknown"]
    ) == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    assert collect_rows(
        score_documents(make_corpus_df(spark, [(1, "a b")]), F.lit(True), order=2)
    ) == [(1, True, 3, 0, 0, 0, 0, 1)]


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, medium_dir):
    scores = (
        queries.language_model_scores(spark, medium_dir).where("held_out").toPandas()
    )
    assert (scores.score > scores.base_score).mean() > 0.8
