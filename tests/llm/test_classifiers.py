from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from afterward.llm import language_id, quality, queries
from afterward.llm.corpus import sample_training_documents
from afterward.runtime import create_local_df
from tests.comparison import collect_rows
from tests.llm.corpora import (
    assert_retained_documents,
    edge_case_documents,
    binary,
    make_corpus_df,
    random_text,
)


def held_out_accuracy(predictions, labels, prediction_col, label_col):
    joined = (
        predictions.where("held_out")
        .toPandas()
        .merge(labels.select("doc_id", label_col).toPandas())
    )
    return (
        (joined[prediction_col] == joined[label_col]).groupby(joined[label_col]).mean()
    )


def test_language_classifier_held_out_accuracy(spark, medium_dir):
    predictions = queries.language_predictions(spark, medium_dir)
    accuracy = held_out_accuracy(
        predictions, queries.read(spark, medium_dir), "lang_pred", "lang"
    )
    assert len(accuracy) == 4 and accuracy.min() >= 0.95


def test_quality_classifier_held_out_accuracy(spark, medium_dir):
    predictions = queries.quality_scores(spark, medium_dir)
    accuracy = held_out_accuracy(
        predictions, queries.read(spark, medium_dir, "labels"), "predicted", "quality"
    )
    assert len(accuracy) == 2 and accuracy.min() >= 0.95


def test_language_classifier_matches_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark,
):
    training = {
        "the cat sat": "en",
        "a dog and the hat": "en",
        "der Hund schläft": "de",
        "die Katze": "de",
    }
    texts = [*training, "The hound", "schläft die?", "x" * 5_000 + " the"]
    non_alpha_docs = [(20, None), (21, ""), (None, "12 ?!"), (None, "12 ?!")]
    labels = create_local_df(
        spark,
        [*enumerate(training.values()), (4, None), (21, "fr")],
        "doc_id long, label string",
    )
    documents = make_corpus_df(spark, [*enumerate(texts), *non_alpha_docs])
    model = language_id.fit_language_classifier(
        documents, labels, max_length=3, ridge=0.5
    )
    result = collect_rows(
        language_id.identify_languages(documents, model).select(
            "text", "lang_pred", "score"
        )
    )

    padded = [f" {text.lower()} " for text in texts]
    ngram_sets = [
        {text[i : i + size] for size in (1, 2, 3) for i in range(len(text) - size + 1)}
        for text in padded
    ]
    kernel = np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets[:4]]
            for a in ngram_sets
        ]
    )
    scores = kernel @ np.linalg.solve(
        kernel[:4] + 0.5 * np.eye(4), [[0, 1], [0, 1], [1, 0], [1, 0]]
    )
    expected = [
        (text, ["de", "en"][row.argmax()], pytest.approx(row.max()))
        for text, row in zip(texts, scores)
    ]
    assert sorted(result, key=str) == sorted(
        expected + [(text, "und", 0.0) for _, text in non_alpha_docs], key=str
    )


def test_classifiers_return_default_predictions_without_labels(spark):
    documents = make_corpus_df(spark, edge_case_documents())
    labels = create_local_df(spark, [], "doc_id long, label int")
    languages = language_id.identify_languages(
        documents, language_id.fit_language_classifier(documents, labels)
    )
    assert set(collect_rows(languages.select("lang_pred", "score"))) == {("und", 0.0)}
    scored = quality.score_quality(
        documents, quality.fit_quality_classifier(documents, labels, epochs=1)
    )
    assert collect_rows(scored.select("score")) == [(0.5,)] * len(edge_case_documents())


def test_quality_filter_drops_documents_repeating_an_unseen_word_regardless_of_partitioning(
    spark,
):
    good = [(doc_id, random_text(doc_id, 60)) for doc_id in range(40)]
    bad = [(doc_id, f"junk{doc_id} " * 60) for doc_id in range(40, 80)]
    labels = create_local_df(
        spark,
        [(doc_id, int(doc_id < 40)) for doc_id in range(10, 70)],
        "doc_id long, label int",
    )
    models = [
        quality.fit_quality_classifier(
            make_corpus_df(spark, good + bad, partitions), labels, epochs=2
        )
        for partitions in (1, 4)
    ]
    assert np.array_equal(models[0].weights, models[1].weights)
    extra_docs = [good[0], (None, random_text(99, 20_000))]
    assert_retained_documents(
        quality.drop_low_quality(
            make_corpus_df(spark, good + bad + extra_docs), models[0]
        ),
        good + extra_docs,
    )


def test_feature_vectors_have_unit_norm_excluding_intercept():
    indices, values, offsets = quality.NgramHasher().of(
        binary(["", "a b a b", None, "one"])
    )
    vectors = [
        dict(zip(indices[a:b], values[a:b], strict=True))
        for a, b in zip(offsets, offsets[1:])
    ]
    assert [vector.pop(0) for vector in vectors] == [1, 1, 1, 1]
    squared_values = [
        sorted(value**2 for value in vector.values()) for vector in vectors
    ]
    assert squared_values == [[], pytest.approx([1 / 7, 2 / 7, 2 / 7, 2 / 7]), [], [1]]


def test_ftrl_matches_adagrad_without_regularization():
    ftrl = quality.Ftrl(alpha=0.5, beta=1, l1=0, l2=0)
    rng = np.random.default_rng(0)
    z, n, weights, squared_grad_sum = np.zeros((4, 5))
    for label in rng.integers(0, 2, 50):
        features = rng.normal(size=5)
        ftrl.update(z, n, np.arange(5), features, label)
        gradient = (1 / (1 + math.exp(-weights @ features)) - label) * features
        squared_grad_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_grad_sum)) * gradient
    assert ftrl.weights(z, n) == pytest.approx(weights)
    assert not ftrl._replace(l1=np.abs(z).max()).weights(z, n).any()


def test_balanced_sample_respects_max_rows_and_keeps_minority_class(spark):
    documents = spark.range(5_000).selectExpr(
        "id AS doc_id", "'text' AS text", "IF(id < 20, 'rare', 'usual') AS label"
    )
    sample = sample_training_documents(
        documents, documents, max_rows=100, balanced=True
    )
    assert Counter(row.label for row in sample.collect()) == {"rare": 20, "usual": 80}
