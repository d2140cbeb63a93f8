"""Tests for the training jobs with production settings, evaluated on the holdout split of the medium-sized tables."""

from __future__ import annotations

import numpy as np
import pytest

from afterward.ml.classifiers import fit_classifier
from afterward.ml.registry import load_model
from afterward.operators.evaluation import CANDIDATE_THRESHOLDS
from afterward.plans import training
from afterward.queries import inputs, model_inputs
from afterward.queries.sql import load_statements
from afterward.sources.store import Store
from afterward.sources.tables import read_table
from tests.comparison import roc_auc

pytestmark = pytest.mark.slow

MIN_ROC_AUC = 0.58


@pytest.fixture(scope="module")
def encounters(spark, medium_dir):
    return inputs.load_cohort_with_drug_counts(spark, medium_dir)


@pytest.fixture(scope="module")
def trained(spark, encounters, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("trained")))
    training.train_and_compare(store, encounters)
    return Store(spark, store.root)


def test_evaluation_report_matches_stored_holdout_scores(trained):
    scores_pdf = trained.read(training.HOLDOUT_SCORES).toPandas()
    report = trained.read(training.EVALUATION_REPORT).collect()
    selected = {row.model_name: row.selected for row in report}
    assert selected == {
        "logistic": False,
        "forest": False,
        "boosted": True,
        "neural": False,
    }
    for row in report:
        group = scores_pdf[scores_pdf.model_name == row.model_name]
        is_flagged = group.risk_score >= row.clinical_threshold
        assert (
            row.holdout_rows == len(group) == pytest.approx(row.train_rows / 4, abs=1)
        )
        assert (
            row.roc_auc == pytest.approx(roc_auc(group)) and row.roc_auc >= MIN_ROC_AUC
        )
        assert row.brier_score == pytest.approx(
            ((group.risk_score - group.label) ** 2).mean()
        )
        assert (row.sensitivity, row.specificity, row.ppv) == pytest.approx(
            (
                is_flagged[group.label == 1].mean(),
                1 - is_flagged[group.label == 0].mean(),
                group.label[is_flagged].mean(),
            ),
            rel=1e-12,
        )
        assert [point.threshold for point in row.threshold_curve] == list(
            CANDIDATE_THRESHOLDS
        )


def test_mean_score_is_near_half_for_balanced_models_and_base_rate_for_neural(trained):
    for name, group in (
        trained.read(training.HOLDOUT_SCORES).toPandas().groupby("model_name")
    ):
        if name == "neural":
            assert group.risk_score.mean() == pytest.approx(
                group.label.mean(), abs=0.05
            )
        else:
            assert 0.3 <= group.groupby("label").risk_score.mean().mean() <= 0.6


def test_reloaded_serving_model_reproduces_holdout_scores(spark, trained, medium_dir):
    rescored_df = load_model(trained, training.SERVING_MODEL).score(
        model_inputs.model_features(spark, medium_dir)
    )
    stored_df = (
        trained.read(training.HOLDOUT_SCORES)
        .where("model_name = 'boosted'")
        .select("encounter_id", "risk_score")
    )
    assert stored_df.exceptAll(rescored_df.select(stored_df.columns)).isEmpty()
