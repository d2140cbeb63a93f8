"""End-to-end tests for the model training queries, run on the smallest tables."""

from __future__ import annotations

import pytest

from afterward.ml.registry import load_model
from afterward.operators.entities import normalise
from afterward.plans import training
from afterward.queries import inputs, model_inputs
from tests.comparison import assert_same_rows, collect_rows

pytestmark = pytest.mark.slow


@pytest.mark.parametrize("kind", ["forest", "neural"])
def test_reloaded_model_reproduces_scores(spark, store, awkward_dir, kind):
    scores_df = training.train_model(
        store, inputs.load_cohort(spark, awkward_dir), kind
    ).select("encounter_id", "risk_score")
    rescored_df = load_model(store, f"{kind}_model").score(
        model_inputs.model_features(spark, awkward_dir)
    )
    assert_same_rows(
        collect_rows(rescored_df.select(scores_df.columns)), collect_rows(scores_df)
    )
