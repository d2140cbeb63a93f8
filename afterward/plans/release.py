"""Release the serving model with calibrated scores.

Class-balanced training inflates scores well above the true readmission probability. Isotonic regression fitted on
the holdout set maps them to probabilities while preserving their order, and the threshold is then retuned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from afterward.functions.risk import DEFAULT_THRESHOLD, risk_tier
from afterward.functions.sql import literal
from afterward.ml.registry import load_model
from afterward.operators import evaluation
from afterward.operators.calibration import apply_calibration, fit_isotonic
from afterward.plans.training import HOLDOUT_SCORES, SERVING_MODEL
from afterward.runtime import materialize
from afterward.sources.store import Store

RELEASED_MODEL = "released_model"
RELEASED_CALIBRATION = "released_calibration"
RELEASE_REPORT = "release_report"


def release_model(store: Store) -> DataFrame:
    """Publish the serving model, its calibration and its retuned threshold as one release, unaffected by retraining.

    Returns the saved report with the threshold and the holdout Brier score before and after calibration.
    """
    scores = store.read(HOLDOUT_SCORES)
    model_metadata = store.note(SERVING_MODEL)
    holdout = scores.filter(f"model_name = {literal(model_metadata['kind'])}")
    with store.transaction():
        calibrated = materialize(
            apply_calibration(
                holdout, store.replace(RELEASED_CALIBRATION, fit_isotonic(holdout))
            )
        )
        rescored = calibrated.selectExpr(
            "model_name", "label", "calibrated_score AS risk_score"
        )
        threshold_row = evaluation.select_clinical_thresholds(rescored).first()
        threshold = threshold_row.threshold if threshold_row else DEFAULT_THRESHOLD
        store.set_note(
            RELEASED_MODEL, {**model_metadata, "clinical_threshold": threshold}
        )
        report = calibrated.selectExpr(
            "count(*) AS holdout_rows",
            "avg(pow(risk_score - label, 2)) AS brier_before",
            "avg(pow(calibrated_score - label, 2)) AS brier_after",
            f"{literal(threshold)} AS clinical_threshold",
        )
        return store.save_report(RELEASE_REPORT, report)


def score_with_release(store: Store, features: DataFrame) -> DataFrame:
    """Add the raw score, calibrated score, risk tier and intervention flag to feature rows without refitting.

    If the release was calibrated on an empty holdout set, the calibrated score falls back to the raw score.
    """
    model = load_model(store, RELEASED_MODEL)
    threshold = literal(store.note(RELEASED_MODEL)["clinical_threshold"])
    scored = model.score(features).selectExpr(
        "*", f"{literal(model.kind)} AS model_name"
    )
    calibrated = apply_calibration(scored, store.read(RELEASED_CALIBRATION)).selectExpr(
        *features.columns,
        "risk_score",
        "coalesce(calibrated_score, risk_score) AS calibrated_score",
    )
    return calibrated.selectExpr(
        "*",
        f"{risk_tier('calibrated_score')} AS risk_tier",
        f"{threshold} AS clinical_threshold",
        f"calibrated_score >= {threshold} AS flagged_clinical",
    )
