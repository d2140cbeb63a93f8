"""Evaluation metrics, thresholds, calibration and risk tiers for the logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterward.operators import costs, evaluation
from afterward.plans import scoring
from afterward.queries import inputs
from afterward.sources.store import Store
from afterward.sources.tables import read_table


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC-AUC, average precision and Brier score."""
    return evaluation.compute_model_metrics(
        inputs.load_scored_encounters(spark, data_dir)
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return evaluation.compute_roc_pr_curves(
        inputs.load_scored_encounters(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and clinical metrics at 56 thresholds."""
    return evaluation.threshold_sweep(inputs.load_scored_encounters(spark, data_dir))


def operating_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's default, best-F1 and high-sensitivity thresholds."""
    return evaluation.select_operating_thresholds(threshold_sweep(spark, data_dir))


def min_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold with the lowest misclassification cost for each model."""
    return costs.min_cost_threshold(inputs.load_scored_encounters(spark, data_dir))


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isotonic calibration per model, and apply it to that model's scores."""
    return scoring.calibrate(
        Store.scratch(spark, "calibration"),
        inputs.load_scored_encounters(spark, data_dir),
    )


def score_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a risk tier and intervention flags to every logged score."""
    return evaluation.with_decisions(
        inputs.load_scored_encounters(spark, data_dir, "patient_nbr")
    ).selectExpr(
        "model_name",
        "encounter_id",
        "patient_nbr",
        "risk_score",
        "100 * risk_score AS risk_percentage",
        "risk_tier",
        "flagged_clinical",
        "flagged_default",
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four approximate score quantiles per model and month."""
    return evaluation.monthly_score_quantiles(read_table(spark, data_dir, "score_log"))
