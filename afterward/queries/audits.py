"""Audits of the logged scores: survival, fairness, drift and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterward.operators import costs, drift, evaluation, fairness, sampling, survival
from afterward.operators.cleaning import select_fields
from afterward.plans import policy, reports, training
from afterward.queries import inputs
from afterward.runtime import materialize
from afterward.sources.store import Store
from afterward.sources.tables import read_table

AUDIT_SAMPLE_SIZE = 20_000
# Must differ from the split seed, or the sample would consist of holdout rows.
AUDIT_SAMPLE_SEED = 7


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier curves of time to readmission by model and risk tier."""
    return survival.survival_curves(
        inputs.load_scored_encounters(spark, data_dir, "followup_days")
    )


def tier_rate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk tier's readmission rate and the rate ratio of the high tier to the low tier."""
    return survival.tier_rate_ratio(inputs.load_scored_encounters(spark, data_dir))


def tier_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Cox hazard ratio of the high tier relative to the low tier."""
    return survival.tier_hazard_ratio(
        inputs.load_scored_encounters(spark, data_dir, "followup_days")
    )


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's selection and error rates by race, gender and age group."""
    return fairness.fairness_audit(
        inputs.load_scored_encounters(
            spark, data_dir, *fairness.PROTECTED_ATTRIBUTES.values()
        )
    )


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's demographic parity and equal opportunity gaps, and check the four-fifths rule."""
    return fairness.fairness_gaps(
        inputs.load_scored_encounters(
            spark, data_dir, *fairness.PROTECTED_ATTRIBUTES.values()
        )
    )


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of four features, earliest vs. latest quarter of encounters."""
    return drift.compute_feature_psi(inputs.load_cohort(spark, data_dir))


def feature_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Kolmogorov-Smirnov tests on four features, earliest vs. latest quarter of encounters."""
    return drift.run_feature_ks_tests(inputs.load_cohort(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's population stability index, earliest vs. latest quarter of scores."""
    return drift.compute_score_psi(inputs.load_scored_encounters(spark, data_dir))


def cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost and savings of intervening on each model's flagged encounters, per 10,000 discharges."""
    return costs.cost_model(inputs.load_scored_encounters(spark, data_dir))


def cost_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's savings across thresholds and intervention costs."""
    return costs.cost_scenarios(
        evaluation.threshold_sweep(inputs.load_scored_encounters(spark, data_dir))
    )


def model_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the four audit reports and return each model's summary metrics."""
    score_log = read_table(spark, data_dir, "score_log")
    return reports.write_audit_reports(
        Store.scratch(spark, "audits"), score_log, inputs.load_cohort(spark, data_dir)
    )


def serving_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the serving model and run the four audits at its operating threshold before deployment."""
    store = Store.scratch(spark, "audits")
    training.ensure_serving_model(
        store, inputs.load_cohort_with_drug_counts(spark, data_dir)
    )
    return reports.audit_serving_model(store, inputs.load_cohort(spark, data_dir))


def intervention_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the fairness and savings of flagging at each logged model's clinical threshold."""
    store = Store.scratch(spark, "policy")
    scored = materialize(
        inputs.load_scored_encounters(
            spark, data_dir, *fairness.PROTECTED_ATTRIBUTES.values()
        )
    )
    policy.write_policy_reports(store, scored)
    return policy.summarise_policy_reports(store)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of encounters for a quick audit."""
    encounters = select_fields(
        inputs.load_cohort(spark, data_dir),
        "encounter_id",
        "patient_nbr",
        "label",
        "discharged_at",
    )
    return sampling.uniform_sample(
        materialize(encounters), AUDIT_SAMPLE_SIZE, AUDIT_SAMPLE_SEED
    )
