"""Care team views: the encounter directory, triage and the discharge assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterward.operators import assistant, directory, triage
from afterward.plans import care_team
from afterward.queries import inputs
from afterward.sources.store import Store
from afterward.sources.tables import read_table


def directory_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule-based risk score and tier for every encounter."""
    scored = directory.with_directory_score(inputs.load_cohort(spark, data_dir))
    return scored.select(
        "encounter_id",
        "patient_nbr",
        "estimated_risk_score",
        "risk_percentage",
        "risk_tier",
    )


def rule_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each utilisation rule's contribution to an encounter's rule-based score."""
    return directory.rule_attributions(inputs.load_cohort(spark, data_dir))


def directory_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounter count and first eight encounters for each directory tier."""
    return directory.tier_overview(
        inputs.load_cohort(spark, data_dir), inputs.load_demographics(spark, data_dir)
    )


def encounter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of results for each saved directory search."""
    return directory.run_searches(
        read_table(spark, data_dir, "saved_searches"),
        inputs.load_cohort(spark, data_dir),
        inputs.load_demographics(spark, data_dir),
        read_table(spark, data_dir, "triage_updates"),
    )


def triage_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most urgent high-risk encounters with their triage status."""
    updates = read_table(spark, data_dir, "triage_updates")
    return triage.worklist(
        inputs.load_cohort(spark, data_dir),
        inputs.load_demographics(spark, data_dir),
        updates,
    )


def triage_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the care team's updates into the current triage status table."""
    store = Store.scratch(spark, "triage")
    care_team.apply_triage_updates(store, read_table(spark, data_dir, "triage_updates"))
    return store.read(care_team.TRIAGE_STATUS)


def guardrail_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests for a medical order or diagnosis, which must be escalated to a clinician."""
    return assistant.screen_requests(read_table(spark, data_dir, "assistant_requests"))


def prompt_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the intent of each assistant request."""
    return assistant.classify_intents(read_table(spark, data_dir, "assistant_requests"))


def guideline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most relevant care guidelines for each request and its encounter."""
    return assistant.rank_guidelines(
        read_table(spark, data_dir, "assistant_requests"),
        inputs.load_cohort_with_drug_counts(spark, data_dir),
        read_table(spark, data_dir, "guidelines"),
    )


def discharge_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each encounter's discharge checklist from its medications, history and live score."""
    encounters = inputs.load_cohort_with_drug_counts(spark, data_dir)
    checklists = assistant.discharge_checklists(
        encounters, read_table(spark, data_dir, "score_log")
    )
    return checklists.select("encounter_id", "risk_score", "checklist")


def assistant_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen and answer every request, and store the responses."""
    return care_team.answer_requests(
        Store.scratch(spark, "assistant"),
        read_table(spark, data_dir, "assistant_requests"),
        inputs.load_cohort_with_drug_counts(spark, data_dir),
        read_table(spark, data_dir, "score_log"),
        read_table(spark, data_dir, "guidelines"),
    )
