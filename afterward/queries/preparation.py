"""Ingestion, cleaning, derived fields and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterward.functions import fields
from afterward.operators import alerts, cleaning, quality
from afterward.plans import preparation
from afterward.queries import inputs
from afterward.sources.store import Store
from afterward.sources.tables import extract_path, read_table


def ingest_encounter_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV lines into typed records and quarantine the invalid ones."""
    return preparation.ingest_lines(
        Store.scratch(spark, "ingest"),
        read_table(spark, data_dir, "encounter_csv_lines"),
    )


def code_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the multi-section dictionary file into one lookup table per code column."""
    lines = read_table(spark, data_dir, "code_file_lines")
    return preparation.load_code_dictionaries(
        Store.scratch(spark, "dictionaries"), lines
    )


def clean_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table and return its label and imputed columns."""
    cleaned = preparation.clean_extract(
        Store.scratch(spark, "cleaning"), extract_path(spark, data_dir)
    )
    return cleaned.select("encounter_id", "patient_nbr", *fields.BASIC_FIELDS)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the raw row count into duplicates, exclusions and cohort encounters."""
    return cleaning.cleaning_funnel(inputs.load_records(spark, data_dir))


def icd9_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each encounter's three ICD-9 diagnosis codes to clinical categories."""
    return cleaning.select_fields(
        inputs.load_cohort(spark, data_dir), "encounter_id", *fields.CATEGORY_FIELDS
    )


def diagnosis_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's diagnosis descriptions, both individually and concatenated."""
    text_fields = (*fields.DESCRIPTION_FIELDS, fields.TEXT_FIELD)
    return cleaning.select_fields(
        inputs.load_cohort(spark, data_dir), "encounter_id", *text_fields
    )


def medication_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drug use and change flags, drug counts and insulin indicators per encounter."""
    return cleaning.select_fields(
        inputs.load_cohort(spark, data_dir), "encounter_id", *fields.MEDICATION_FIELDS
    )


def utilization_lab_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prior-visit, polypharmacy and lab-test indicators per encounter."""
    return cleaning.select_fields(
        inputs.load_cohort(spark, data_dir), "encounter_id", *fields.UTILIZATION_FIELDS
    )


def medication_safety_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate hypoglycemia and polypharmacy alerts at discharge."""
    return alerts.medication_alerts(inputs.load_cohort(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and representation of missing values in each extract column."""
    return quality.missing_value_profile(inputs.load_records(spark, data_dir))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for invalid keys, values and lengths in the extract, and for log rows with no matching cohort encounter."""
    logs = (
        read_table(spark, data_dir, name)
        for name in ("score_log", "triage_updates", "assistant_requests")
    )
    return quality.audit_inputs(inputs.load_records(spark, data_dir), *logs)
