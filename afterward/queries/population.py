"""Cohort rates, benchmarks, patient journeys and the quality dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterward.operators import cohorts, journeys
from afterward.plans import reports
from afterward.queries import inputs
from afterward.sources.extracts import parse_code_dictionaries
from afterward.sources.store import Store
from afterward.sources.tables import read_table


def cohort_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readmission, length of stay and medication burden by age group, gender and prior inpatient visits."""
    return cohorts.cohort_readmission(
        inputs.load_cohort(spark, data_dir), inputs.load_demographics(spark, data_dir)
    )


def high_risk_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six cohorts with the highest readmission rate."""
    return cohorts.high_risk_cohorts(
        inputs.load_cohort(spark, data_dir), inputs.load_demographics(spark, data_dir)
    )


def stay_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate length of stay, resource use and readmission by primary diagnosis group."""
    return cohorts.stay_by_diagnosis(inputs.load_cohort(spark, data_dir))


def department_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare length of stay and readmission across the eight highest-volume departments."""
    return cohorts.department_benchmark(inputs.load_cohort(spark, data_dir))


def readmission_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readmission by admission type, discharge disposition and admission source."""
    dictionaries = parse_code_dictionaries(
        read_table(spark, data_dir, "code_file_lines")
    )
    return cohorts.readmission_by_code(
        inputs.load_cohort(spark, data_dir), dictionaries
    )


def approx_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct patient counts per department, by year and overall."""
    return cohorts.patients_per_department(inputs.load_cohort(spark, data_dir))


def encounter_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every returning patient's admissions, each paired with the previous admission."""
    return journeys.encounter_journeys(inputs.load_cohort(spark, data_dir))


def diagnosis_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute primary diagnosis transitions between a patient's consecutive encounters."""
    return journeys.diagnosis_transitions(inputs.load_cohort(spark, data_dir))


def quality_dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overall, department, diagnosis and cohort sections of the dashboard."""
    return reports.write_dashboard(
        Store.scratch(spark, "dashboard"), inputs.load_clinical_tables(spark, data_dir)
    )
