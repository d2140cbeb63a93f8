"""The base rate and hypothesis tests for factors associated with readmission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterward.operators import statistics
from afterward.plans import reports
from afterward.queries import inputs
from afterward.sources.store import Store


def base_rate_wilson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission rate with its 95% Wilson confidence interval."""
    return statistics.base_rate(_load_outcome_counts(spark, data_dir))


def group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and rates by outcome, age group, admission type and prior inpatient tier."""
    return statistics.group_rates(
        _load_outcome_counts(spark, data_dir, *statistics.DIMENSION_FIELDS)
    )


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of independence between readmission and each of age group and admission type."""
    return statistics.chi_square_tests(
        _load_outcome_counts(spark, data_dir, "age_group", "admission_type_name")
    )


def admission_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission odds ratio for emergency vs. elective admissions."""
    return statistics.admission_odds_ratio(
        _load_outcome_counts(spark, data_dir, "admission_type_name")
    )


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean prior inpatient visits by readmission outcome using Welch's t-test."""
    return statistics.welch_t_test(
        _load_outcome_counts(spark, data_dir, "number_inpatient")
    )


def mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prior inpatient visits by readmission outcome using the Mann-Whitney U test."""
    return statistics.mann_whitney_test(
        _load_outcome_counts(spark, data_dir, "number_inpatient")
    )


def logit_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the readmission odds ratio per prior inpatient visit using logistic regression."""
    return statistics.logit_odds_ratio(
        _load_outcome_counts(spark, data_dir, "number_inpatient")
    )


def stay_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare length of stay across primary diagnosis groups using ANOVA."""
    return statistics.stay_anova(inputs.load_cohort(spark, data_dir))


def statistical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all tests and rate tables as one report and return its summary statistics."""
    return reports.write_statistical_report(
        Store.scratch(spark, "statistics"), inputs.load_cohort(spark, data_dir)
    )


def _load_outcome_counts(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return statistics.outcome_counts(inputs.load_cohort(spark, data_dir), *fields)
