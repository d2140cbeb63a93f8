"""Loaders for the input DataFrames shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterward.functions.fields import DRUG_COUNTS, DRUG_ENTRIES
from afterward.operators import cleaning, entities, evaluation
from afterward.operators.joins import KeySet, join_large
from afterward.plans.clinical_tables import compact_records
from afterward.runtime import materialize
from afterward.schemas import DRUGS
from afterward.sources.tables import read_table


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_encounters")


def load_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.build_cohort(load_records(spark, data_dir))


def load_sorted_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sorted cohort, for jobs that write full records."""
    return cleaning.build_sorted_cohort(load_records(spark, data_dir))


def load_cohort_with_drug_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cohort for jobs that need drug counts but not the individual drug columns."""
    return cleaning.build_cohort(
        load_records(spark, data_dir), derive_first=DRUG_COUNTS
    )


def load_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.build_patient_demographics(
        cleaning.filter_eligible(load_records(spark, data_dir))
    )


def load_cohort_with_drug_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cohort for jobs that list each encounter's drugs."""
    return cleaning.build_cohort(
        load_records(spark, data_dir), derive_first=[DRUG_ENTRIES]
    )


def load_clinical_tables(spark: SparkSession, data_dir: str) -> entities.ClinicalTables:
    """Build the four normalised clinical tables from a single scan of the extract."""
    return entities.normalise(compact_records(load_sorted_cohort(spark, data_dir)))


def load_chart_lookups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cohort encounters in ``chart_lookups`` and their patients, built from full encounter histories."""
    extract = load_records(spark, data_dir)
    lookup_keys = KeySet(read_table(spark, data_dir, "chart_lookups"), "encounter_id")
    candidates = cleaning.build_cohort(
        lookup_keys.prefilter(extract), derive_first=[DRUG_ENTRIES]
    ).drop(*DRUGS)
    encounters = materialize(
        join_large(candidates, lookup_keys.values, "encounter_id", "left_semi")
    )
    histories = KeySet(encounters, "patient_nbr").prefilter(extract)
    return encounters, entities.build_patients(cleaning.build_cohort(histories))


def load_scored_encounters(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return evaluation.join_scores_to_encounters(
        read_table(spark, data_dir, "score_log"), load_cohort(spark, data_dir), *fields
    )
