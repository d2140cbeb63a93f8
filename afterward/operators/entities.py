"""The normalised clinical model: patients, encounters, diagnoses and medications."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from afterward.functions import drugs
from afterward.functions.fields import DRUG_ENTRIES
from afterward.functions.sql import exprs, flag, unpivot
from afterward.operators.cleaning import with_derived_fields
from afterward.operators.joins import KeySet, join_large
from afterward.schemas import DIAGNOSIS_COLUMNS, ENCOUNTERS, PATIENTS

# Encounter-level demographic fields from which the patient table is derived.
DEMOGRAPHIC_FIELDS = ("race_clean", "gender_clean", "age_group")

# Maps encounter table columns to their source columns in the cleaned table, where the names differ.
_ENCOUNTER_SOURCE_COLUMNS = {
    "payer_code": "payer_code_clean",
    "medical_specialty": "medical_specialty_clean",
    "a1c_result": "a1cresult",
    "glucose_result": "max_glu_serum",
}


class ClinicalTables(NamedTuple):
    patients: DataFrame
    encounters: DataFrame
    diagnoses: DataFrame
    medications: DataFrame

    def stays(self) -> DataFrame:
        """Join encounters to their ``primary_diagnosis``, as input for the cohort, journey and directory operators."""
        primary_diagnoses = self.diagnoses.filter("diagnosis_seq = 1").selectExpr(
            "encounter_id", "clinical_category AS primary_diagnosis"
        )
        return join_large(self.encounters, primary_diagnoses, "encounter_id")

    def only_encounters(self, encounter_ids: DataFrame) -> ClinicalTables:
        """Filter the tables to the given ``encounter_id`` values. The patient table still reflects all encounters."""
        return ClinicalTables(
            self.patients, *map(KeySet(encounter_ids, "encounter_id").fetch, self[1:])
        )


def normalise(encounters: DataFrame) -> ClinicalTables:
    return ClinicalTables(
        build_patients(encounters),
        build_encounters(encounters),
        build_diagnoses(encounters),
        build_medications(encounters),
    )


def build_patients(encounters: DataFrame) -> DataFrame:
    """Return each patient's first known race, first gender, last known age group and encounter count.

    Encounter ids increase with admission time, so they define "first" and "last".
    """
    return build_patient_summaries(encounters).selectExpr(*PATIENTS)


def build_patient_summaries(
    encounters: DataFrame, previous_summaries: DataFrame | None = None
) -> DataFrame:
    """Like ``build_patients``, but with the source encounter id of each value.

    This allows incremental merges: ``previous_summaries`` of other encounters can be used in place of those encounters.
    """
    summaries = with_derived_fields(encounters, *DEMOGRAPHIC_FIELDS).selectExpr(
        "patient_nbr",
        "race_clean AS race",
        "gender_clean AS gender",
        "age_group",
        "1L AS total_encounters",
        "IF(race_clean IS NULL, NULL, encounter_id) AS race_from",
        "encounter_id AS gender_from",
        "IF(age_group IS NULL, NULL, encounter_id) AS age_group_from",
    )
    if previous_summaries is not None:
        summaries = summaries.unionByName(
            previous_summaries.selectExpr(*summaries.columns)
        )
    return summaries.groupBy("patient_nbr").agg(
        *exprs(
            "min_by(race, race_from) AS race",
            "min_by(gender, gender_from) AS gender",
            "max_by(age_group, age_group_from) AS age_group",
            "sum(total_encounters) AS total_encounters",
            "min(race_from) AS race_from",
            "min(gender_from) AS gender_from",
            "max(age_group_from) AS age_group_from",
        )
    )


def build_patient_demographics(eligible_records: DataFrame) -> DataFrame:
    """Like ``build_patients``, but without the encounter count, so the input does not need deduplicating."""
    return build_patients(eligible_records).drop("total_encounters")


def build_encounters(encounters: DataFrame, *extra_fields: str) -> DataFrame:
    """Select the encounter table's columns, followed by any ``extra_fields``."""
    sources = {
        name: _ENCOUNTER_SOURCE_COLUMNS.get(name, name)
        for name in (*ENCOUNTERS, *extra_fields)
    }
    return with_derived_fields(encounters, *sources.values()).selectExpr(
        *(f"{source} AS {name}" for name, source in sources.items())
    )


def build_diagnoses(encounters: DataFrame) -> DataFrame:
    """Return one row per diagnosis code, keyed by encounter and ``diagnosis_seq``. Null codes leave sequence gaps."""
    codes = encounters.selectExpr(
        "encounter_id",
        unpivot(dict(enumerate(DIAGNOSIS_COLUMNS, 1)), "diagnosis_seq", "icd9_code"),
    ).filter("icd9_code IS NOT NULL")
    return with_derived_fields(
        codes, "icd9_code_category", "icd9_code_desc"
    ).selectExpr(
        "encounter_id",
        "diagnosis_seq",
        "icd9_code",
        "icd9_code_category AS clinical_category",
        "icd9_code_desc AS clinical_description",
    )


def build_medications(encounters: DataFrame) -> DataFrame:
    """Return one row per drug active during an encounter, keyed by encounter and ``medication_name``."""
    return (
        _explode_drug_entries(encounters)
        .filter(drugs.is_active("dosage_status"))
        .selectExpr(
            "*",
            "1 AS is_active",
            f"{flag(drugs.is_changed('dosage_status'))} AS has_dosage_change",
        )
    )


def find_invalid_medications(encounters: DataFrame) -> DataFrame:
    """Return the drug entries excluded from the medication table because their dosage status is invalid."""
    return _explode_drug_entries(encounters).filter(drugs.is_invalid("dosage_status"))


def _explode_drug_entries(encounters: DataFrame) -> DataFrame:
    return with_derived_fields(encounters, DRUG_ENTRIES).selectExpr(
        "encounter_id", f"inline({DRUG_ENTRIES})"
    )
