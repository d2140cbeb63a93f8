"""The model's 32 features, selected from encounter records for training and rebuilt from tables for serving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterward.functions import drugs, fields, icd9
from afterward.functions.arithmetic import safe_divide
from afterward.functions.sql import array_of, exprs, literal, unpivot
from afterward.operators.cleaning import select_fields, with_derived_fields
from afterward.operators.entities import ClinicalTables
from afterward.operators.joins import join_large, join_skewed
from afterward.schemas import ENCOUNTERS

# Features grouped by type, in the order of the encoded vector.
NUMERIC = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "total_prior_visits",
    "num_active_diabetes_meds",
    "num_diabetes_med_changes",
    "age_approx",
)
CATEGORICAL = (
    "race_clean",
    "gender_clean",
    "age_group",
    "admission_type_name",
    "payer_code_clean",
    "diag_1_category",
    "diag_2_category",
    "diag_3_category",
    "max_glu_serum",
    "a1cresult",
    "insulin",
)
BINARY = (
    "has_medication_change",
    "on_insulin",
    "insulin_dosage_change",
    "polypharmacy",
    "has_prior_inpatient",
    "weight_recorded",
    "a1c_tested",
    "a1c_abnormal",
    "glucose_tested",
    "glucose_abnormal",
)
FEATURES = (*NUMERIC, *CATEGORICAL, *BINARY)
# The only drug columns needed to derive the full feature set.
DRUG_FEATURES = ("insulin", *fields.DRUG_COUNTS)

# Defaults that replace nulls and empty strings at serving time.
SERVING_DEFAULTS = {
    "race_clean": fields.UNKNOWN,
    "gender_clean": fields.UNKNOWN,
    "age_group": "[60-70)",
    "payer_code_clean": fields.UNKNOWN_PAYER,
    "max_glu_serum": fields.NOT_TESTED,
    "a1cresult": fields.NOT_TESTED,
}

_MISSING_CHILD_DEFAULTS = {
    **dict.fromkeys(fields.CATEGORY_FIELDS, icd9.OTHER_CATEGORY),
    **dict.fromkeys(fields.DRUG_COUNTS, 0),
    "insulin": drugs.NOT_PRESCRIBED,
}

_COLUMN_TO_FEATURE = {
    "race": "race_clean",
    "gender": "gender_clean",
    "payer_code": "payer_code_clean",
    "glucose_result": "max_glu_serum",
    "a1c_result": "a1cresult",
}


def model_features(encounters: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the training table with ``encounter_id``, ``label``, the features and any ``extra_columns``."""
    return select_fields(encounters, "encounter_id", "label", *FEATURES, *extra_columns)


def serving_features(tables: ClinicalTables, *extra_columns: str) -> DataFrame:
    """Rebuild the features from the normalised tables, joining patient demographics and filling missing strings."""
    # Join patients first, while the rows are narrow, so that the result stays partitioned by encounter.
    joined_df = join_skewed(
        tables.encounters.selectExpr(*ENCOUNTERS),
        tables.patients,
        "patient_nbr",
        "encounter_id",
    )
    for child_df in (
        _categories_by_encounter(tables.diagnoses),
        _regimen_by_encounter(tables.medications),
    ):
        joined_df = join_large(joined_df, child_df, "encounter_id")
    joined_df = joined_df.fillna(_MISSING_CHILD_DEFAULTS)
    # Derive flags before applying defaults, so that an empty lab result still counts as a test.
    derived_df = with_derived_fields(
        joined_df.withColumnsRenamed(_COLUMN_TO_FEATURE), *FEATURES
    )
    fill_exprs = {
        name: f"IF({name} != '', {name}, {literal(default)}) AS {name}"
        for name, default in SERVING_DEFAULTS.items()
    }
    return derived_df.selectExpr(
        "encounter_id",
        *(fill_exprs.get(name, name) for name in FEATURES),
        *extra_columns,
    )


def train_serve_skew(train_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """For each feature, count the encounters whose training and serving values differ."""
    prefixed_df = serving_df.selectExpr(
        "encounter_id", *(f"{name} AS served_{name}" for name in FEATURES)
    )
    totals_df = join_large(train_df, prefixed_df, "encounter_id").selectExpr(
        "count(*) AS encounters",
        *(f"count_if(NOT ({name} <=> served_{name})) AS {name}" for name in FEATURES),
    )
    unpivot_expr = unpivot(
        {name: name for name in FEATURES}, "feature_name", "mismatches"
    )
    return totals_df.selectExpr("encounters", unpivot_expr).selectExpr(
        "feature_name",
        "encounters",
        "mismatches",
        f"{safe_divide('mismatches', 'encounters')} AS mismatch_share",
    )


def _categories_by_encounter(diagnoses: DataFrame) -> DataFrame:
    category_exprs = (
        f"{_aggregate_choice('clinical_category', icd9.CATEGORIES, f'diagnosis_seq = {seq}')} AS {name}"
        for seq, name in enumerate(fields.CATEGORY_FIELDS, 1)
    )
    return diagnoses.groupBy("encounter_id").agg(*exprs(*category_exprs))


def _regimen_by_encounter(medications: DataFrame) -> DataFrame:
    insulin_expr = _aggregate_choice(
        "dosage_status", drugs.ACTIVE_STATUSES, "medication_name = 'insulin'"
    )
    return medications.groupBy("encounter_id").agg(
        *exprs(
            "int(count(*)) AS num_active_diabetes_meds",
            "int(sum(has_dosage_change)) AS num_diabetes_med_changes",
            f"{insulin_expr} AS insulin",
        )
    )


def _aggregate_choice(column: str, choices: Sequence[str], condition: str) -> str:
    """Return SQL for a group's value where ``condition`` holds. Aggregating an index, not a string, avoids a sort."""
    choices_expr = array_of(choices)
    return f"get({choices_expr}, max(IF({condition}, int(array_position({choices_expr}, {column})) - 1, NULL)))"
