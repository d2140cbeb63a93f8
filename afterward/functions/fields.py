"""Single source of truth for the fields derived from an encounter record.

Cleaning, training, serving and streaming all share these definitions, which keeps them consistent.
"""

from __future__ import annotations

from typing import NamedTuple

from afterward.functions import drugs, icd9
from afterward.functions.sql import array_of, flag, literal, lookup, is_in
from afterward.schemas import DIAGNOSIS_COLUMNS, DRUGS


class Field(NamedTuple):
    """A SQL expression over raw columns and the derived fields it depends on, listed in ``needs``."""

    sql: str
    needs: tuple[str, ...] = ()


# The extract's missing-value placeholder and the fill values that replace it during cleaning.
MISSING_PLACEHOLDER = "?"
UNKNOWN_PAYER = "Missing_or_SelfPay"
UNKNOWN_SPECIALTY = "Missing_or_Unknown"
UNKNOWN = "Unknown"

# Values of the outcome column.
READMITTED_EARLY = "<30"
OUTCOMES = (READMITTED_EARLY, ">30", "NO")

# Admission type code -> name.
ADMISSION_TYPES = {
    1: "Emergency",
    2: "Urgent",
    3: "Elective",
    4: "Newborn",
    5: "Not Available",
    6: "NULL",
    7: "Trauma Center",
    8: "Not Mapped",
}

AGE_MIDPOINTS = {f"[{start}-{start + 10})": start + 5 for start in range(0, 100, 10)}
DEFAULT_AGE = 65
POLYPHARMACY_THRESHOLD = 15

# Lab results: the "not tested" sentinel and the abnormal values.
NOT_TESTED = "None"
ABNORMAL_A1C = (">7", ">8")
ABNORMAL_GLUCOSE = (">200", ">300")


def _fill_placeholder(column: str, replacement: str) -> Field:
    return Field(
        f"IF({column} = '{MISSING_PLACEHOLDER}', {literal(replacement)}, {column})"
    )


def diagnosis_code_fields(code_col: str) -> dict[str, Field]:
    """Build the category, description and intermediate fields for a diagnosis code column."""
    prefix_col = f"_{code_col}_number"
    category_col = f"{code_col}_category"
    formatted_col = f"_{code_col}_shown"
    return {
        prefix_col: Field(icd9.numeric_prefix(code_col)),
        formatted_col: Field(icd9.format_code(code_col)),
        category_col: Field(icd9.category(code_col, prefix_col), (prefix_col,)),
        f"{code_col}_desc": Field(
            icd9.description(formatted_col, category_col), (formatted_col, category_col)
        ),
    }


BASIC_FIELDS = {
    "readmitted_30d": Field(flag(f"readmitted = '{READMITTED_EARLY}'")),
    "readmission_category": Field("readmitted"),
    "weight_recorded": Field(flag(f"NOT (weight <=> '{MISSING_PLACEHOLDER}')")),
    "payer_code_clean": _fill_placeholder("payer_code", UNKNOWN_PAYER),
    "medical_specialty_clean": _fill_placeholder(
        "medical_specialty", UNKNOWN_SPECIALTY
    ),
    "race_clean": _fill_placeholder("race", UNKNOWN),
    "gender_clean": Field("gender"),
    "age_group": Field("age"),
    "age_approx": Field(
        lookup("age_group", AGE_MIDPOINTS, DEFAULT_AGE), ("age_group",)
    ),
    "admission_type_name": Field(lookup("admission_type_id", ADMISSION_TYPES, "Other")),
}

MEDICATION_FIELDS = {
    **{
        f"{drug}_{suffix}": Field(flag(predicate(drug)))
        for drug in DRUGS
        for suffix, predicate in (
            ("prescribed", drugs.is_prescribed),
            ("changed", drugs.is_changed),
        )
    },
    "num_active_diabetes_meds": Field("size(_prescribed)", ("_prescribed",)),
    "num_diabetes_med_changes": Field(
        f"size(_prescribed) - size({drugs.exclude_dose_changes('_prescribed')})",
        ("_prescribed",),
    ),
    "has_medication_change": Field(
        flag("num_diabetes_med_changes > 0"), ("num_diabetes_med_changes",)
    ),
    "on_insulin": Field(flag(drugs.is_prescribed("insulin"))),
    "insulin_dosage_change": Field(flag(drugs.is_changed("insulin"))),
}

UTILIZATION_FIELDS = {
    "total_prior_visits": Field(
        "bigint(number_outpatient) + number_emergency + number_inpatient"
    ),
    "polypharmacy": Field(flag(f"num_medications >= {POLYPHARMACY_THRESHOLD}")),
    "has_prior_inpatient": Field(flag("number_inpatient > 0")),
    "a1c_tested": Field(flag(f"a1cresult != '{NOT_TESTED}'")),
    "a1c_abnormal": Field(flag(is_in("a1cresult", ABNORMAL_A1C))),
    "glucose_tested": Field(flag(f"max_glu_serum != '{NOT_TESTED}'")),
    "glucose_abnormal": Field(flag(is_in("max_glu_serum", ABNORMAL_GLUCOSE))),
}

CATEGORY_FIELDS = tuple(f"{code_col}_category" for code_col in DIAGNOSIS_COLUMNS)
DESCRIPTION_FIELDS = tuple(f"{code_col}_desc" for code_col in DIAGNOSIS_COLUMNS)
TEXT_FIELD = "clinical_diagnosis_text"

# These fields replace the individual drug columns. Deriving them before a shuffle greatly reduces row width.
DRUG_ENTRIES = "drug_entries"
DRUG_COUNTS = ("num_active_diabetes_meds", "num_diabetes_med_changes")

# Derived columns stored in the cleaned table alongside the raw columns.
CLEANED_FIELDS = (
    *BASIC_FIELDS,
    *CATEGORY_FIELDS,
    *DESCRIPTION_FIELDS,
    TEXT_FIELD,
    *MEDICATION_FIELDS,
    *UTILIZATION_FIELDS,
)


def _drug_entries() -> Field:
    """Build an array of (name, status) structs for drugs whose status is not 'No', sorted by name."""
    columns = sorted(DRUGS, key=drugs.medication_name)
    names = array_of(map(drugs.medication_name, columns))
    statuses = f"array({', '.join(columns)})"
    entry = f"IF({drugs.is_prescribed('status')}, struct(name AS medication_name, status AS dosage_status), NULL)"
    return Field(
        f"array_compact(zip_with({names}, {statuses}, (name, status) -> {entry}))"
    )


def _active_medications() -> Field:
    active_entries = (
        f"filter({DRUG_ENTRIES}, drug -> {drugs.is_active('drug.dosage_status')})"
    )
    change_flag = flag(drugs.is_changed("drug.dosage_status"))
    entry = f"struct(drug.medication_name, drug.dosage_status, 1 AS is_active, {change_flag} AS has_dosage_change)"
    return Field(f"transform({active_entries}, drug -> {entry})", (DRUG_ENTRIES,))


def _diagnoses() -> Field:
    entries = (
        f"struct({seq} AS diagnosis_seq, {code_col} AS icd9_code,"
        f" {code_col}_category AS clinical_category, {code_col}_desc AS clinical_description)"
        for seq, code_col in enumerate(DIAGNOSIS_COLUMNS, 1)
    )
    non_null_entries = (
        f"filter(array({', '.join(entries)}), entry -> entry.icd9_code IS NOT NULL)"
    )
    return Field(non_null_entries, (*CATEGORY_FIELDS, *DESCRIPTION_FIELDS))


FIELDS = {
    **BASIC_FIELDS,
    **MEDICATION_FIELDS,
    **UTILIZATION_FIELDS,
    **{
        name: field
        for col in (*DIAGNOSIS_COLUMNS, "icd9_code")
        for name, field in diagnosis_code_fields(col).items()
    },
    "_prescribed": Field(
        f"array_remove(array({', '.join(DRUGS)}), '{drugs.NOT_PRESCRIBED}')"
    ),
    TEXT_FIELD: Field(
        f"concat_ws(' | ', {', '.join(DESCRIPTION_FIELDS)})", DESCRIPTION_FIELDS
    ),
    "primary_diagnosis": Field(
        "IF(diag_1 IS NULL, NULL, diag_1_category)", ("diag_1_category",)
    ),
    DRUG_ENTRIES: _drug_entries(),
    "active_medications": _active_medications(),
    "diagnoses": _diagnoses(),
    "readmitted_raw": Field("readmitted"),
    "label": Field("readmitted_30d", ("readmitted_30d",)),
}
