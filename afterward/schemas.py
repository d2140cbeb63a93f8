"""Declared schemas of the input tables and of the normalised clinical tables."""

from __future__ import annotations

# Diabetes medication columns, in the order they appear in the extract.
DRUGS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
)

# The diagnosis code columns, primary diagnosis first.
DIAGNOSIS_COLUMNS = ("diag_1", "diag_2", "diag_3")

# Schema of a raw encounter record (one hospital stay), in source field order.
ENCOUNTER_RECORD = {
    "encounter_id": "bigint",
    "patient_nbr": "bigint",
    "race": "string",
    "gender": "string",
    "age": "string",
    "weight": "string",
    "admission_type_id": "int",
    "discharge_disposition_id": "int",
    "admission_source_id": "int",
    "time_in_hospital": "int",
    "payer_code": "string",
    "medical_specialty": "string",
    "num_lab_procedures": "int",
    "num_procedures": "int",
    "num_medications": "int",
    "number_outpatient": "int",
    "number_emergency": "int",
    "number_inpatient": "int",
    **dict.fromkeys(DIAGNOSIS_COLUMNS, "string"),
    "max_glu_serum": "string",
    "a1cresult": "string",
    **dict.fromkeys(DRUGS, "string"),
    "readmitted": "string",
    "followup_days": "int",
    "discharged_at": "timestamp_ntz",
}

REQUIRED_RECORD_FIELDS = ("encounter_id", "patient_nbr", "time_in_hospital")
# An extract may omit these columns; only the code, survival and drift analyses use them.
OPTIONAL_EXTRACT_COLUMNS = (
    "admission_source_id",
    "followup_days",
    "discharged_at",
    "exported_at",
)

INPUT_TABLES = {
    "raw_encounters": {**ENCOUNTER_RECORD, "exported_at": "timestamp_ntz"},
    "encounter_csv_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "line_text": "string",
    },
    "encounter_corrections": {
        "correction_id": "bigint",
        "corrected_at": "timestamp_ntz",
        "voided": "boolean",
        **ENCOUNTER_RECORD,
    },
    "score_log": {
        "encounter_id": "bigint",
        "model_name": "string",
        "risk_score": "double",
        "scored_at": "timestamp_ntz",
    },
    "triage_updates": {
        "update_id": "bigint",
        "encounter_id": "bigint",
        "status": "string",
        "notes": "string",
        "updated_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "assistant_requests": {
        "request_id": "bigint",
        "encounter_id": "bigint",
        "user_query": "string",
        "custom_context": "string",
        "asked_at": "timestamp_ntz",
    },
    "chart_lookups": {
        "lookup_id": "bigint",
        "encounter_id": "bigint",
        "looked_up_at": "timestamp_ntz",
    },
    "removal_requests": {
        "removal_id": "bigint",
        "patient_nbr": "bigint",
        "requested_at": "timestamp_ntz",
    },
    "code_file_lines": {"line_no": "bigint", "line_text": "string"},
    "guidelines": {
        "guideline_id": "string",
        "list_position": "bigint",
        "is_baseline": "boolean",
        "title": "string",
        "authority": "string",
        "source_citation": "string",
        "keywords": "array<string>",
        "summary": "string",
        "key_recommendations": "array<string>",
        "evidence_level": "string",
    },
    "saved_searches": {
        "search_id": "bigint",
        "search_term": "string",
        "risk_tier": "string",
        "page_limit": "int",
        "page_offset": "int",
    },
}

PATIENTS = {
    "patient_nbr": "bigint",
    "race": "string",
    "gender": "string",
    "age_group": "string",
    "total_encounters": "bigint",
}

ENCOUNTERS = {
    "encounter_id": "bigint",
    "patient_nbr": "bigint",
    "admission_type_id": "int",
    "admission_type_name": "string",
    "discharge_disposition_id": "int",
    "time_in_hospital": "int",
    "payer_code": "string",
    "medical_specialty": "string",
    "num_lab_procedures": "int",
    "num_procedures": "int",
    "num_medications": "int",
    "number_outpatient": "int",
    "number_emergency": "int",
    "number_inpatient": "int",
    "a1c_result": "string",
    "glucose_result": "string",
    "readmitted_raw": "string",
    "readmitted_30d": "int",
    "weight_recorded": "int",
}

DIAGNOSES = {
    "encounter_id": "bigint",
    "diagnosis_seq": "int",
    "icd9_code": "string",
    "clinical_category": "string",
    "clinical_description": "string",
}

MEDICATIONS = {
    "encounter_id": "bigint",
    "medication_name": "string",
    "dosage_status": "string",
    "is_active": "int",
    "has_dosage_change": "int",
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def cast_exprs(columns: dict[str, str]) -> list[str]:
    """Return SQL expressions that cast each column to its declared type, in schema order."""
    return [f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items()]
