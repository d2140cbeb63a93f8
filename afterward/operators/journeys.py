"""Patient journeys: compare each admission with the patient's previous admission."""

from __future__ import annotations

from pyspark.sql import DataFrame

from afterward.functions.sql import exprs
from afterward.operators.cleaning import select_fields
from afterward.operators.ordering import with_previous_row


def encounter_journeys(encounters: DataFrame) -> DataFrame:
    """Sequence each returning patient's admissions, adding the prior diagnosis and change in length of stay."""
    lag_columns = ("encounter_id", "primary_diagnosis", "time_in_hospital")
    passthrough_columns = ("admission_type_name", "readmitted_raw", "readmitted_30d")
    admissions = select_fields(
        encounters, "patient_nbr", *lag_columns, *passthrough_columns
    )
    return (
        with_previous_row(admissions, "patient_nbr", "encounter_id", lag_columns)
        .filter("group_size > 1")
        .selectExpr(
            "encounter_id",
            "patient_nbr",
            "position AS encounter_sequence_num",
            "group_size AS total_patient_admissions",
            "admission_type_name",
            "primary_diagnosis",
            "time_in_hospital AS stay_duration_days",
            "previous.encounter_id AS prior_encounter_id",
            "previous.primary_diagnosis AS prior_primary_diagnosis",
            "previous.time_in_hospital AS prior_stay_duration_days",
            "bigint(time_in_hospital) - previous.time_in_hospital AS stay_duration_shift_days",
            "readmitted_raw",
            "readmitted_30d",
        )
    )


def diagnosis_transitions(encounters: DataFrame) -> DataFrame:
    """Count primary diagnosis transitions between consecutive admissions, with the prior stay's readmission rate."""
    lag_columns = ("primary_diagnosis", "time_in_hospital", "readmitted_30d")
    admissions = select_fields(encounters, "encounter_id", "patient_nbr", *lag_columns)
    transitions = (
        with_previous_row(admissions, "patient_nbr", "encounter_id", lag_columns)
        .filter("position > 1")
        .groupBy(
            *exprs(
                "previous.primary_diagnosis AS prior_primary_diagnosis",
                "primary_diagnosis",
            )
        )
        .agg(
            *exprs(
                "count(*) AS transitions",
                "count(DISTINCT patient_nbr) AS patients",
                "sum(bigint(time_in_hospital) - previous.time_in_hospital) AS shift_days",
                "sum(previous.readmitted_30d) AS early_returns",
            )
        )
    )
    return transitions.selectExpr(
        "prior_primary_diagnosis",
        "primary_diagnosis",
        "transitions",
        "patients",
        "transitions / sum(transitions) OVER (PARTITION BY prior_primary_diagnosis) AS share_of_prior",
        "shift_days / transitions AS avg_stay_shift_days",
        "early_returns / transitions AS prior_readmission_rate",
    )
