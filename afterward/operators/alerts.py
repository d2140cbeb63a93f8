"""Medication safety alerts raised at discharge."""

from __future__ import annotations

from pyspark.sql import DataFrame

from afterward.functions import drugs
from afterward.functions.fields import POLYPHARMACY_THRESHOLD

# Insulin, the sulfonylureas and their combinations: the drugs whose dose changes risk hypoglycemia.
HYPOGLYCEMIA_DRUGS = (
    "insulin",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "tolazamide",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
)


def medication_alerts(
    encounters: DataFrame, polypharmacy_threshold: int = POLYPHARMACY_THRESHOLD
) -> DataFrame:
    """Return one row per encounter and alert: 'HYPOGLYCEMIA' with the changed drugs, or 'POLYPHARMACY'."""
    changed_drugs_sql = ", ".join(
        f"IF({drugs.is_changed(drug)}, '{drugs.medication_name(drug)}', NULL)"
        for drug in sorted(HYPOGLYCEMIA_DRUGS, key=drugs.medication_name)
    )
    alerts_sql = f"""stack(
        2,
        'HYPOGLYCEMIA', changed, size(changed) > 0,
        'POLYPHARMACY', slice(changed, 1, 0), num_medications >= {polypharmacy_threshold}
    ) AS (alert, changed_drugs, raised)"""
    return (
        encounters.selectExpr(
            "*", f"array_compact(array({changed_drugs_sql})) AS changed"
        )
        .selectExpr("encounter_id", "patient_nbr", alerts_sql)
        .filter("raised")
        .select("encounter_id", "alert", "patient_nbr", "changed_drugs")
    )
