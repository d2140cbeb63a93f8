"""Helpers for interpreting the dosage status in drug columns."""

from __future__ import annotations

from afterward.functions.sql import is_in

# Valid dosage statuses.
NOT_PRESCRIBED = "No"
CHANGED_STATUSES = ("Up", "Down")
ACTIVE_STATUSES = ("Steady", *CHANGED_STATUSES)
DOSAGE_STATUSES = (NOT_PRESCRIBED, *ACTIVE_STATUSES)


def medication_name(drug_column: str) -> str:
    """Convert a drug column name to its clinical name, such as 'glyburide-metformin'."""
    return drug_column.replace("_", "-")


def is_prescribed(status: str) -> str:
    """Match any status other than an explicit 'No', including null and invalid values."""
    return f"NOT ({status} <=> '{NOT_PRESCRIBED}')"


def is_active(status: str) -> str:
    return is_in(status, ACTIVE_STATUSES)


def is_changed(status: str) -> str:
    return is_in(status, CHANGED_STATUSES)


def is_invalid(status: str) -> str:
    return f"({is_in(status, DOSAGE_STATUSES)}) IS NOT TRUE"


def exclude_dose_changes(statuses: str) -> str:
    """Remove dose changes from an array of statuses."""
    for status in CHANGED_STATUSES:
        statuses = f"array_remove({statuses}, '{status}')"
    return statuses
