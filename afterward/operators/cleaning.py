"""Build the analysis cohort and its derived fields from the raw extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterward.functions.fields import CLEANED_FIELDS, FIELDS
from afterward.functions.sql import exprs, is_in
from afterward.operators.ordering import deduplicate_by_key, deduplicate_and_cluster

# Discharge dispositions for death or hospice: these encounters cannot be followed by a readmission.
EXCLUDED_DISPOSITIONS = (11, 13, 14, 19, 20, 21)
INVALID_GENDER = "Unknown/Invalid"

_HAS_ELIGIBLE_DISPOSITION = f"(discharge_disposition_id IS NULL OR NOT {is_in('discharge_disposition_id', EXCLUDED_DISPOSITIONS)})"
_HAS_VALID_GENDER = f"(gender IS NOT NULL AND gender != '{INVALID_GENDER}')"


def filter_eligible(records: DataFrame) -> DataFrame:
    """Apply the cohort exclusion criteria without deduplicating. Supports streaming DataFrames."""
    return records.filter(f"{_HAS_ELIGIBLE_DISPOSITION} AND {_HAS_VALID_GENDER}")


def build_cohort(records: DataFrame, derive_first: Sequence[str] = ()) -> DataFrame:
    """Return the eligible records, deduplicated by ``encounter_id``.

    Only the columns used downstream are read and shuffled. List fields derived from
    many columns in ``derive_first`` to shuffle them instead of their inputs.
    """
    return deduplicate_by_key(
        with_derived_fields(filter_eligible(records), *derive_first), "encounter_id"
    )


def build_sorted_cohort(records: DataFrame) -> DataFrame:
    """Like ``build_cohort``, but sorted by ``encounter_id`` for storage. Rows are shuffled only once."""
    return deduplicate_and_cluster(filter_eligible(records), "encounter_id")


def with_derived_fields(records: DataFrame, *names: str) -> DataFrame:
    """Add any of the named derived fields that are missing. Supports streaming DataFrames."""
    existing = set(records.columns)
    missing = [
        name for name in dict.fromkeys(names) if name in FIELDS and name not in existing
    ]
    if not missing:
        return records
    dependencies = [
        dependency
        for name in missing
        for dependency in FIELDS[name].needs
        if dependency not in existing
    ]
    if dependencies:
        return with_derived_fields(
            with_derived_fields(records, *dependencies), *missing
        )
    return records.selectExpr(
        "*", *(f"{FIELDS[name].sql} AS {name}" for name in missing)
    )


def select_fields(records: DataFrame, *names: str) -> DataFrame:
    """Select only the named columns, whether raw or derived."""
    return with_derived_fields(records, *names).selectExpr(*names)


def clean_records(records: DataFrame) -> DataFrame:
    """Build the cleaned table: the cohort's raw columns, then every derived field, sorted by ``encounter_id``."""
    return select_fields(
        build_sorted_cohort(records), *records.columns, *CLEANED_FIELDS
    )


def cleaning_funnel(records: DataFrame) -> DataFrame:
    """Return one summary row that counts every record as a duplicate, an exclusion or a cohort encounter."""
    encounters = records.groupBy(
        *exprs(
            "encounter_id",
            f"{_HAS_ELIGIBLE_DISPOSITION} AS can_return",
            f"{_HAS_VALID_GENDER} AS has_gender",
        )
    ).agg(*exprs("count(*) AS copies"))
    return encounters.selectExpr(
        "coalesce(sum(copies), 0) AS loaded_rows",
        "coalesce(sum(copies - 1), 0) AS repeated_rows",
        "count_if(NOT can_return) AS excluded_disposition",
        "count_if(can_return AND NOT has_gender) AS excluded_gender",
        "count_if(can_return AND has_gender) AS remaining_rows",
    )
