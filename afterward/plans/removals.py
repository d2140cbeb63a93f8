"""Ledgers of removed patients, which prevent later jobs from reinserting their data.

The removal ledgers store only patient numbers and encounter IDs.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from afterward.operators.joins import KeySet
from afterward.plans.increments import unseen_rows
from afterward.runtime import materialize, run_concurrently
from afterward.sources.store import Store

REMOVED_PATIENTS = "removed_patients"
REMOVED_ENCOUNTERS = "removed_encounters"
# ID and timestamp of the effective correction per corrected encounter, including withdrawn and removed encounters.
APPLIED_CORRECTIONS = "applied_corrections"
LEDGERS = (REMOVED_PATIENTS, REMOVED_ENCOUNTERS, APPLIED_CORRECTIONS)

_LEDGER_BY_KEY = {"patient_nbr": REMOVED_PATIENTS, "encounter_id": REMOVED_ENCOUNTERS}
# Delete keys in priority order: each table uses the first one present in its schema.
_ROW_KEYS = (("file_id", "line_no"), ("encounter_id",), ("patient_nbr",))


def exclude_removed(store: Store, df: DataFrame) -> DataFrame:
    """Filter out rows that reference a removed patient or one of their encounters."""
    for key, ledger in _LEDGER_BY_KEY.items():
        if key in df.columns and ledger in store:
            df = KeySet(store.read(ledger), key).drop(df)
    return df


def enforce_removals(store: Store, records: DataFrame) -> DataFrame:
    """Filter out removed patients' records, add their encounters to the ledger and purge them from the store."""
    if REMOVED_PATIENTS not in store:
        return records
    patient_keys = KeySet(store.read(REMOVED_PATIENTS), "patient_nbr")
    encounter_keys = KeySet(patient_keys.keep(records), "encounter_id")
    if not encounter_keys.values.isEmpty():
        record_removed_keys(store, encounter_keys.values)
        purge_from_all_tables(store, patient_keys, encounter_keys)
    return patient_keys.drop(records)


def record_removed_keys(store: Store, keys: DataFrame) -> KeySet:
    """Add a single column of patient numbers or encounter IDs to its ledger and return the newly added keys."""
    (key,) = keys.columns
    ledger = _LEDGER_BY_KEY[key]
    new_keys = unseen_rows(store, keys.dropna(), key, (ledger,))
    if ledger not in store or not new_keys.isEmpty():
        store.append(ledger, new_keys)
    return KeySet(new_keys, key)


def purge_from_all_tables(
    store: Store, patient_keys: KeySet, encounter_keys: KeySet
) -> None:
    """Delete the given patients and encounters from all non-ledger tables. Only the affected keys are written."""

    def purge_table(table_name: str) -> None:
        df = store.read(table_name)
        key_sets = [
            keys for keys in (patient_keys, encounter_keys) if keys.key in df.columns
        ]
        if not key_sets:
            return
        row_key = next(key for key in _ROW_KEYS if set(key) <= set(df.columns))
        matches = (
            keys.fetch(df.select(*{*row_key, keys.key})).select(*row_key)
            for keys in key_sets
        )
        keys_to_delete = materialize(reduce(DataFrame.union, matches).distinct())
        if not keys_to_delete.isEmpty():
            store.delete(table_name, keys_to_delete)

    with store.transaction():
        run_concurrently(
            store.spark,
            [
                partial(purge_table, name)
                for name in store.tables
                if name not in LEDGERS
            ],
        )
