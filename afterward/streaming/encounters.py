"""Streaming jobs over incoming extracts: load the clinical tables, score discharges and monitor drift."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from afterward.functions.risk import risk_tier
from afterward.functions.sql import exprs, sums
from afterward.ml.classifiers import RiskModel
from afterward.ml.features import FEATURES
from afterward.operators import drift
from afterward.operators.cleaning import filter_eligible, select_fields
from afterward.plans.clinical_tables import add_encounters
from afterward.plans.increments import unseen_rows
from afterward.plans.removals import exclude_removed
from afterward.runtime import materialize
from afterward.sources.store import Store
from afterward.streaming.sink import maintain

DISCHARGE_SCORES = "discharge_scores"
DRIFT_BASELINE = "drift_baseline"
MONTHLY_DRIFT = "monthly_drift"
DRIFT_ENCOUNTERS = "drift_counted_encounters"


def load_encounters(
    store: Store, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load each new cohort encounter into the clinical tables exactly once and update its patient record."""
    return maintain(
        store, "load_encounters", records, partial(add_encounters, store), every
    )


def score_discharges(
    store: Store, records: DataFrame, model: RiskModel, every: str | None = None
) -> StreamingQuery:
    """Append each cohort encounter's risk score and tier to the discharge score table exactly once."""
    passthrough_columns = ("encounter_id", "patient_nbr", "discharged_at")
    predictions_df = model.score(
        select_fields(filter_eligible(records), *passthrough_columns, *FEATURES)
    )
    scores_df = predictions_df.selectExpr(
        *passthrough_columns, "risk_score", f"{risk_tier('risk_score')} AS risk_tier"
    )

    def append_new_scores(batch_df: DataFrame) -> None:
        new_df = unseen_rows(
            store, exclude_removed(store, batch_df), "encounter_id", (DISCHARGE_SCORES,)
        )
        store.append(DISCHARGE_SCORES, new_df)

    return maintain(store, "score_discharges", scores_df, append_new_scores, every)


def save_drift_baseline(store: Store, encounters_df: DataFrame) -> None:
    """Save bin ranges and counts for the earliest quarter of encounters. No-op if a baseline already exists."""
    if DRIFT_BASELINE in store:
        return
    features_df = drift.build_feature_batches(encounters_df).filter("is_baseline")
    bin_ranges_df = materialize(drift.compute_bin_ranges(features_df, "feature_name"))
    baseline_df = drift.compute_histograms(
        features_df, bin_ranges_df, "feature_name"
    ).join(bin_ranges_df, "feature_name")
    store.replace(
        DRIFT_BASELINE,
        baseline_df.withColumnsRenamed(
            {"size": "baseline_count", "bins": "baseline_bins"}
        ),
    )


def watch_drift(
    store: Store, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track each feature's monthly population stability index (PSI) against the saved baseline.

    Late-arriving rows update the month of their discharge.
    """
    baseline_df = store.read(DRIFT_BASELINE)
    group_keys = ("month_start", "feature_name")
    discharged_df = filter_eligible(records).filter("discharged_at IS NOT NULL")
    month_expr = "trunc(date(discharged_at), 'month') AS month_start"
    features_df = discharged_df.selectExpr(
        "encounter_id", "patient_nbr", month_expr, *drift.MONITORED_FEATURES
    )

    def update_monthly_drift(batch_df: DataFrame) -> None:
        new_df = unseen_rows(
            store, exclude_removed(store, batch_df), "encounter_id", (DRIFT_ENCOUNTERS,)
        )
        counts_df = drift.compute_histograms(
            drift.unpivot_features(new_df, "month_start"),
            baseline_df,
            "feature_name",
            "month_start",
        )
        counts_df = counts_df.selectExpr(
            *group_keys, "size AS current_count", "bins AS current_bins"
        )
        if MONTHLY_DRIFT in store:
            counts_df = counts_df.unionByName(
                store.read(MONTHLY_DRIFT).select(counts_df.columns)
            )
        bin_sums_sql = ", ".join(f"sum(current_bins[{i}])" for i in range(drift.BINS))
        monthly_df = counts_df.groupBy(*group_keys).agg(
            *sums("current_count"), *exprs(f"array({bin_sums_sql}) AS current_bins")
        )
        psi_df = drift.with_psi(monthly_df.join(baseline_df, "feature_name", "left"))
        store.replace(
            MONTHLY_DRIFT, psi_df.select(*monthly_df.columns, "psi", "drift_status")
        )
        store.append(DRIFT_ENCOUNTERS, new_df.select("encounter_id"))

    return maintain(store, "watch_drift", features_df, update_monthly_drift, every)
