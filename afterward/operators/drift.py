"""Feature and score drift detection using the population stability index (PSI) and Kolmogorov-Smirnov tests.

Both take long-format rows with a series key (a feature or a model), ``is_baseline`` and a ``value``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from afterward.functions.distributions import kolmogorov_tail
from afterward.functions.sql import any_of, exprs, case_when, unpivot
from afterward.operators.joins import join_summary
from afterward.operators.ordering import with_row_number, with_running_totals
from afterward.runtime import create_local_df, materialize

MONITORED_FEATURES = (
    "time_in_hospital",
    "num_medications",
    "number_inpatient",
    "num_lab_procedures",
)
BINS = 10
# The minimum PSI for each drift status.
PSI_THRESHOLDS = {"SIGNIFICANT_DRIFT": 0.25, "MODERATE_SHIFT": 0.10, "STABLE": 0.0}


def drift_status_expr(psi: str) -> str:
    return case_when(
        (f"{psi} >= {threshold}D", status)
        for status, threshold in PSI_THRESHOLDS.items()
    )


def split_baseline_and_current(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each group's first quartile of rows, marked ``is_baseline``, and all rows after its third quartile.

    ``order_cols`` must start with a timestamp. Daily row counts assign whole days to a quartile, so only the rows
    of the two days that span a cutoff need sorting.
    """
    dated = materialize(df.selectExpr("*", f"date({order_cols[0]}) AS _day"))
    day_keys = [*group_cols, "_day"]
    group_window = Window.partitionBy(*group_cols)
    daily_counts = dated.groupBy(*day_keys).agg(F.count("*").alias("_rows"))
    daily_counts = daily_counts.select(
        "*",
        (F.sum("_rows").over(group_window.orderBy("_day")) - F.col("_rows")).alias(
            "_earlier"
        ),
        F.shiftright(F.sum("_rows").over(group_window), 2).alias("_quarter"),
    )
    joined = join_summary(dated, daily_counts, day_keys)
    spans_cutoff = any_of(
        f"_earlier < {cutoff} AND {cutoff} < _earlier + _rows"
        for cutoff in ("_quarter", "3 * _quarter")
    )
    numbered = with_row_number(joined.filter(spans_cutoff), day_keys, order_cols).drop(
        "group_size"
    )
    return (
        numbered.unionByName(
            joined.filter(f"NOT {spans_cutoff}").selectExpr("*", "1L AS position")
        )
        .selectExpr("*", "_earlier + position <= _quarter AS is_baseline")
        .filter("is_baseline OR _earlier + position > 3 * _quarter")
        .select(*df.columns, "is_baseline")
    )


def unpivot_features(
    encounters: DataFrame, *id_exprs: str, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Unpivot to one row per encounter and feature, with ``id_exprs`` followed by ``feature_name, value``."""
    values = {name: f"double({name})" for name in features}
    return encounters.selectExpr(*id_exprs, unpivot(values, "feature_name", "value"))


def build_feature_batches(
    encounters: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Return the feature values of the earliest and latest 25% of discharges that have a timestamp."""
    order_cols = ("discharged_at", "encounter_id")
    dated = encounters.filter("discharged_at IS NOT NULL").selectExpr(
        *order_cols, *features
    )
    return unpivot_features(
        split_baseline_and_current(dated, [], order_cols),
        "is_baseline",
        features=features,
    )


def compute_feature_psi(
    encounters: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Compute each feature's PSI between the earliest and latest 25% of discharges."""
    return include_missing_features(
        compute_psi(build_feature_batches(encounters, features), "feature_name"),
        features,
    )


def run_feature_ks_tests(
    encounters: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on each feature between the earliest and latest 25% of discharges."""
    return include_missing_features(
        run_ks_tests(build_feature_batches(encounters, features), "feature_name"),
        features,
    )


def compute_score_psi(scored: DataFrame) -> DataFrame:
    """Compute the PSI between each model's earliest and latest 25% of predictions."""
    order_cols = ("scored_at", "encounter_id")
    values = scored.selectExpr("model_name", *order_cols, "risk_score AS value")
    return compute_psi(
        split_baseline_and_current(values, ["model_name"], order_cols), "model_name"
    )


def compute_psi(batches: DataFrame, key: str, bins: int = BINS) -> DataFrame:
    """Compute the batch sizes, PSI and drift status of each series."""
    histograms = compute_histograms(
        batches,
        compute_bin_ranges(batches.filter("is_baseline"), key),
        key,
        "is_baseline",
        bins=bins,
    )
    paired_histograms = histograms.groupBy(key).agg(
        *exprs(
            "sum(IF(is_baseline, size, 0)) AS baseline_count",
            "sum(IF(is_baseline, 0, size)) AS current_count",
            "max(bins) FILTER (WHERE is_baseline) AS baseline_bins",
            "max(bins) FILTER (WHERE NOT is_baseline) AS current_bins",
        )
    )
    return with_psi(paired_histograms).drop("baseline_bins", "current_bins")


def compute_bin_ranges(baseline: DataFrame, key: str) -> DataFrame:
    """Compute each series' ``low`` and ``high`` histogram bounds; a constant series gets a range of width 1."""
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    return baseline.groupBy(key).agg(
        *exprs(f"min(value) - {padding} AS low", f"max(value) + {padding} AS high")
    )


def compute_histograms(
    values: DataFrame, ranges: DataFrame, key: str, *batch_cols: str, bins: int = BINS
) -> DataFrame:
    """Compute the ``size`` and the counts in equal-width ``bins`` for each series and batch.

    Values outside the range count towards the size but fall in no bin.
    """
    bin_cases = [
        (f"value >= low + {i} * ((high - low) / {bins})", i)
        for i in reversed(range(bins))
    ]
    counts = ", ".join(f"count_if(bin = {i})" for i in range(bins))
    return (
        join_summary(values, ranges.select(key, "low", "high"), [key])
        .selectExpr(
            key,
            *batch_cols,
            "value",
            f"IF(value <= high, {case_when(bin_cases)}, NULL) AS bin",
        )
        .groupBy(key, *batch_cols)
        .agg(*exprs("count(value) AS size", f"array({counts}) AS bins"))
    )


def with_psi(paired_histograms: DataFrame) -> DataFrame:
    """Add ``psi`` and ``drift_status`` to rows with the bins and count of a ``baseline_`` and a ``current_`` batch.

    Empty bins are given a count of 1 to keep the logarithm finite.
    """
    actual = "(greatest(now, 1) / current_count)"
    expected = "(greatest(before, 1) / baseline_count)"
    terms = f"zip_with(current_bins, baseline_bins, (now, before) -> ({actual} - {expected}) * ln({actual} / {expected}))"
    psi = f"aggregate({terms}, 0D, (total, term) -> total + term)"
    psi_df = paired_histograms.selectExpr(
        "*", f"IF(baseline_count > 0 AND current_count > 0, {psi}, NULL) AS psi"
    )
    return psi_df.selectExpr("*", f"{drift_status_expr('psi')} AS drift_status")


def run_ks_tests(batches: DataFrame, key: str) -> DataFrame:
    """Compute each series' two-sample Kolmogorov-Smirnov statistic and its asymptotic p-value."""
    counts = (
        batches.filter("value IS NOT NULL")
        .groupBy(key, "value")
        .agg(
            *exprs(
                "count_if(is_baseline) AS baseline",
                "count_if(NOT is_baseline) AS current",
            )
        )
    )
    cdf_diff = "try_divide(running_baseline, total_baseline) - try_divide(running_current, total_current)"
    scaled_statistic = "(ks_statistic * sqrt(double(baseline_count) * current_count / (baseline_count + current_count)))"
    return (
        with_running_totals(counts, [key], ["value"], ["baseline", "current"])
        .groupBy(key)
        .agg(
            *exprs(
                "sum(baseline) AS baseline_count",
                "sum(current) AS current_count",
                f"max(abs({cdf_diff})) AS ks_statistic",
            )
        )
        .selectExpr("*", f"{kolmogorov_tail(scaled_statistic)} AS p_value")
    )


def include_missing_features(
    results: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Add a row with zero counts for each feature missing from the results."""
    names = create_local_df(results.sparkSession, zip(features), "feature_name string")
    return names.join(results, "feature_name", "left").fillna(
        0, ["baseline_count", "current_count"]
    )
