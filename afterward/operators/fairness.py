"""Model fairness metrics across demographic groups. ``threshold`` is either a number or a column name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from afterward.functions.arithmetic import safe_divide
from afterward.functions.risk import INTERVENTION_THRESHOLD, is_flagged
from afterward.functions.sql import exprs, unpivot
from afterward.runtime import materialize

# Maps each audited attribute to its column in the scored data.
PROTECTED_ATTRIBUTES = {
    "race": "race_clean",
    "gender": "gender_clean",
    "age_group": "age_group",
}
MIN_GROUP_SIZE = 50


def fairness_audit(
    scored: DataFrame,
    threshold: float | str = INTERVENTION_THRESHOLD,
    attributes: Mapping[str, str] = PROTECTED_ATTRIBUTES,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute each group's selection rate, TPR, FPR and disparate impact relative to the overall population."""
    return _compute_group_rates(scored, threshold, attributes, min_group_size).select(
        "model_name",
        "attribute",
        "group_value",
        "sample_size",
        "selection_rate",
        "tpr",
        "fpr",
        "disparate_impact",
    )


def fairness_gaps(
    scored: DataFrame,
    threshold: float | str = INTERVENTION_THRESHOLD,
    attributes: Mapping[str, str] = PROTECTED_ATTRIBUTES,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute the largest gaps between groups and check the four-fifths rule, per model and attribute."""
    # Compare integers to avoid rounding error, so a disparate impact of exactly 4/5 or 5/4 passes.
    violates_four_fifths = "5 * observed < 4 * expected OR 4 * observed > 5 * expected"
    return (
        _compute_group_rates(scored, threshold, attributes, min_group_size)
        .groupBy("model_name", "attribute")
        .agg(
            *exprs(
                "count(*) AS group_count",
                "max(selection_rate) - min(selection_rate) AS parity_gap",
                "max(tpr) - min(tpr) AS opportunity_gap",
                "max(fpr) - min(fpr) AS fpr_gap",
                "min(disparate_impact) AS min_impact",
                "max(disparate_impact) AS max_impact",
                f"count_if({violates_four_fifths}) AS groups_outside",
            )
        )
        .selectExpr("*", "groups_outside = 0 AS passes_four_fifths")
    )


def _compute_group_rates(
    scored: DataFrame,
    threshold: float | str,
    attributes: Mapping[str, str],
    min_group_size: int,
) -> DataFrame:
    group_counts = materialize(
        scored.selectExpr(
            "model_name",
            "label",
            f"int({is_flagged(threshold)}) AS selected",
            unpivot(attributes, "attribute", "group_value"),
        )
        .groupBy("model_name", "attribute", "group_value")
        .agg(
            *exprs(
                "count(*) AS sample_size",
                "sum(label) AS positives",
                "sum(selected) AS flagged",
                "sum(selected * label) AS caught",
            )
        )
    )
    overall_counts = group_counts.groupBy("model_name", "attribute").agg(
        *exprs("sum(sample_size) AS all_rows", "sum(flagged) AS all_flagged")
    )
    return (
        group_counts.filter(
            f"group_value IS NOT NULL AND sample_size >= {min_group_size}"
        )
        .join(overall_counts, ["model_name", "attribute"])
        .selectExpr(
            "*",
            "flagged / sample_size AS selection_rate",
            f"{safe_divide('caught', 'positives', 0.0)} AS tpr",
            f"{safe_divide('flagged - caught', 'sample_size - positives', 0.0)} AS fpr",
            "CAST(flagged AS DECIMAL(16)) * all_rows AS observed",
            "CAST(sample_size AS DECIMAL(16)) * all_flagged AS expected",
            f"{safe_divide('observed', 'expected', 1.0)} AS disparate_impact",
        )
    )
