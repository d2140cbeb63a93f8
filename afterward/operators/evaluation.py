"""Model performance metrics and decision threshold selection.

``scored`` always has one row per model and encounter, with ``model_name``, ``risk_score`` and ``label``.
All metrics are exact: scores are neither binned nor sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.functions import risk
from afterward.functions.arithmetic import safe_divide, rounded_ratio
from afterward.functions.sql import array_of, exprs, case_when, literal
from afterward.operators.cleaning import select_fields
from afterward.operators.joins import join_large
from afterward.operators.ordering import deduplicate_by_key, with_running_totals

CANDIDATE_THRESHOLDS = tuple(percent / 100 for percent in range(5, 61))
MIN_CLINICAL_SENSITIVITY = 0.65

# Numerator and denominator of each confusion matrix metric.
_METRICS = {
    "sensitivity": ("tp", "tp + fn"),
    "specificity": ("tn", "tn + fp"),
    "ppv": ("tp", "tp + fp"),
    "npv": ("tn", "tn + fn"),
    "f1_score": ("2 * tp", "2 * tp + fp + fn"),
}


def get_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the logged scores in [0, 1], deduplicated by encounter and model."""
    return deduplicate_by_key(
        score_log.filter("risk_score >= 0 AND risk_score <= 1"),
        "encounter_id",
        "model_name",
    )


def join_scores_to_encounters(
    score_log: DataFrame, encounters: DataFrame, *fields: str
) -> DataFrame:
    """Inner join valid scores to cohort encounters, adding each encounter's ``label`` and the given fields."""
    outcomes = select_fields(encounters, "encounter_id", "label", *fields)
    return join_large(get_valid_scores(score_log), outcomes, "encounter_id", "inner")


def with_decisions(
    scores: DataFrame,
    clinical_threshold: float = risk.TUNED_THRESHOLD,
    tier_thresholds: risk.TierThresholds = risk.TierThresholds(),
) -> DataFrame:
    """Add the risk tier and the intervention flags at the clinical and default thresholds."""
    return scores.selectExpr(
        "*",
        f"{risk.risk_tier('risk_score', tier_thresholds)} AS risk_tier",
        f"{literal(clinical_threshold)} AS clinical_threshold",
        f"risk_score >= {literal(clinical_threshold)} AS flagged_clinical",
        f"risk_score >= {literal(risk.DEFAULT_THRESHOLD)} AS flagged_default",
    )


def score_counts(scored: DataFrame) -> DataFrame:
    """Count ``positives`` and ``negatives`` per model and distinct score."""
    return scored.groupBy("model_name", "risk_score").agg(
        *exprs("sum(label) AS positives", "sum(1 - label) AS negatives")
    )


def cumulative_score_counts(scored: DataFrame) -> DataFrame:
    """Return ``score_counts`` with per-model totals and running totals in descending score order."""
    return with_running_totals(
        score_counts(scored),
        ["model_name"],
        [F.desc("risk_score")],
        ["positives", "negatives"],
    )


def compute_model_metrics(scored: DataFrame) -> DataFrame:
    """Compute ROC-AUC (ties count as 0.5), uninterpolated average precision and Brier score per model."""
    negatives_ranked_below = "total_negatives - running_negatives + negatives / 2D"
    precision = "(running_positives / (running_positives + running_negatives))"
    squared_error = (
        "positives * pow(1 - risk_score, 2) + negatives * pow(risk_score, 2)"
    )
    return (
        cumulative_score_counts(scored)
        .groupBy("model_name")
        .agg(
            *exprs(
                "sum(positives + negatives) AS scored_encounters",
                "sum(positives) AS positives",
                f"{safe_divide(f'sum(positives * ({negatives_ranked_below}))', 'double(sum(positives)) * sum(negatives)')} AS roc_auc",
                f"{safe_divide(f'sum(positives * {precision})', 'sum(positives)')} AS average_precision",
                f"sum({squared_error}) / sum(positives + negatives) AS brier_score",
            )
        )
    )


def compute_roc_pr_curves(scored: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return cumulative_score_counts(scored).selectExpr(
        "model_name",
        "risk_score AS threshold",
        "running_positives AS tp",
        "running_negatives AS fp",
        f"{safe_divide('running_positives', 'total_positives', 0.0)} AS sensitivity",
        f"{safe_divide('running_negatives', 'total_negatives', 0.0)} AS false_positive_rate",
        "running_positives / (running_positives + running_negatives) AS ppv",
    )


def threshold_sweep(
    scored: DataFrame, thresholds: Sequence[float] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Compute confusion counts, clinical metrics and decision-curve net benefit at each threshold.

    Rows are pre-aggregated by how many thresholds they meet, so only a few counts are exploded per threshold.
    """
    thresholds = sorted(set(map(float, thresholds)))
    num_thresholds_met = case_when(
        (
            (f"risk_score < {literal(threshold)}", i)
            for i, threshold in enumerate(thresholds)
        ),
        len(thresholds),
    )
    confusion_counts = (
        scored.groupBy(*exprs("model_name", f"{num_thresholds_met} AS reached"))
        .agg(*exprs("sum(label) AS positives", "sum(1 - label) AS negatives"))
        .selectExpr("*", f"posexplode({array_of(thresholds)}) AS (below, threshold)")
        .groupBy("model_name", "threshold")
        .agg(
            *exprs(
                "sum(IF(reached > below, positives, 0)) AS tp",
                "sum(IF(reached > below, negatives, 0)) AS fp",
                "sum(IF(reached > below, 0, negatives)) AS tn",
                "sum(IF(reached > below, 0, positives)) AS fn",
            )
        )
    )
    fp_weight = "IF(threshold < 1, threshold / (1 - threshold), 1)"
    return confusion_counts.selectExpr(
        "*",
        *(
            f"{safe_divide(*operands, 0.0)} AS {name}"
            for name, operands in _METRICS.items()
        ),
        f"(tp - fp * {fp_weight}) / (tp + fp + tn + fn) AS net_benefit",
    )


def select_operating_thresholds(
    sweep: DataFrame, min_sensitivity: float = MIN_CLINICAL_SENSITIVITY
) -> DataFrame:
    """Select each model's 'default', 'best_f1' and 'clinical' thresholds from a sweep that includes the default.

    The clinical rule maximises specificity subject to ``min_sensitivity``. Metrics are compared at four
    decimal places, ties resolve to the lowest threshold, and a rule without candidates falls back
    to the default.
    """
    metric_names = ("sensitivity", "specificity", "ppv", "f1_score")
    rounded_metrics = ", ".join(
        f"coalesce({rounded_ratio(*_METRICS[name], 4)}, 0D) AS {name}"
        for name in metric_names
    )
    # Each rule maps to a candidate filter and the objective to maximise.
    rules = {
        "default": (f"point.threshold = {literal(risk.DEFAULT_THRESHOLD)}", "0"),
        "best_f1": ("point.f1_score > 0", "point.f1_score"),
        "clinical": (
            f"point.sensitivity >= {literal(min_sensitivity)}",
            "point.specificity",
        ),
    }
    best_point_exprs = (
        f"max_by(point, struct({objective}, -point.threshold)) FILTER (WHERE {condition}) AS {rule}_point"
        for rule, (condition, objective) in rules.items()
    )
    points = sweep.selectExpr(
        "model_name", f"struct(threshold, {rounded_metrics}) AS point"
    )
    best_points = points.groupBy("model_name").agg(*exprs(*best_point_exprs))
    stack_args = ", ".join(
        f"'{rule}', {rule}_point IS NULL, coalesce({rule}_point, default_point)"
        for rule in rules
    )
    return best_points.selectExpr(
        "model_name",
        f"stack({len(rules)}, {stack_args}) AS (rule_name, fallback, point)",
    ).selectExpr(
        "model_name",
        "rule_name",
        "point.threshold",
        "fallback",
        *(f"point.{name}" for name in metric_names),
    )


def select_clinical_thresholds(scored: DataFrame) -> DataFrame:
    """Return each model's ``threshold`` under the clinical rule."""
    return (
        select_operating_thresholds(threshold_sweep(scored))
        .filter("rule_name = 'clinical'")
        .select("model_name", "threshold")
    )


def monthly_score_quantiles(
    score_log: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of valid scores per model and month, with relative rank error at most 1/10,000."""
    quantiles = f"percentile_approx(risk_score, {array_of(percentile / 100 for percentile in percentiles)}, 10000)"
    return (
        get_valid_scores(score_log)
        .groupBy(*exprs("model_name", "trunc(date(scored_at), 'month') AS month_start"))
        .agg(*exprs("count(*) AS scores", f"{quantiles} AS quantiles"))
        .selectExpr(
            "model_name",
            "month_start",
            "scores",
            *(
                f"quantiles[{i}] AS p{percentile}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
