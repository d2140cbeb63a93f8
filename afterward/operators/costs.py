"""Cost-benefit analysis of interventions triggered by risk scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from afterward.functions.arithmetic import safe_divide
from afterward.functions.risk import INTERVENTION_THRESHOLD, is_flagged
from afterward.functions.sql import array_of, exprs, literal
from afterward.operators.evaluation import cumulative_score_counts


@dataclass(frozen=True)
class CostAssumptions:
    """Costs are in whole dollars; ``efficacy`` is the fraction of readmissions that an intervention averts."""

    intervention_cost: int = 200
    readmission_cost: int = 15_200
    efficacy: float = 0.30
    bed_days_per_readmission: float = 4.3
    discharges: int = 10_000


def cost_model(
    scored: DataFrame,
    threshold: float | str = INTERVENTION_THRESHOLD,
    assumptions: CostAssumptions = CostAssumptions(),
) -> DataFrame:
    """Estimate the cost, averted readmissions, savings and ROI of intervening on each model's flagged discharges."""
    flagged = is_flagged(threshold)
    volumes = scored.groupBy("model_name").agg(
        *exprs(
            "count(*) AS scored_encounters",
            f"count_if({flagged}) * {assumptions.discharges}D / count(*) AS flagged",
            f"count_if({flagged} AND label = 1) * {assumptions.discharges}D / count(*) AS true_positives",
        )
    )
    return _with_roi_metrics(volumes, str(assumptions.intervention_cost), assumptions)


def cost_scenarios(
    sweep: DataFrame,
    intervention_costs: Sequence[int] = (100, 200, 400, 800),
    assumptions: CostAssumptions = CostAssumptions(),
) -> DataFrame:
    """Evaluate the cost model for every combination of sweep threshold and intervention cost.

    ``is_best`` marks the threshold with the highest net savings per model and cost. Ties go to the lowest threshold.
    """
    scale = f"{assumptions.discharges}D / (tp + fp + tn + fn)"
    volumes = sweep.selectExpr(
        "model_name",
        f"explode({array_of(intervention_costs)}) AS intervention_cost",
        "threshold",
        f"(tp + fp) * {scale} AS flagged",
        f"tp * {scale} AS true_positives",
    )
    savings_window = "PARTITION BY model_name, intervention_cost ORDER BY round(net_savings, 2) DESC, threshold"
    return _with_roi_metrics(volumes, "intervention_cost", assumptions).selectExpr(
        "*", f"row_number() OVER ({savings_window}) = 1 AS is_best"
    )


def min_cost_threshold(
    scored: DataFrame, assumptions: CostAssumptions = CostAssumptions()
) -> DataFrame:
    """Find the threshold that minimises each model's total cost of false positives and false negatives.

    Every distinct score is a candidate, and ties go to the lowest. A null threshold means no encounter is flagged.
    """

    def build_candidate(threshold: str, tp: str, fp: str) -> str:
        fn = f"(total_positives - {tp})"
        cost = f"{assumptions.intervention_cost} * {fp} + {assumptions.readmission_cost} * {fn}"
        counts = f"{tp} + {fp} AS flagged, {fp} AS fp, {fn} AS fn"
        return f"struct({cost} AS total_cost, {threshold} AS threshold, {counts})"

    infinite_threshold = "double('infinity')"
    score_candidate = build_candidate(
        "risk_score", "running_positives", "running_negatives"
    )
    return (
        cumulative_score_counts(scored)
        .groupBy("model_name")
        .agg(
            *exprs(
                f"min(least({score_candidate}, {build_candidate(infinite_threshold, '0L', '0L')})) AS best"
            )
        )
        .selectExpr(
            "model_name",
            f"nullif(best.threshold, {infinite_threshold}) AS threshold",
            *(f"best.{name}" for name in ("flagged", "fp", "fn", "total_cost")),
        )
    )


def _with_roi_metrics(
    volumes: DataFrame, intervention_cost: str, assumptions: CostAssumptions
) -> DataFrame:
    return volumes.selectExpr(
        "*",
        f"{literal(assumptions.efficacy)} * true_positives AS averted_readmissions",
        f"{intervention_cost} * flagged AS program_cost",
        f"{assumptions.readmission_cost} * averted_readmissions AS gross_savings",
        "gross_savings - program_cost AS net_savings",
        f"{safe_divide('net_savings', 'program_cost', 0.0)} AS roi",
        f"{literal(assumptions.bed_days_per_readmission)} * averted_readmissions AS bed_days_saved",
    )
