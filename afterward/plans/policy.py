"""Evaluate an intervention policy: the fairness, costs and savings of flagging encounters at a risk threshold."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.functions.sql import exprs, literal
from afterward.operators import costs, fairness
from afterward.operators.costs import CostAssumptions
from afterward.operators.evaluation import select_clinical_thresholds
from afterward.operators.joins import broadcast_if_small
from afterward.plans.sections import save_sections
from afterward.runtime import run_concurrently
from afterward.sources.store import Store

FAIRNESS_REPORT = "fairness_report"
COST_REPORT = "cost_report"


def write_policy_reports(
    store: Store,
    scored_df: DataFrame,
    threshold: float | None = None,
    assumptions: CostAssumptions = CostAssumptions(),
) -> None:
    """Write the fairness and cost reports. If ``threshold`` is None, evaluate each model at its own tuned threshold.

    Every row records the threshold and cost assumptions used to compute it. ``scored_df`` must include the
    protected attributes and is read several times, so materialise it first.
    """
    if threshold is None:
        thresholds_df = select_clinical_thresholds(scored_df)
    else:
        thresholds_df = (
            scored_df.select("model_name")
            .distinct()
            .withColumn("threshold", F.lit(float(threshold)))
        )
    assumption_exprs = (
        f"{literal(float(value))} AS {name}"
        for name, value in asdict(assumptions).items()
    )
    settings_df = broadcast_if_small(thresholds_df.selectExpr("*", *assumption_exprs))
    joined_df = scored_df.join(settings_df, "model_name")

    def save(name: str, **sections: DataFrame) -> None:
        save_sections(
            store,
            name,
            {
                title: df.join(settings_df, "model_name")
                for title, df in sections.items()
            },
        )

    def save_fairness() -> None:
        groups = fairness.fairness_audit(joined_df, "threshold")
        gaps = fairness.fairness_gaps(joined_df, "threshold")
        save(FAIRNESS_REPORT, groups=groups, gaps=gaps)

    def save_costs() -> None:
        save(COST_REPORT, savings=costs.cost_model(joined_df, "threshold", assumptions))

    with store.transaction():
        run_concurrently(store.spark, [save_fairness, save_costs])


def summarise_policy_reports(store: Store) -> DataFrame:
    """Summarise the saved reports per model: settings, minimum disparate impacts, maximum opportunity gap and savings."""
    attributes = {
        "race_min_impact": "race",
        "gender_min_impact": "gender",
        "age_min_impact": "age_group",
    }
    agg_exprs = exprs(
        *(
            f"min(min_impact) FILTER (WHERE attribute = '{attribute}') AS {name}"
            for name, attribute in attributes.items()
        ),
        "max(opportunity_gap) AS max_opportunity_gap",
        "sum(groups_outside) AS groups_outside",
    )
    fairness_df = store.read(FAIRNESS_REPORT).groupBy("model_name").agg(*agg_exprs)
    return (
        store.read(COST_REPORT)
        .join(fairness_df, "model_name", "left")
        .selectExpr(
            "model_name",
            "scored_encounters",
            "threshold",
            "intervention_cost",
            "readmission_cost",
            "efficacy",
            *attributes,
            "max_opportunity_gap",
            "coalesce(groups_outside, 0) AS groups_outside",
            "flagged",
            "averted_readmissions",
            "net_savings",
            "roi",
        )
    )
