"""Survival analysis of readmission by risk tier. Curves and hazard ratios also require ``followup_days`` in ``scored``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from afterward.functions import risk
from afterward.functions.arithmetic import safe_divide, rounded_percent
from afterward.functions.distributions import Z_95
from afterward.functions.sql import exprs

HORIZON_DAYS = 30


def survival_curves(
    scored: DataFrame,
    tier_thresholds: risk.TierThresholds = risk.TierThresholds(),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute Kaplan-Meier curves per model and tier, with one row per day from 0 to the horizon."""
    conditional_survival = f"1 - {safe_divide('events', 'at_risk', 0.0)}"
    factors = f"collect_list({conditional_survival}) OVER (PARTITION BY model_name, risk_tier ORDER BY day_no)"
    return _build_life_table(scored, tier_thresholds, horizon).selectExpr(
        "*",
        f"aggregate({factors}, 1D, (product, factor) -> product * factor) AS survival",
    )


def tier_rate_ratio(
    scored: DataFrame, tier_thresholds: risk.TierThresholds = risk.TierThresholds()
) -> DataFrame:
    """Compute each tier's readmission rate and the high-to-low rate ratio, flooring the denominator at 0.01%."""

    def tier_rate_expr(tier: str) -> str:
        return f"max(IF(risk_tier = '{tier}', readmission_rate_pct, NULL)) OVER (PARTITION BY model_name)"

    low_rate = tier_rate_expr(risk.LOW_RISK)
    return (
        scored.groupBy(
            *exprs(
                "model_name",
                f"{risk.risk_tier('risk_score', tier_thresholds)} AS risk_tier",
            )
        )
        .agg(*exprs("count(*) AS encounters", "sum(label) AS readmissions"))
        .selectExpr(
            "*",
            f"{rounded_percent('readmissions', 'encounters', 2)} AS readmission_rate_pct",
        )
        .selectExpr(
            "*",
            "round(100 - readmission_rate_pct, 2) AS survival_30d_pct",
            f"{tier_rate_expr(risk.HIGH_RISK)} / IF({low_rate} < 0.01D, 0.01D, {low_rate}) AS high_low_rate_ratio",
        )
    )


def tier_hazard_ratio(
    scored: DataFrame,
    tier_thresholds: risk.TierThresholds = risk.TierThresholds(),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Estimate the high-versus-low tier Cox hazard ratio and 95% confidence interval, using Breslow's method for ties.

    The partial likelihood depends only on the daily counts, so each model is fitted from one small array.
    It has a finite maximum only if each tier has an event while the other is still at risk.
    """
    is_high_risk = f"risk_tier = '{risk.HIGH_RISK}'"
    daily_counts = (
        _build_life_table(scored, tier_thresholds, horizon)
        .filter(f"risk_tier != '{risk.MODERATE_RISK}'")
        .groupBy("model_name", "day_no")
        .agg(
            *exprs(
                f"sum(IF({is_high_risk}, at_risk, 0)) AS high",
                f"sum(IF({is_high_risk}, 0, at_risk)) AS low",
                f"sum(IF({is_high_risk}, events, 0)) AS high_events",
                "sum(events) AS events",
            )
        )
    )
    model_stats = daily_counts.groupBy("model_name").agg(
        *exprs(
            "max(high + low) AS n_used",
            "sum(events) AS events",
            "sum(high_events) AS high_events",
            "any(high_events > 0 AND low > 0) AND any(events > high_events AND high > 0) AS solvable",
            "collect_list(struct(high, low, events)) FILTER (WHERE events > 0) AS days",
        )
    )

    def sum_over_events(log_ratio: str, term: str) -> str:
        """Build SQL that sums ``term`` over all events; ``{share}`` is the high tier's fraction of that day's hazard."""
        share = f"(d.high / (d.high + d.low * exp(-{log_ratio})))"
        return f"aggregate(days, 0D, (total, d) -> total + d.events * {term.format(share=share)})"

    # Expected high-tier events increase with the log hazard ratio, so bisection converges on the observed count.
    step_direction = f"signum(high_events - {sum_over_events('guess', '{share}')})"
    log_ratio_expr = f"aggregate(sequence(5, -55, -1), 0D, (guess, power) -> guess + {step_direction} * pow(2, power))"
    ci_margin = (
        f"{Z_95}D / sqrt({sum_over_events('log_ratio', '{share} * (1 - {share})')})"
    )
    return model_stats.selectExpr(
        "*", f"IF(solvable, {log_ratio_expr}, NULL) AS log_ratio"
    ).selectExpr(
        "model_name",
        "n_used",
        "events",
        "exp(log_ratio) AS hazard_ratio",
        f"IF(solvable, exp(log_ratio - {ci_margin}), NULL) AS ci_low",
        f"IF(solvable, exp(log_ratio + {ci_margin}), NULL) AS ci_high",
    )


def _build_life_table(
    scored: DataFrame, tier_thresholds: risk.TierThresholds, horizon: int
) -> DataFrame:
    """Compute at-risk, event and censored counts per model, tier and day, excluding null or negative follow-up."""
    duration_counts = (
        scored.filter("followup_days >= 0")
        .groupBy(
            *exprs(
                "model_name",
                f"{risk.risk_tier('risk_score', tier_thresholds)} AS risk_tier",
                f"least(followup_days, {horizon}) AS duration",
            )
        )
        .agg(
            *exprs(
                "count(*) AS ended",
                f"count_if(label = 1 AND followup_days <= {horizon}) AS returned",
            )
        )
    )
    return (
        duration_counts.selectExpr("*", f"explode(sequence(0, {horizon})) AS day_no")
        .groupBy("model_name", "risk_tier", "day_no")
        .agg(
            *exprs(
                "sum(IF(duration >= day_no, ended, 0)) AS at_risk",
                "sum(IF(duration = day_no, returned, 0)) AS events",
                "sum(IF(duration = day_no, ended - returned, 0)) AS censored",
            )
        )
    )
