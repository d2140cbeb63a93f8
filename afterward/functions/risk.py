"""Risk tiers, decision thresholds and rule-based scores."""

from __future__ import annotations

from dataclasses import dataclass

from afterward.functions.sql import case_when, literal, sum_of

HIGH_RISK = "High Risk"
CLINICAL_ALERT = "Clinical Alert"
MODERATE_RISK = "Moderate Risk"
LOW_RISK = "Low Risk"

DEFAULT_THRESHOLD = 0.5
# Threshold for logged scores, which do not record their own.
TUNED_THRESHOLD = 0.47
# Minimum score that triggers a care team intervention. Used by audits and checklists.
INTERVENTION_THRESHOLD = 0.18

# Directory score parameters, in thousandths: base score, per-unit feature weights, cap and tier thresholds.
BASE_POINTS = 80
RULE_POINTS = {
    "number_inpatient": 50,
    "number_emergency": 15,
    "time_in_hospital": 10,
    "num_medications": 2,
}
MAX_POINTS = 950
DIRECTORY_TIER_THRESHOLDS = {HIGH_RISK: 500, CLINICAL_ALERT: 180, MODERATE_RISK: 100}
DIRECTORY_TIERS = (*DIRECTORY_TIER_THRESHOLDS, LOW_RISK)

# Inclusion filter and display score for the care team worklist.
WORKLIST_CONDITION = (
    "number_inpatient >= 2 OR (number_inpatient >= 1 AND time_in_hospital >= 5)"
)
WORKLIST_SCORE = "(24 + 5L * number_inpatient + time_in_hospital) / 100D"


@dataclass(frozen=True)
class TierThresholds:
    """Minimum scores for the moderate and high risk tiers."""

    moderate: float = 0.10
    high: float = INTERVENTION_THRESHOLD

    def moved_to(self, high: float) -> TierThresholds:
        """Rescale the thresholds to a new ``high``, preserving their odds ratio because class weights multiply odds."""
        odds_ratio = self.moderate / (1 - self.moderate) * (1 - self.high) / self.high
        return TierThresholds(odds_ratio * high / (1 - high + odds_ratio * high), high)


def is_flagged(threshold: float | str) -> str:
    """Check whether ``risk_score`` is at least the threshold, given as a constant or a column name."""
    return f"risk_score >= {threshold if isinstance(threshold, str) else literal(threshold)}"


def risk_tier(score: str, thresholds: TierThresholds = TierThresholds()) -> str:
    min_scores = {HIGH_RISK: thresholds.high, MODERATE_RISK: thresholds.moderate}
    return case_when(
        (
            (f"{score} >= {literal(cutoff)}", tier)
            for tier, cutoff in min_scores.items()
        ),
        LOW_RISK,
    )


def directory_points() -> str:
    """Compute the directory score in integer thousandths to keep tier boundaries exact."""
    weighted_sum = sum_of(
        f"{points}L * coalesce({feature}, 0)" for feature, points in RULE_POINTS.items()
    )
    return f"least({BASE_POINTS} + {weighted_sum}, {MAX_POINTS})"


def directory_tier(points: str) -> str:
    return case_when(
        (
            (f"{points} >= {cutoff}", tier)
            for tier, cutoff in DIRECTORY_TIER_THRESHOLDS.items()
        ),
        LOW_RISK,
    )
