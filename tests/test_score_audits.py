"""Tests for calibration, hazard ratios and estimates against brute-force references, plus audit edge cases."""

from __future__ import annotations

import numpy as np
import pytest

from afterward.operators import calibration, costs, evaluation, fairness, survival
from afterward.queries import audits, population, scores
from afterward.runtime import create_local_df
from tests.comparison import sql_to_pandas

SCORED_SCHEMA = "model_name string, risk_score double, label int"


def test_calibration_matches_max_min_formula(sliced_spark, awkward_dir):
    calibrated_pdf = scores.isotonic_calibration(sliced_spark, awkward_dir).toPandas()
    assert len(calibrated_pdf) == len(
        sql_to_pandas("SELECT 1 FROM scored", awkward_dir)
    )
    for _, group in calibrated_pdf.groupby("model_name"):
        points = group.groupby("risk_score").label.agg(["sum", "size"])
        cum_pos, cum_n = (np.append(0, points[name].cumsum()) for name in points)
        fitted = [
            max(
                (
                    (cum_pos[i + 1 :] - cum_pos[start])
                    / (cum_n[i + 1 :] - cum_n[start])
                ).min()
                for start in range(i + 1)
            )
            for i in range(len(points))
        ]
        assert list(group.calibrated_score) == list(
            group.risk_score.map(dict(zip(points.index, fitted, strict=True)))
        )


def test_calibration_handles_unseen_scores(spark):
    train_df = create_local_df(
        spark,
        [("m", 0.2, 0), ("m", 0.4, 1), ("m", 0.6, 0), ("m", 0.8, 1)],
        SCORED_SCHEMA,
    )
    steps = calibration.fit_isotonic(train_df)
    unseen_df = create_local_df(
        spark,
        [
            ("m", 0.0, 0),
            ("m", 0.39, 0),
            ("m", 0.7, 0),
            ("m", 1.0, 0),
            ("other", 0.5, 0),
        ],
        SCORED_SCHEMA,
    )
    calibrated_df = calibration.apply_calibration(unseen_df, steps).select(
        "risk_score", "calibrated_score"
    )
    assert dict(calibrated_df.collect()) == {
        0.0: 0.0,
        0.39: 0.0,
        0.7: 0.5,
        1.0: 1.0,
        0.5: None,
    }


def test_hazard_ratio_maximises_partial_likelihood(spark, awkward_dir):
    fits = {
        row.model_name: row
        for row in audits.tier_hazard_model(spark, awkward_dir).collect()
    }
    survival_pdf = sql_to_pandas(
        """SELECT model_name, least(followup_days, 30) AS days, label = 1 AND followup_days <= 30 AS event,
        (risk_score >= 0.18)::INT AS high FROM scored WHERE followup_days >= 0 AND risk_tier <> 'Moderate Risk'""",
        awkward_dir,
    )
    assert {name: fit[1:3] for name, fit in fits.items()} == {
        name: (len(group), group.event.sum())
        for name, group in survival_pdf.groupby("model_name")
    }
    assert fits["flat"][3:] == (None, None, None)
    for name in ("live", "tied"):
        fit, group = fits[name], survival_pdf[survival_pdf.model_name == name]
        risk_sets = (group.high[group.days >= day] for day in group.days[group.event])
        high_risk_shares = np.array(
            [
                np.average(is_high, weights=fit.hazard_ratio**is_high)
                for is_high in risk_sets
            ]
        )
        ci_factor = np.exp(
            1.959964 / np.sqrt(high_risk_shares @ (1 - high_risk_shares))
        )
        assert high_risk_shares.sum() == pytest.approx(
            group.high[group.event].sum(), rel=1e-12
        )
        assert (fit.ci_low, fit.ci_high) == pytest.approx(
            (fit.hazard_ratio / ci_factor, fit.hazard_ratio * ci_factor)
        )


def test_hazard_ratio_is_null_when_tiers_are_completely_separated(spark):
    df = create_local_df(
        spark,
        [("m", 0.9, 1, 2), ("m", 0.01, 1, 5)],
        f"{SCORED_SCHEMA}, followup_days int",
    )
    assert survival.tier_hazard_ratio(df).collect() == [("m", 2, 2, None, None, None)]


def test_approx_patient_counts_are_within_five_percent(spark, medium_dir):
    exact_counts_pdf = sql_to_pandas(
        """SELECT department, period, count(*), count(DISTINCT patient_nbr) FROM (
            SELECT if(medical_specialty_clean = 'Missing_or_Unknown', 'General Inpatient', medical_specialty)
                    AS department,
                unnest([coalesce(year(discharged_at)::VARCHAR, 'unknown'), 'all']) AS period, patient_nbr FROM cohort
        ) GROUP BY ALL""",
        medium_dir,
    )
    assert {
        row[:2]: row[2:]
        for row in population.approx_patient_counts(spark, medium_dir).collect()
    } == {
        (department, period): (
            encounter_count,
            pytest.approx(patient_count, rel=0.05, abs=2),
        )
        for department, period, encounter_count, patient_count in exact_counts_pdf.itertuples(
            index=False
        )
    }


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, awkward_dir):
    logged_scores = (
        sql_to_pandas(
            """SELECT model_name, date_trunc('month', scored_at)::DATE AS month, list_sort(list(risk_score)) AS scores
        FROM (SELECT DISTINCT * FROM score_log) WHERE risk_score BETWEEN 0 AND 1 GROUP BY ALL""",
            awkward_dir,
        )
        .set_index(["model_name", "month"])
        .scores.to_dict()
    )
    result = scores.approx_score_quantiles(spark, awkward_dir).collect()
    assert {row[:2]: row.scores for row in result} == {
        key: len(values) for key, values in logged_scores.items()
    }
    for row in result:
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = [
                rank
                for rank, value in enumerate(logged_scores[row[:2]], 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * row.scores) for rank in ranks)
                <= 0.001 * row.scores + 1
            )


def test_net_benefit_is_finite_at_threshold_one(spark):
    sweep_df = evaluation.threshold_sweep(
        create_local_df(spark, [("m", 1.0, 0), ("m", 0.3, 1)], SCORED_SCHEMA), [1, 0.3]
    )
    net_benefits = dict(sweep_df.select("threshold", "net_benefit").collect())
    assert net_benefits == pytest.approx({1.0: -0.5, 0.3: 0.5 - 0.5 * 3 / 7})


def test_min_cost_threshold_flags_no_rows_only_when_strictly_cheaper(spark):
    rows = [
        (name, 0.5, label)
        for name, negatives in (("tie", 76), ("nobody", 77))
        for label in [1] + [0] * negatives
    ]
    assert sorted(
        costs.min_cost_threshold(create_local_df(spark, rows, SCORED_SCHEMA)).collect()
    ) == [
        ("nobody", None, 0, 0, 1, 15_200),
        ("tie", 0.5, 77, 76, 0, 15_200),
    ]


def test_impact_ratio_of_exactly_four_fifths_passes(spark):
    flagged_counts = {"a": 14, "b": 21}
    rows = [
        ("m", float(i < flagged_counts[ward]), 0, ward)
        for ward in flagged_counts
        for i in range(50)
    ]
    scored_df = create_local_df(spark, rows, f"{SCORED_SCHEMA}, ward string")
    gaps = fairness.fairness_gaps(scored_df, attributes={"ward": "ward"}).first()
    assert (gaps.min_impact, gaps.passes_four_fifths) == (0.8, True)


@pytest.mark.parametrize(
    "query",
    [
        audits.audit_sample,
        audits.tier_hazard_model,
        population.approx_patient_counts,
        scores.approx_score_quantiles,
        scores.isotonic_calibration,
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
