WITH figures AS (
    SELECT *,
        (SELECT max(high_low_rate_ratio) FROM tier_rates t WHERE t.model_name = c.model_name) AS high_low_rate_ratio,
        (SELECT min(disparate_impact) FROM fairness f WHERE f.model_name = c.model_name) AS min_disparate_impact,
        (SELECT psi FROM stability WHERE kind = 'model' AND batch = 'current' AND series = c.model_name) AS score_psi,
        (SELECT max(psi) FROM stability WHERE kind = 'feature' AND batch = 'current') AS max_feature_psi
    FROM costs c
)
SELECT model_name, scored_encounters, high_low_rate_ratio, min_disparate_impact, score_psi, max_feature_psi,
    CASE
        WHEN greatest(score_psi, max_feature_psi) < 0.10 THEN 'STABLE'
        WHEN greatest(score_psi, max_feature_psi) < 0.25 THEN 'MODERATE_SHIFT'
        WHEN greatest(score_psi, max_feature_psi) >= 0.25 THEN 'SIGNIFICANT_DRIFT'
    END AS overall_stability, net_savings, roi
FROM figures
