WITH candidates AS (
    SELECT model_name, threshold, unnest(['default', 'best_f1', 'clinical']) AS rule_name,
        round(10000 * tp / greatest(tp + fn, 1)) / 10000 AS sensitivity,
        round(10000 * tn / greatest(tn + fp, 1)) / 10000 AS specificity,
        round(10000 * tp / greatest(tp + fp, 1)) / 10000 AS ppv,
        round(20000 * tp / greatest(2 * tp + fp + fn, 1)) / 10000 AS f1_score
    FROM confusion
), assessed AS (
    SELECT *, CASE
        WHEN rule_name = 'default' AND threshold = 0.5 THEN 1
        WHEN rule_name = 'best_f1' AND f1_score > 0 THEN f1_score
        WHEN rule_name = 'clinical' AND sensitivity >= 0.65 THEN specificity
    END AS merit
    FROM candidates
)
SELECT DISTINCT ON (model_name, rule_name) model_name, rule_name, threshold, merit IS NULL AS fallback, sensitivity,
    specificity, ppv, f1_score
FROM assessed WHERE merit IS NOT NULL OR threshold = 0.5
ORDER BY merit DESC NULLS LAST, threshold
