SELECT DISTINCT ON (model_name) *, 200 * fp + 15200 * fn AS total_cost
FROM (
    SELECT model_name, risk_score AS threshold, tp + fp AS flagged, fp, all_hits - tp AS fn FROM curve
    UNION SELECT model_name, NULL, 0, 0, all_hits FROM curve
)
ORDER BY total_cost, threshold NULLS LAST
