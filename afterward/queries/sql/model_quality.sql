SELECT model_name, count(*) AS scored_encounters, count(*) FILTER (label = 1) AS positives,
    (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * (count(*) - positives), 0)
        AS roc_auc,
    avg(ppv) FILTER (label = 1) AS average_precision, avg((risk_score - label) ^ 2) AS brier_score
FROM (
    SELECT model_name, risk_score, label, avg(label) OVER (PARTITION BY model_name ORDER BY risk_score DESC) AS ppv,
        rank() OVER (PARTITION BY model_name ORDER BY risk_score)
            + (count(*) OVER (PARTITION BY model_name, risk_score) - 1) / 2 AS mid_rank
    FROM scored
)
GROUP BY model_name
