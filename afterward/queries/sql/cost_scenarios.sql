SELECT *, row_number() OVER (
    PARTITION BY model_name, intervention_cost ORDER BY round(net_savings, 2) DESC, threshold
) = 1 AS is_best
FROM (
    SELECT model_name, intervention_cost, threshold, (tp + fp) * 10000 / n AS flagged, tp * 10000 / n AS true_positives,
        0.3 * true_positives AS averted_readmissions, intervention_cost * flagged AS program_cost,
        15200 * averted_readmissions AS gross_savings, gross_savings - program_cost AS net_savings,
        if(flagged = 0, 0, net_savings / program_cost) AS roi, 4.3 * averted_readmissions AS bed_days_saved
    FROM (SELECT *, tp + fp + tn + fn AS n, unnest([100, 200, 400, 800]) AS intervention_cost FROM confusion)
)
