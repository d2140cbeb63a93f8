SELECT model_name, attribute, count(*) AS group_count, max(selection_rate) - min(selection_rate) AS parity_gap,
    max(tpr) - min(tpr) AS opportunity_gap, max(fpr) - min(fpr) AS fpr_gap,
    min(disparate_impact) AS min_impact, max(disparate_impact) AS max_impact,
    count(*) FILTER (disparate_impact NOT BETWEEN 0.8 AND 1.25) AS groups_outside,
    groups_outside = 0 AS passes_four_fifths
FROM fairness GROUP BY model_name, attribute
