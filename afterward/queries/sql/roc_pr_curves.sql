SELECT model_name, risk_score AS threshold, tp, fp, tp / greatest(all_hits, 1) AS sensitivity,
    fp / greatest(all_misses, 1) AS false_positive_rate, tp / (tp + fp) AS ppv
FROM curve
