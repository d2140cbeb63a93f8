SELECT *, tp / greatest(tp + fn, 1) AS sensitivity, tn / greatest(tn + fp, 1) AS specificity,
    tp / greatest(tp + fp, 1) AS ppv, tn / greatest(tn + fn, 1) AS npv,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
    tp / (tp + fp + tn + fn) - fp / (tp + fp + tn + fn) * threshold / (1 - threshold) AS net_benefit
FROM confusion
