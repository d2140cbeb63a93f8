SELECT model_name, encounter_id, patient_nbr, risk_score, 100 * risk_score AS risk_percentage, risk_tier,
    risk_score >= 0.47 AS flagged_clinical, risk_score >= 0.5 AS flagged_default
FROM scored
