SELECT encounter_id, patient_nbr, estimated_risk_score, risk_percentage, risk_tier FROM directory
