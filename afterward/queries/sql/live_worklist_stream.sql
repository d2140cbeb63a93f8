SELECT encounter_id, patient_nbr, estimated_risk_score, triage_status FROM worklist
