SELECT encounter_id, diag_1_desc, diag_2_desc, diag_3_desc, clinical_diagnosis_text FROM cohort
