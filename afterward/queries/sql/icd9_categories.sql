SELECT encounter_id, diag_1_category, diag_2_category, diag_3_category FROM cohort
