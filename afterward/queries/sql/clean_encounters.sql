SELECT encounter_id, patient_nbr, label AS readmitted_30d, readmitted AS readmission_category, weight_recorded,
    payer_code_clean, medical_specialty_clean, race_clean, gender_clean, age_group, age_approx, admission_type_name
FROM cohort
