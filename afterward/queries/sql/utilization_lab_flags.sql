SELECT encounter_id, total_prior_visits, polypharmacy, has_prior_inpatient, a1c_tested, a1c_abnormal,
    glucose_tested, glucose_abnormal
FROM cohort
