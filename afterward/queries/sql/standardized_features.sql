SELECT encounter_id,
    max(z) FILTER (feature = 'time_in_hospital') AS time_in_hospital,
    max(z) FILTER (feature = 'num_lab_procedures') AS num_lab_procedures,
    max(z) FILTER (feature = 'num_procedures') AS num_procedures,
    max(z) FILTER (feature = 'num_medications') AS num_medications,
    max(z) FILTER (feature = 'number_outpatient') AS number_outpatient,
    max(z) FILTER (feature = 'number_emergency') AS number_emergency,
    max(z) FILTER (feature = 'number_inpatient') AS number_inpatient,
    max(z) FILTER (feature = 'total_prior_visits') AS total_prior_visits,
    max(z) FILTER (feature = 'num_active_diabetes_meds') AS num_active_diabetes_meds,
    max(z) FILTER (feature = 'num_diabetes_med_changes') AS num_diabetes_med_changes,
    max(z) FILTER (feature = 'age_approx') AS age_approx
FROM (
    SELECT encounter_id, feature, coalesce((try_cast(cell AS DOUBLE) - mean) / deviation, 0) AS z
    FROM feature_cells JOIN scales USING (feature) WHERE in_cohort
)
GROUP BY encounter_id
