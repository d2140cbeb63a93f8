WITH trained AS (
    FROM (SELECT COLUMNS(* EXCLUDE (label))::VARCHAR FROM features)
    UNPIVOT INCLUDE NULLS (trained_on FOR feature_name IN (COLUMNS(* EXCLUDE (encounter_id))))
), rebuilt AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM served)
    UNPIVOT INCLUDE NULLS (scored_on FOR feature_name IN (COLUMNS(* EXCLUDE (encounter_id))))
)
SELECT feature_name, count(encounter_id) AS encounters,
    count(*) FILTER (trained_on IS DISTINCT FROM scored_on) AS mismatches,
    mismatches / nullif(count(encounter_id), 0) AS mismatch_share
FROM (SELECT unnest([
    'time_in_hospital', 'num_lab_procedures', 'num_procedures', 'num_medications', 'number_outpatient',
    'number_emergency', 'number_inpatient', 'total_prior_visits', 'num_active_diabetes_meds',
    'num_diabetes_med_changes', 'age_approx', 'race_clean', 'gender_clean', 'age_group',
    'admission_type_name', 'payer_code_clean', 'diag_1_category', 'diag_2_category', 'diag_3_category',
    'max_glu_serum', 'a1cresult', 'insulin', 'has_medication_change', 'on_insulin', 'insulin_dosage_change',
    'polypharmacy', 'has_prior_inpatient', 'weight_recorded', 'a1c_tested', 'a1c_abnormal', 'glucose_tested',
    'glucose_abnormal'
]) AS feature_name)
LEFT JOIN (FROM trained JOIN rebuilt USING (encounter_id, feature_name)) USING (feature_name)
GROUP BY feature_name
