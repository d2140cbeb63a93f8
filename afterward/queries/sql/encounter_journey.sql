SELECT encounter_id, patient_nbr, visit AS encounter_sequence_num, visits AS total_patient_admissions,
    admission_type_name, primary_diagnosis, time_in_hospital AS stay_duration_days,
    earlier.encounter_id AS prior_encounter_id, earlier.primary_diagnosis AS prior_primary_diagnosis,
    earlier.time_in_hospital AS prior_stay_duration_days,
    time_in_hospital::BIGINT - earlier.time_in_hospital AS stay_duration_shift_days,
    readmitted AS readmitted_raw, label AS readmitted_30d
FROM journeys WHERE visits > 1
