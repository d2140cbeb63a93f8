SELECT primary_diagnosis AS primary_diagnosis_group, count(*) AS encounter_count,
    round(100 * sum(time_in_hospital) / count(*)) / 100 AS avg_stay_days,
    min(time_in_hospital) AS min_stay_days, max(time_in_hospital) AS max_stay_days,
    sum(label)::BIGINT AS readmissions_30d_count, round(10000 * sum(label) / count(*)) / 100 AS readmission_rate_pct,
    round(100 * sum(num_procedures) / count(num_procedures)) / 100 AS avg_procedures_performed,
    round(100 * sum(num_medications) / count(num_medications)) / 100 AS avg_medications_prescribed
FROM cohort WHERE diag_1 IS NOT NULL GROUP BY primary_diagnosis
