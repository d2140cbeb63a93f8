SELECT series AS feature_name, coalesce(baseline_count, 0) AS baseline_count,
    coalesce(current_count, 0) AS current_count,
    psi, drift_status
FROM (SELECT unnest(['time_in_hospital', 'num_medications', 'number_inpatient', 'num_lab_procedures']) AS series)
LEFT JOIN (FROM stability WHERE kind = 'feature' AND batch = 'current') USING (series)
