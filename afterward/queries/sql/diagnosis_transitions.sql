SELECT earlier.primary_diagnosis AS prior_primary_diagnosis, primary_diagnosis, count(*) AS transitions,
    count(DISTINCT patient_nbr) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.primary_diagnosis) AS share_of_prior,
    avg(time_in_hospital::BIGINT - earlier.time_in_hospital) AS avg_stay_shift_days,
    avg(earlier.label) AS prior_readmission_rate
FROM journeys WHERE visit > 1 GROUP BY earlier.primary_diagnosis, primary_diagnosis
