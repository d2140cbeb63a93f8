SELECT p.age_group, p.gender,
    CASE number_inpatient WHEN 0 THEN '0 Prior Inpatient Visits' WHEN 1 THEN '1 Prior Inpatient Visit'
        WHEN 2 THEN '2 Prior Inpatient Visits' ELSE '3+ Prior Inpatient Visits' END AS inpatient_utilization_tier,
    count(*) AS total_encounters, sum(label)::BIGINT AS readmitted_30d_count,
    round(10000 * sum(label) / count(*)) / 100 AS readmission_rate_pct,
    round(100 * sum(time_in_hospital) / count(*)) / 100 AS avg_length_of_stay_days,
    round(10 * sum(num_medications) / count(num_medications)) / 10 AS avg_medications_count
FROM cohort JOIN patients p USING (patient_nbr)
GROUP BY 1, 2, 3 HAVING count(*) >= 50
