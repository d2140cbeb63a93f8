SELECT (row_number() OVER (ORDER BY total_encounters DESC, department NULLS FIRST))::INT AS position, *
FROM (
    SELECT if(medical_specialty_clean = 'Missing_or_Unknown', 'General Inpatient', medical_specialty) AS department,
        count(*) AS total_encounters, round(10 * sum(time_in_hospital) / count(*)) / 10 AS avg_stay,
        sum(label)::BIGINT AS readmissions, round(1000 * sum(label) / count(*)) / 10 AS readm_rate_pct
    FROM cohort GROUP BY department HAVING total_encounters >= 250
)
QUALIFY position <= 8
