WITH owners AS (
    SELECT 'patients' AS table_name, patient_nbr FROM patients
    UNION ALL SELECT 'encounters', patient_nbr FROM encounters
    UNION ALL SELECT 'diagnoses', patient_nbr FROM diagnoses JOIN encounters USING (encounter_id)
    UNION ALL SELECT 'medications', patient_nbr FROM medications JOIN encounters USING (encounter_id)
)
SELECT table_name, count(patient_nbr) AS rows_before,
    count(*) FILTER (patient_nbr IN (SELECT patient_nbr FROM removal_requests)) AS rows_removed,
    count(patient_nbr) - count(*) FILTER (patient_nbr IN (SELECT patient_nbr FROM removal_requests)) AS rows_after
FROM (SELECT unnest(['patients', 'encounters', 'diagnoses', 'medications']) AS table_name)
LEFT JOIN owners USING (table_name)
GROUP BY table_name
