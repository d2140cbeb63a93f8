SELECT 'patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'encounters', count(*) FROM encounters
UNION ALL SELECT 'diagnoses', count(*) FROM diagnoses
UNION ALL SELECT 'medications', count(*) FROM medications
UNION ALL SELECT 'medications_quarantine', count(*) FROM drug_values
WHERE coalesce(dosage_status, '') NOT IN ('No', 'Steady', 'Up', 'Down')
