WITH logs AS (
    SELECT 'score_log' AS table_name, encounter_id, encounter_id || '/' || model_name AS row_key FROM score_log
    UNION ALL SELECT 'triage_updates', encounter_id, update_id::VARCHAR FROM triage_updates
    UNION ALL SELECT 'assistant_requests', encounter_id, request_id::VARCHAR FROM assistant_requests
)
SELECT table_name, unnest(['primary_key', 'foreign_key']) AS rule_name, count(row_key) AS checked_rows,
    unnest([count(row_key) - count(DISTINCT row_key), count(row_key) - count(cohort.encounter_id)]) AS violations
FROM (SELECT unnest(['score_log', 'triage_updates', 'assistant_requests']) AS table_name)
LEFT JOIN logs USING (table_name) LEFT JOIN cohort USING (encounter_id)
GROUP BY table_name
UNION ALL
SELECT 'raw_encounters', unnest(['primary_key', 'dosage_status', 'outcome', 'text_length']), count(*), unnest([
    count(*) - count(DISTINCT encounter_id),
    count(*) FILTER (len([d FOR d IN [
        metformin, repaglinide, nateglinide, chlorpropamide, glimepiride, acetohexamide, glipizide, glyburide,
        tolbutamide, pioglitazone, rosiglitazone, acarbose, miglitol, troglitazone, tolazamide, examide,
        citoglipton, insulin, glyburide_metformin, glipizide_metformin, glimepiride_pioglitazone,
        metformin_rosiglitazone, metformin_pioglitazone
    ] IF d IN ('No', 'Steady', 'Up', 'Down')]) < 23),
    count(*) FILTER (coalesce(readmitted, '') NOT IN ('<30', '>30', 'NO')),
    count(*) FILTER (length(medical_specialty) > 100 OR length(race) > 50 OR length(payer_code) > 50 OR list_max([
        length(t) FOR t IN [gender, age, a1cresult, max_glu_serum, readmitted, diag_1, diag_2, diag_3]
    ]) > 20)
])
FROM raw_encounters
