SELECT e.*
FROM encounter_versions e
LEFT JOIN (
    SELECT DISTINCT ON (encounter_id) encounter_id, correction_id, voided
    FROM encounter_corrections ORDER BY corrected_at DESC NULLS LAST, correction_id DESC
) winner USING (encounter_id)
WHERE e.correction_id IS NOT DISTINCT FROM winner.correction_id AND voided IS NOT TRUE
