WITH cited AS (
    SELECT request_id, list(struct_pack(
        guideline_id, title, authority, source_citation, evidence_level, recommendation := key_recommendations[1]
    ) ORDER BY guideline_rank) AS citations
    FROM rankings GROUP BY request_id
)
SELECT request_id, encounter_id, 'SUCCESS' AS status, violation_type, intent, risk_score,
    CASE WHEN risk_score >= 0.18 THEN 'High Risk' WHEN risk_score >= 0.10 THEN 'Moderate Risk' ELSE 'Low Risk' END
        AS risk_tier,
    if(intent = 'general', checklist, []) AS checklist, coalesce(citations, []) AS citations
FROM questions JOIN checklists USING (encounter_id) LEFT JOIN cited USING (request_id)
WHERE violation_type IS NULL
UNION ALL
SELECT request_id, encounter_id, 'REFUSED', violation_type, NULL, NULL, NULL, [], []
FROM questions SEMI JOIN cohort USING (encounter_id) WHERE violation_type IS NOT NULL
UNION ALL
SELECT request_id, encounter_id, 'NOT_FOUND', NULL, NULL, NULL, NULL, [], []
FROM questions ANTI JOIN cohort USING (encounter_id)
