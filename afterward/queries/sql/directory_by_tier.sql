SELECT risk_tier, count(encounter_id) AS encounters, coalesce(
    list(struct_pack(encounter_id, age_group, gender, primary_diagnosis, risk_percentage) ORDER BY encounter_id)
        FILTER (encounter_id IS NOT NULL),
    []
)[:8] AS first_encounters
FROM (SELECT unnest(['Low Risk', 'Moderate Risk', 'Clinical Alert', 'High Risk']) AS risk_tier)
LEFT JOIN directory USING (risk_tier) LEFT JOIN patients USING (patient_nbr)
GROUP BY risk_tier
