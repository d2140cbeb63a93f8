SELECT encounter_id, 'HYPOGLYCEMIA' AS alert, patient_nbr,
    list(medication_name ORDER BY medication_name) AS changed_drugs
FROM medications JOIN cohort USING (encounter_id)
WHERE has_dosage_change = 1 AND medication_name IN (
    'insulin', 'chlorpropamide', 'glimepiride', 'acetohexamide', 'glipizide', 'glyburide', 'tolbutamide', 'tolazamide',
    'glyburide-metformin', 'glipizide-metformin', 'glimepiride-pioglitazone'
)
GROUP BY encounter_id, patient_nbr
UNION ALL
SELECT encounter_id, 'POLYPHARMACY', patient_nbr, [] FROM cohort WHERE num_medications >= 15
