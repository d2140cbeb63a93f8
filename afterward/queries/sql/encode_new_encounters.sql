SELECT correction_id, encounter_id, list(encoded ORDER BY position) AS features,
    (11 - sum(encoded) FILTER (kind = 'categorical'))::INT AS unseen_levels
FROM (
    SELECT *, CASE kind
        WHEN 'numeric' THEN coalesce((try_cast(cell AS DOUBLE) - mean) / deviation, 0)
        WHEN 'categorical' THEN (cell IS NOT DISTINCT FROM level)::DOUBLE
        ELSE try_cast(cell AS DOUBLE)
    END AS encoded
    FROM feature_cells LEFT JOIN scales USING (feature) JOIN slots ON source_feature = feature
    WHERE correction_id IS NOT NULL
)
GROUP BY correction_id, encounter_id
