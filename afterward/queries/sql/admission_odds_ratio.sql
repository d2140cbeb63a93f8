SELECT count(*) FILTER (admission_type_id = 1 AND label = 1) AS emergency_readmitted,
    count(*) FILTER (admission_type_id = 1 AND label = 0) AS emergency_not_readmitted,
    count(*) FILTER (admission_type_id = 3 AND label = 1) AS elective_readmitted,
    count(*) FILTER (admission_type_id = 3 AND label = 0) AS elective_not_readmitted,
    coalesce(emergency_readmitted / nullif(emergency_not_readmitted, 0), 0) AS emergency_odds,
    coalesce(elective_readmitted / nullif(elective_not_readmitted, 0), 0) AS elective_odds,
    coalesce(emergency_odds / nullif(elective_odds, 0), 0) AS odds_ratio
FROM cohort
