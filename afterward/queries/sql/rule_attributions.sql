SELECT encounter_id, feature_name, points / 1000 AS attribution, points / 10 AS impact_pct,
    (row_number() OVER (PARTITION BY encounter_id ORDER BY abs(points) DESC, place))::INT AS factor_rank
FROM (
    SELECT encounter_id, unnest([1, 2, 3, 4]) AS place,
        unnest(['number_inpatient', 'number_emergency', 'time_in_hospital', 'num_medications']) AS feature_name,
        unnest([number_inpatient, number_emergency, time_in_hospital, num_medications])::BIGINT
            * unnest([50, 15, 10, 2]) AS points
    FROM cohort
)
WHERE points <> 0
