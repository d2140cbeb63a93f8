SELECT (SELECT count(*) FROM raw_encounters) AS loaded_rows,
    (SELECT count(*) FROM raw_encounters) - count(*) AS repeated_rows,
    count(*) FILTER (ended) AS excluded_disposition,
    count(*) FILTER (NOT ended AND coalesce(gender = 'Unknown/Invalid', true)) AS excluded_gender,
    (SELECT count(*) FROM cohort) AS remaining_rows
FROM (SELECT gender, coalesce(discharge_disposition_id IN (11, 13, 14, 19, 20, 21), false) AS ended FROM stays)
