SELECT total_encounters, readmissions, p AS rate,
    (p + z * z / (2 * n) - z * sqrt((p * (1 - p) + z * z / (4 * n)) / n)) / (1 + z * z / n) AS ci_low,
    (p + z * z / (2 * n) + z * sqrt((p * (1 - p) + z * z / (4 * n)) / n)) / (1 + z * z / n) AS ci_high
FROM (
    SELECT count(*) AS total_encounters, count(*) FILTER (label = 1) AS readmissions, avg(label) AS p,
        nullif(count(*), 0) AS n, 1.96::DOUBLE AS z
    FROM cohort
)
