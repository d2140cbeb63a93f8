SELECT dimension, level, coalesce(n, 0) AS encounters, coalesce(returned, 0) AS readmissions,
    coalesce(n - returned, 0) AS not_readmitted, returned / n AS rate
FROM levels
FULL JOIN (
    SELECT 'inpatient_tier' AS dimension, unnest(['0 visits', '1 visit', '2 visits', '3+ visits']) AS level
) USING (dimension, level)
