WITH shares AS (
    SELECT series, count(*) FILTER (batch = 'baseline') OVER whole AS m,
        count(*) FILTER (batch = 'current') OVER whole AS k,
        count(*) FILTER (batch = 'baseline') OVER upwards / nullif(m, 0)
            - count(*) FILTER (batch = 'current') OVER upwards / nullif(k, 0) AS gap
    FROM batches WHERE kind = 'feature' AND v IS NOT NULL
    WINDOW whole AS (PARTITION BY series), upwards AS (PARTITION BY series ORDER BY v)
), tests AS (
    SELECT series, m, k, max(abs(gap)) AS d FROM shares GROUP BY series, m, k
), tails AS (
    SELECT *, 2 * list_sum([(-1) ^ (j - 1) * exp(-2 * j * j * d * d * m * k / (m + k)) FOR j IN range(1, 5000)]) AS tail
    FROM tests
)
SELECT series AS feature_name, coalesce(m, 0) AS baseline_count, coalesce(k, 0) AS current_count, d AS ks_statistic,
    CASE WHEN d = 0 THEN 1 WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value
FROM (SELECT unnest(['time_in_hospital', 'num_medications', 'number_inpatient', 'num_lab_procedures']) AS series)
LEFT JOIN tails USING (series)
