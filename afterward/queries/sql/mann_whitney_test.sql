WITH ranked AS (
    SELECT label, count(*) OVER (PARTITION BY number_inpatient) AS tied,
        rank() OVER (ORDER BY number_inpatient) + (tied - 1) / 2 AS mid_rank
    FROM cohort WHERE number_inpatient IS NOT NULL
), test AS (
    SELECT count(*) FILTER (label = 1) AS a, count(*) FILTER (label = 0) AS b, a + b AS n,
        if(a * b > 0, sum(mid_rank * label) - a * (a + 1) / 2, NULL) AS u,
        (abs(u - a * b / 2) - 0.5) / sqrt(nullif(a * b / 12 * (n + 1 - sum(tied * tied - 1) / (n * (n - 1))), 0)) AS z
    FROM ranked
), tails AS (
    SELECT *, 10 / 200000 AS step,
        -- The tail area by Simpson's rule.
        list_sum([
            if(i IN (0, 200000), 1, 2 + 2 * (i % 2)) * sqrt(2 / pi()) * exp(-((z + i * step) ^ 2) / 2)
            FOR i IN range(200001)
        ]) * step / 3 AS tail
    FROM test
)
SELECT a AS n_readmitted, b AS n_other, u AS u_statistic, z AS z_score,
    CASE WHEN z <= 0 THEN 1 WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value
FROM tails
