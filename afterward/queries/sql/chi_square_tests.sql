WITH cells AS (
    SELECT dimension, level, unnest([0, 1]) AS label, unnest([n - returned, returned]) AS observed, n FROM levels
), expected AS (
    SELECT *, n * sum(observed) OVER (PARTITION BY dimension, label) / sum(observed) OVER (PARTITION BY dimension) AS e
    FROM cells
), tests AS (
    SELECT dimension, (SELECT count(*) FROM cohort) AS n_total, coalesce(sum(observed), 0)::BIGINT AS n_used,
        greatest(count(DISTINCT level) - 1, 0) * greatest(count(DISTINCT label) - 1, 0) AS k,
        CASE WHEN k = 1 THEN sum(greatest(abs(observed - e) - 0.5, 0) ^ 2 / e)
            WHEN k > 1 THEN sum((observed - e) ^ 2 / e) END AS chi2
    FROM (SELECT unnest(['age_group', 'admission_type']) AS dimension)
    LEFT JOIN (FROM expected WHERE e > 0) USING (dimension)
    GROUP BY dimension
), tails AS (
    SELECT *, sqrt(chi2) AS u, (10 + sqrt(k)) / 200000 AS step, 2 ^ (k / 2 - 1) * gamma(nullif(k, 0) / 2) AS whole,
        -- The tail area by Simpson's rule.
        list_sum([
            if(i IN (0, 200000), 1, 2 + 2 * (i % 2)) * (u + i * step) ^ (k - 1) * exp(-((u + i * step) ^ 2) / 2) / whole
            FOR i IN range(200001)
        ]) * step / 3 AS tail
    FROM tests
)
SELECT dimension, n_total, n_used, k AS degrees_of_freedom, chi2, if(tail < 1e-300, 0, tail) AS p_value,
    sqrt(chi2 / n_total) AS cramers_v, coalesce(tail < 0.05, false) AS significant
FROM tails
