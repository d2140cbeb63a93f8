WITH moments AS (
    SELECT count(x) AS n_readmitted, count(y) AS n_other, avg(x) AS mean_readmitted, avg(y) AS mean_other,
        var_samp(x) AS var_readmitted, var_samp(y) AS var_other
    FROM (SELECT if(label = 1, number_inpatient, NULL) AS x, if(label = 0, number_inpatient, NULL) AS y FROM cohort)
), test AS (
    SELECT *, var_readmitted / n_readmitted AS a, var_other / n_other AS b,
        (mean_readmitted - mean_other) / sqrt(nullif(a + b, 0)) AS t, t * t AS f, 1 AS d1,
        nullif(a + b, 0) ^ 2 / (a * a / (n_readmitted - 1) + b * b / (n_other - 1)) AS d2
    FROM moments
), tails AS (
    SELECT *, atan2(sqrt(d2), sqrt(d1 * f)) AS angle, least(angle, 20 / sqrt(d2)) / 200000 AS step,
        2 * exp(lgamma((d1 + d2) / 2) - lgamma(d1 / 2) - lgamma(d2 / 2)) AS scale,
        -- The tail area by Simpson's rule.
        list_sum([
            if(i IN (0, 200000), 1, 2 + 2 * (i % 2)) * scale
                * abs(sin(angle - i * step)) ^ (d2 - 1) * cos(angle - i * step) ^ (d1 - 1)
            FOR i IN range(200001)
        ]) * step / 3 AS tail
    FROM test
)
SELECT n_readmitted, n_other, mean_readmitted, mean_other, var_readmitted, var_other, t AS t_statistic,
    d2 AS degrees_of_freedom, if(tail < 1e-300, 0, tail) AS p_value
FROM tails
