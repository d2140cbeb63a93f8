WITH squares AS (
    SELECT count(*) AS n_total, count(DISTINCT diag_1_category) AS group_count,
        coalesce(fsum((group_mean - mean) ^ 2), 0) AS ss_between,
        coalesce(fsum((time_in_hospital - group_mean) ^ 2), 0) AS ss_within
    FROM (
        SELECT *, avg(time_in_hospital) OVER () AS mean,
            avg(time_in_hospital) OVER (PARTITION BY diag_1_category) AS group_mean
        FROM cohort
    )
), test AS (
    SELECT *, if(group_count > 1, group_count - 1, NULL) AS d1, if(ss_within > 0, n_total - group_count, NULL) AS d2,
        (ss_between / d1) / (ss_within / d2) AS f
    FROM squares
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
SELECT n_total, group_count, ss_between, ss_within, f AS f_statistic, if(tail < 1e-300, 0, tail) AS p_value FROM tails
