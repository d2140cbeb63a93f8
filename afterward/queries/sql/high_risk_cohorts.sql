SELECT position, age_group, gender, prior_utilization, n AS cohort_count, returned AS readm_count,
    rate_pct AS readm_rate_pct
FROM risk_cohorts WHERE position <= 6
