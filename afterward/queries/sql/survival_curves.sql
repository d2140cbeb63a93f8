SELECT *, product(1 - events / greatest(at_risk, 1))
    OVER (PARTITION BY model_name, risk_tier ORDER BY day_no) AS survival
FROM (
    SELECT model_name, risk_tier, day_no, count(*) FILTER (duration >= day_no) AS at_risk,
        count(*) FILTER (duration = day_no AND is_event) AS events,
        count(*) FILTER (duration = day_no AND NOT is_event) AS censored
    FROM (
        SELECT model_name, risk_tier, least(followup_days, 30) AS duration, label = 1
            AND followup_days <= 30 AS is_event,
            unnest(range(31))::INT AS day_no
        FROM scored WHERE followup_days >= 0
    )
    GROUP BY model_name, risk_tier, day_no
)
