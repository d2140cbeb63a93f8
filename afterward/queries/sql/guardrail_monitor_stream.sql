SELECT asked_at::DATE AS asked_on, count(*) AS requests, count(*) - count(violation_type) AS allowed_requests,
    count(*) FILTER (violation_type = 'PRESCRIPTIVE_ORDER_REQUEST') AS prescriptive_refusals,
    count(*) FILTER (violation_type = 'DIAGNOSTIC_INFERENCE_REQUEST') AS diagnostic_refusals,
    count(violation_type) / count(*) AS refusal_rate
FROM questions GROUP BY asked_on
