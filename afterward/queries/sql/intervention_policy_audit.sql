WITH assessed AS (
    SELECT model_name, threshold,
        if(round(10000 * tp / greatest(tp + fn, 1)) >= 6500, round(10000 * tn / greatest(tn + fp, 1)), NULL) AS merit
    FROM confusion
), decisions AS (
    SELECT *, (risk_score >= threshold)::INT AS is_flagged, count(*) OVER model AS all_rows,
        sum((risk_score >= threshold)::INT) OVER model AS all_flagged
    FROM scored JOIN (
        SELECT DISTINCT ON (model_name) model_name, threshold FROM assessed
        WHERE merit IS NOT NULL OR threshold = 0.5 ORDER BY merit DESC NULLS LAST, threshold
    ) USING (model_name)
    WINDOW model AS (PARTITION BY model_name)
), rates AS (
    SELECT model_name, attribute, coalesce(avg(is_flagged) FILTER (label = 1), 0) AS tpr,
        if(all_flagged = 0, 1, sum(is_flagged) * all_rows / (count(*) * all_flagged)) AS impact
    FROM (
        SELECT *, unnest(['race', 'gender', 'age']) AS attribute, unnest([race_clean, gender, age]) AS group_value
        FROM decisions
    )
    WHERE group_value IS NOT NULL
    GROUP BY model_name, attribute, group_value, all_rows, all_flagged HAVING count(*) >= 50
), gaps AS (
    SELECT model_name, min(impact) FILTER (attribute = 'race') AS race_min_impact,
        min(impact) FILTER (attribute = 'gender') AS gender_min_impact,
        min(impact) FILTER (attribute = 'age') AS age_min_impact, max(gap) AS max_opportunity_gap,
        count(*) FILTER (impact NOT BETWEEN 0.8 AND 1.25) AS outside
    FROM (SELECT *, tpr - min(tpr) OVER (PARTITION BY model_name, attribute) AS gap FROM rates)
    GROUP BY model_name
), volumes AS (
    SELECT model_name, count(*) AS scored_encounters, threshold, sum(is_flagged) * 10000 / count(*) AS flagged,
        0.3 * (sum(is_flagged * label) * 10000 / count(*)) AS averted_readmissions
    FROM decisions GROUP BY model_name, threshold
)
SELECT model_name, scored_encounters, threshold, 200::DOUBLE AS intervention_cost, 15200::DOUBLE AS readmission_cost,
    0.3::DOUBLE AS efficacy, race_min_impact, gender_min_impact, age_min_impact, max_opportunity_gap,
    coalesce(outside, 0) AS groups_outside, flagged, averted_readmissions,
    15200 * averted_readmissions - 200 * flagged AS net_savings, if(flagged = 0, 0, net_savings / (200 * flagged)) AS roi
FROM volumes LEFT JOIN gaps USING (model_name)
