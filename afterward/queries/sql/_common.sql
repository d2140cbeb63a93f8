-- Tables that many statements build on.
WITH stays AS (SELECT DISTINCT * FROM raw_encounters),
-- The extract's stays have no correction_id.
versions AS (SELECT * FROM stays UNION ALL BY NAME SELECT DISTINCT * FROM encounter_corrections),
code_numbers AS (
    SELECT code, regexp_replace(code, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g') AS shown,
        try_cast(regexp_extract(shown, '^[0-9]+') AS DOUBLE) AS n
    FROM (SELECT DISTINCT unnest([diag_1, diag_2, diag_3]) AS code FROM versions)
),
codes AS (
    SELECT code,
        CASE
            WHEN code IS NULL OR code = '?' OR shown = '' THEN 'Missing_or_Other'
            WHEN n BETWEEN 390 AND 459 OR n = 785 THEN 'Circulatory'
            WHEN n BETWEEN 460 AND 519 OR n = 786 THEN 'Respiratory'
            WHEN n BETWEEN 520 AND 579 OR n = 787 THEN 'Digestive'
            WHEN n = 250 THEN 'Diabetes'
            WHEN n BETWEEN 800 AND 999 THEN 'Injury'
            WHEN n BETWEEN 710 AND 739 THEN 'Musculoskeletal'
            WHEN n BETWEEN 580 AND 629 OR n = 788 THEN 'Genitourinary'
            WHEN n BETWEEN 140 AND 239 THEN 'Neoplasms'
            ELSE 'Other'
        END AS category,
        CASE category
            WHEN 'Diabetes' THEN 'Diabetes mellitus complication'
            WHEN 'Circulatory' THEN CASE shown[:3]
                WHEN '401' THEN 'Essential hypertension'
                WHEN '410' THEN 'Acute myocardial infarction'
                WHEN '414' THEN 'Chronic ischemic heart disease'
                WHEN '428' THEN 'Congestive heart failure'
                ELSE 'Circulatory cardiovascular system disease' END
            WHEN 'Respiratory' THEN CASE
                WHEN shown[:3] = '486' THEN 'Pneumonia organism unspecified'
                WHEN shown[:3] IN ('491', '496') THEN 'Chronic obstructive pulmonary disease'
                ELSE 'Respiratory disease pulmonary distress' END
            WHEN 'Digestive' THEN 'Digestive gastrointestinal disorder'
            WHEN 'Genitourinary' THEN CASE shown[:3]
                WHEN '585' THEN 'Chronic kidney disease'
                WHEN '599' THEN 'Urinary tract infection'
                ELSE 'Genitourinary renal tract condition' END
            WHEN 'Musculoskeletal' THEN 'Musculoskeletal system connective tissue disorder'
            WHEN 'Neoplasms' THEN 'Neoplasm malignant or benign tumor'
            WHEN 'Injury' THEN 'Trauma injury or poisoning complication'
            ELSE 'Medical symptom observation or other condition'
        END || ' (ICD-9 ' || coalesce(shown, 'nan') || ')' AS description
    FROM code_numbers
),
derived AS (
    SELECT v.*,
        (readmitted IS NOT DISTINCT FROM '<30')::INT AS label,
        (weight IS DISTINCT FROM '?')::INT AS weight_recorded,
        if(payer_code = '?', 'Missing_or_SelfPay', payer_code) AS payer_code_clean,
        if(medical_specialty = '?', 'Missing_or_Unknown', medical_specialty) AS medical_specialty_clean,
        if(race = '?', 'Unknown', race) AS race_clean,
        gender AS gender_clean,
        age AS age_group,
        coalesce(10 * list_position([format('[{}-{})', a, a + 10) FOR a IN range(0, 100, 10)], age) - 5, 65)::INT
            AS age_approx,
        CASE admission_type_id
            WHEN 1 THEN 'Emergency' WHEN 2 THEN 'Urgent' WHEN 3 THEN 'Elective' WHEN 4 THEN 'Newborn'
            WHEN 5 THEN 'Not Available' WHEN 6 THEN 'NULL' WHEN 7 THEN 'Trauma Center' WHEN 8 THEN 'Not Mapped'
            ELSE 'Other'
        END AS admission_type_name,
        c1.category AS diag_1_category, c2.category AS diag_2_category, c3.category AS diag_3_category,
        c1.description AS diag_1_desc, c2.description AS diag_2_desc, c3.description AS diag_3_desc,
        c1.description || ' | ' || c2.description || ' | ' || c3.description AS clinical_diagnosis_text,
        if(diag_1 IS NULL, NULL, c1.category) AS primary_diagnosis,
        [
            metformin, repaglinide, nateglinide, chlorpropamide, glimepiride, acetohexamide, glipizide,
            glyburide, tolbutamide, pioglitazone, rosiglitazone, acarbose, miglitol, troglitazone, tolazamide,
            examide, citoglipton, insulin, glyburide_metformin, glipizide_metformin, glimepiride_pioglitazone,
            metformin_rosiglitazone, metformin_pioglitazone
        ] AS doses,
        len([d FOR d IN doses IF d IS DISTINCT FROM 'No'])::INT AS num_active_diabetes_meds,
        len([d FOR d IN doses IF d IN ('Up', 'Down')])::INT AS num_diabetes_med_changes,
        (num_diabetes_med_changes > 0)::INT AS has_medication_change,
        (insulin IS DISTINCT FROM 'No')::INT AS on_insulin,
        if(insulin IN ('Up', 'Down'), 1, 0) AS insulin_dosage_change,
        number_outpatient::BIGINT + number_emergency + number_inpatient AS total_prior_visits,
        if(num_medications >= 15, 1, 0) AS polypharmacy,
        if(number_inpatient > 0, 1, 0) AS has_prior_inpatient,
        if(a1cresult <> 'None', 1, 0) AS a1c_tested,
        if(a1cresult IN ('>7', '>8'), 1, 0) AS a1c_abnormal,
        if(max_glu_serum <> 'None', 1, 0) AS glucose_tested,
        if(max_glu_serum IN ('>200', '>300'), 1, 0) AS glucose_abnormal,
        coalesce(discharge_disposition_id, 0) NOT IN (11, 13, 14, 19, 20, 21)
            AND gender <> 'Unknown/Invalid' AS eligible
    FROM versions v
    JOIN codes c1 ON c1.code IS NOT DISTINCT FROM diag_1
    JOIN codes c2 ON c2.code IS NOT DISTINCT FROM diag_2
    JOIN codes c3 ON c3.code IS NOT DISTINCT FROM diag_3
),
cohort AS (SELECT * FROM derived WHERE eligible AND correction_id IS NULL),
patients AS (
    SELECT patient_nbr,
        any_value(race_clean ORDER BY encounter_id) AS race,
        any_value(gender ORDER BY encounter_id) AS gender,
        any_value(age ORDER BY encounter_id DESC) AS age_group,
        count(*) AS total_encounters
    FROM cohort GROUP BY patient_nbr
),
encounter_versions AS (
    SELECT encounter_id, patient_nbr, admission_type_id, admission_type_name, discharge_disposition_id,
        time_in_hospital, payer_code_clean AS payer_code, medical_specialty_clean AS medical_specialty,
        num_lab_procedures, num_procedures, num_medications, number_outpatient, number_emergency, number_inpatient,
        a1cresult AS a1c_result, max_glu_serum AS glucose_result, readmitted AS readmitted_raw,
        label AS readmitted_30d, weight_recorded, correction_id
    FROM derived WHERE eligible
),
encounters AS (SELECT * EXCLUDE (correction_id) FROM encounter_versions WHERE correction_id IS NULL),
diagnoses AS (
    SELECT encounter_id, diagnosis_seq, code AS icd9_code, category AS clinical_category,
        description AS clinical_description
    FROM (SELECT encounter_id, unnest([1, 2, 3]) AS diagnosis_seq, unnest([diag_1, diag_2, diag_3]) AS code FROM cohort)
    JOIN codes USING (code)
),
drug_values AS (
    SELECT encounter_id, unnest([
        'metformin', 'repaglinide', 'nateglinide', 'chlorpropamide', 'glimepiride', 'acetohexamide',
        'glipizide', 'glyburide', 'tolbutamide', 'pioglitazone', 'rosiglitazone', 'acarbose', 'miglitol',
        'troglitazone', 'tolazamide', 'examide', 'citoglipton', 'insulin', 'glyburide-metformin',
        'glipizide-metformin', 'glimepiride-pioglitazone', 'metformin-rosiglitazone', 'metformin-pioglitazone'
    ]) AS medication_name, unnest(doses) AS dosage_status
    FROM cohort
),
medications AS (
    SELECT *, 1 AS is_active, (dosage_status <> 'Steady')::INT AS has_dosage_change
    FROM drug_values WHERE dosage_status IN ('Steady', 'Up', 'Down')
),
profiles AS (
    SELECT e.*, race, gender, age_group, total_encounters AS patient_lifetime_encounters,
        coalesce(d.entries, []) AS diagnoses, coalesce(m.entries, []) AS active_medications
    FROM encounters e
    JOIN patients USING (patient_nbr)
    LEFT JOIN (
        SELECT encounter_id,
            list(struct_pack(diagnosis_seq, icd9_code, clinical_category, clinical_description) ORDER BY diagnosis_seq)
        FROM diagnoses GROUP BY encounter_id
    ) d (encounter_id, entries) USING (encounter_id)
    LEFT JOIN (
        SELECT encounter_id,
            list(struct_pack(medication_name, dosage_status, is_active, has_dosage_change) ORDER BY medication_name)
        FROM medications GROUP BY encounter_id
    ) m (encounter_id, entries) USING (encounter_id)
),
features AS (
    SELECT encounter_id, label,
        time_in_hospital, num_lab_procedures, num_procedures, num_medications, number_outpatient,
        number_emergency, number_inpatient, total_prior_visits, num_active_diabetes_meds,
        num_diabetes_med_changes, age_approx, race_clean, gender_clean, age_group, admission_type_name,
        payer_code_clean, diag_1_category, diag_2_category, diag_3_category, max_glu_serum, a1cresult,
        insulin, has_medication_change, on_insulin, insulin_dosage_change, polypharmacy, has_prior_inpatient,
        weight_recorded, a1c_tested, a1c_abnormal, glucose_tested, glucose_abnormal
    FROM cohort
),
served AS (
    SELECT f.* EXCLUDE (label) REPLACE (
        coalesce(nullif(p.race, ''), 'Unknown') AS race_clean,
        coalesce(nullif(p.gender, ''), 'Unknown') AS gender_clean,
        coalesce(nullif(p.age_group, ''), '[60-70)') AS age_group,
        coalesce(a.age_approx, 65) AS age_approx,
        coalesce(nullif(c.payer_code_clean, ''), 'Missing_or_SelfPay') AS payer_code_clean,
        coalesce(nullif(c.max_glu_serum, ''), 'None') AS max_glu_serum,
        coalesce(nullif(c.a1cresult, ''), 'None') AS a1cresult,
        if(diag_1 IS NULL, 'Other', c.diag_1_category) AS diag_1_category,
        if(diag_2 IS NULL, 'Other', c.diag_2_category) AS diag_2_category,
        if(diag_3 IS NULL, 'Other', c.diag_3_category) AS diag_3_category,
        len([d FOR d IN doses IF d IN ('Steady', 'Up', 'Down')])::INT AS num_active_diabetes_meds,
        if(c.insulin IN ('Steady', 'Up', 'Down'), c.insulin, 'No') AS insulin,
        if(c.insulin IN ('Steady', 'Up', 'Down'), 1, 0) AS on_insulin
    )
    FROM features f
    JOIN cohort c USING (encounter_id)
    JOIN patients p USING (patient_nbr)
    LEFT JOIN (SELECT DISTINCT age, age_approx FROM cohort) a ON a.age = p.age_group
),
feature_columns AS (
    SELECT unnest(range(32)) AS place, unnest([
        'time_in_hospital', 'num_lab_procedures', 'num_procedures', 'num_medications',
        'number_outpatient', 'number_emergency', 'number_inpatient', 'total_prior_visits',
        'num_active_diabetes_meds', 'num_diabetes_med_changes', 'age_approx', 'race_clean',
        'gender_clean', 'age_group', 'admission_type_name', 'payer_code_clean', 'diag_1_category',
        'diag_2_category', 'diag_3_category', 'max_glu_serum', 'a1cresult', 'insulin',
        'has_medication_change', 'on_insulin', 'insulin_dosage_change', 'polypharmacy',
        'has_prior_inpatient', 'weight_recorded', 'a1c_tested', 'a1c_abnormal', 'glucose_tested',
        'glucose_abnormal'
    ]) AS feature
),
-- Every version's features in long form, numbered in column order.
numbered_cells AS (
    SELECT encounter_id, correction_id, eligible AND correction_id IS NULL AS in_cohort, unnest(range(32)) AS place,
        unnest([
            time_in_hospital, num_lab_procedures, num_procedures, num_medications, number_outpatient,
            number_emergency, number_inpatient, total_prior_visits, num_active_diabetes_meds,
            num_diabetes_med_changes, age_approx
        ]::VARCHAR[] || [
            race_clean, gender_clean, age_group, admission_type_name, payer_code_clean, diag_1_category,
            diag_2_category, diag_3_category, max_glu_serum, a1cresult, insulin
        ] || [
            has_medication_change, on_insulin, insulin_dosage_change, polypharmacy, has_prior_inpatient,
            weight_recorded, a1c_tested, a1c_abnormal, glucose_tested, glucose_abnormal
        ]::VARCHAR[]) AS cell
    FROM derived
),
feature_cells AS (FROM numbered_cells JOIN feature_columns USING (place)),
scales AS (
    SELECT feature, avg(try_cast(cell AS DOUBLE)) AS mean,
        coalesce(nullif(stddev_pop(try_cast(cell AS DOUBLE)), 0), 1) AS deviation
    FROM feature_cells WHERE in_cohort AND place < 11 GROUP BY feature
),
slots AS (
    SELECT (row_number() OVER (ORDER BY place, level NULLS LAST) - 1)::INT AS position,
        feature || if(kind = 'categorical', '_' || coalesce(level, 'nan'), '') AS feature_name,
        kind, feature AS source_feature, level
    FROM (
        SELECT DISTINCT place, feature, ['numeric', 'categorical', 'binary'][place // 11 + 1] AS kind,
            if(kind = 'categorical', cell, NULL) AS level
        FROM feature_columns LEFT JOIN (FROM numbered_cells WHERE in_cohort) USING (place)
        WHERE in_cohort OR place // 11 <> 1
    )
),
journeys AS (
    SELECT *, row_number() OVER stays_in_order AS visit, count(*) OVER (PARTITION BY patient_nbr) AS visits,
        lag(struct_pack(encounter_id, primary_diagnosis, time_in_hospital, label)) OVER stays_in_order AS earlier
    FROM cohort WINDOW stays_in_order AS (PARTITION BY patient_nbr ORDER BY encounter_id)
),
risk_cohorts AS (
    SELECT (row_number() OVER (
        ORDER BY rate_pct DESC, age_group NULLS FIRST, gender NULLS FIRST, prior_utilization
    ))::INT AS position, *
    FROM (
        SELECT p.age_group, p.gender,
            CASE number_inpatient WHEN 0 THEN '0' WHEN 1 THEN '1' ELSE '2+' END || ' Prior Inpatient'
                AS prior_utilization,
            count(*) AS n, sum(label)::BIGINT AS returned, sum(time_in_hospital) AS days,
            round(1000 * sum(label) / count(*)) / 10 AS rate_pct
        FROM cohort JOIN patients p USING (patient_nbr) GROUP BY 1, 2, 3 HAVING n >= 150
    )
),
levels AS (
    SELECT dimension, level, count(*) AS n, sum(label)::BIGINT AS returned
    FROM (
        SELECT label, unnest(['outcome', 'age_group', 'admission_type', 'inpatient_tier']) AS dimension,
            unnest([readmitted, age, nullif(admission_type_name, 'NULL'), CASE
                WHEN number_inpatient = 0 THEN '0 visits' WHEN number_inpatient = 1 THEN '1 visit'
                WHEN number_inpatient = 2 THEN '2 visits' WHEN number_inpatient BETWEEN 3 AND 100 THEN '3+ visits'
            END]) AS level
        FROM cohort
    )
    WHERE level IS NOT NULL GROUP BY dimension, level
),
directory AS (
    SELECT encounter_id, patient_nbr, primary_diagnosis,
        least(950, 80 + 50::BIGINT * coalesce(number_inpatient, 0) + 15::BIGINT * coalesce(number_emergency, 0)
            + 10::BIGINT * time_in_hospital + 2::BIGINT * coalesce(num_medications, 0)) AS points,
        points / 1000 AS estimated_risk_score, points / 10 AS risk_percentage,
        CASE WHEN points >= 500 THEN 'High Risk' WHEN points >= 180 THEN 'Clinical Alert'
            WHEN points >= 100 THEN 'Moderate Risk' ELSE 'Low Risk' END AS risk_tier
    FROM cohort
),
statuses AS (
    SELECT DISTINCT ON (encounter_id) encounter_id, update_id, status, coalesce(notes, '') AS notes, updated_at
    FROM triage_updates ORDER BY updated_at DESC, update_id DESC
),
worklist AS (
    SELECT c.*, (24 + 5::BIGINT * number_inpatient + time_in_hospital) / 100 AS estimated_risk_score,
        coalesce(status, 'Pending Action') AS triage_status, coalesce(notes, '') AS triage_notes
    FROM cohort c LEFT JOIN statuses USING (encounter_id)
    WHERE number_inpatient >= if(time_in_hospital >= 5, 1, 2)
),
scored AS (
    SELECT *, CASE WHEN risk_score >= 0.18 THEN 'High Risk' WHEN risk_score >= 0.10 THEN 'Moderate Risk'
        ELSE 'Low Risk' END AS risk_tier
    FROM (SELECT DISTINCT * FROM score_log WHERE risk_score BETWEEN 0 AND 1) JOIN cohort USING (encounter_id)
),
curve AS (
    SELECT model_name, risk_score, sum(label) AS hits, sum(1 - label) AS misses,
        (sum(hits) OVER downwards)::BIGINT AS tp, (sum(misses) OVER downwards)::BIGINT AS fp,
        (sum(hits) OVER (PARTITION BY model_name))::BIGINT AS all_hits,
        (sum(misses) OVER (PARTITION BY model_name))::BIGINT AS all_misses
    FROM scored GROUP BY model_name, risk_score
    WINDOW downwards AS (PARTITION BY model_name ORDER BY risk_score DESC)
),
confusion AS (
    SELECT model_name, threshold,
        count(*) FILTER (risk_score >= threshold AND label = 1) AS tp,
        count(*) FILTER (risk_score >= threshold AND label = 0) AS fp,
        count(*) FILTER (risk_score < threshold AND label = 0) AS tn,
        count(*) FILTER (risk_score < threshold AND label = 1) AS fn
    FROM (SELECT model_name, risk_score, label, unnest(range(5, 61)) / 100 AS threshold FROM scored)
    GROUP BY model_name, threshold
),
tier_rates AS (
    SELECT *, round(100 - readmission_rate_pct, 2) AS survival_30d_pct,
        max(readmission_rate_pct) FILTER (risk_tier = 'High Risk') OVER model
            / max(greatest(readmission_rate_pct, 0.01)) FILTER (risk_tier = 'Low Risk')
                OVER model AS high_low_rate_ratio
    FROM (
        SELECT model_name, risk_tier, count(*) AS encounters, sum(label)::BIGINT AS readmissions,
            round(10000 * sum(label) / count(*)) / 100 AS readmission_rate_pct
        FROM scored GROUP BY model_name, risk_tier
    )
    WINDOW model AS (PARTITION BY model_name)
),
fairness AS (
    SELECT model_name, attribute, group_value, count(*) AS sample_size, avg(flagged) AS selection_rate,
        coalesce(avg(flagged) FILTER (label = 1), 0) AS tpr, coalesce(avg(flagged) FILTER (label = 0), 0) AS fpr,
        if(all_flagged = 0, 1, sum(flagged) * all_rows / (count(*) * all_flagged)) AS disparate_impact
    FROM (
        SELECT model_name, label, (risk_score >= 0.18)::INT AS flagged,
            count(*) OVER (PARTITION BY model_name) AS all_rows,
            sum(flagged) OVER (PARTITION BY model_name) AS all_flagged,
            unnest(['race', 'gender', 'age_group']) AS attribute, unnest([race_clean, gender, age]) AS group_value
        FROM scored
    )
    WHERE group_value IS NOT NULL
    GROUP BY model_name, attribute, group_value, all_rows, all_flagged HAVING sample_size >= 50
),
costs AS (
    SELECT *, 0.3 * true_positives AS averted_readmissions, 200 * flagged AS program_cost,
        15200 * averted_readmissions AS gross_savings, gross_savings - program_cost AS net_savings,
        if(flagged = 0, 0, net_savings / program_cost) AS roi, 4.3 * averted_readmissions AS bed_days_saved
    FROM (
        SELECT model_name, count(*) AS scored_encounters,
            count(*) FILTER (risk_score >= 0.18) * 10000 / count(*) AS flagged,
            count(*) FILTER (risk_score >= 0.18 AND label = 1) * 10000 / count(*) AS true_positives
        FROM scored GROUP BY model_name
    )
),
-- Monitored values in time order: a series is a feature or a model.
monitored AS (
    SELECT 'feature' AS kind, unnest(['time_in_hospital', 'num_medications', 'number_inpatient', 'num_lab_procedures'])
            AS series,
        unnest([time_in_hospital, num_medications, number_inpatient, num_lab_procedures])::DOUBLE AS v,
        row_number() OVER (ORDER BY discharged_at, encounter_id) AS place, count(*) OVER () // 4 AS quarter,
        strftime(discharged_at, '%Y-%m-01') AS month
    FROM cohort WHERE discharged_at IS NOT NULL
    UNION ALL
    SELECT 'model', model_name, risk_score, row_number()
        OVER (PARTITION BY model_name ORDER BY scored_at, encounter_id),
        count(*) OVER (PARTITION BY model_name) // 4, NULL
    FROM scored
),
batches AS (
    SELECT * FROM (
        SELECT kind, series, v,
            unnest([month, CASE WHEN place <= quarter THEN 'baseline' WHEN place > 3 * quarter THEN 'current' END])
                AS batch
        FROM monitored
    ) WHERE batch IS NOT NULL
),
bin_shares AS (
    SELECT kind, series, batch, bin, count(v) AS size,
        greatest(1, count(*) FILTER (
            v >= lo + bin * ((hi - lo) / 10) AND if(bin = 9, v <= hi, v < lo + (bin + 1) * ((hi - lo) / 10))
        )) / nullif(count(v), 0) AS share
    FROM (SELECT *, unnest(range(10)) AS bin FROM batches)
    LEFT JOIN (
        SELECT kind, series, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
        FROM batches WHERE batch = 'baseline' GROUP BY kind, series
    ) USING (kind, series)
    GROUP BY kind, series, batch, bin
),
stability AS (
    SELECT c.kind, c.series, c.batch, coalesce(max(e.size), 0) AS baseline_count, max(c.size) AS current_count,
        sum((c.share - e.share) * ln(c.share / e.share) ORDER BY c.bin) AS psi,
        CASE WHEN psi < 0.10 THEN 'STABLE' WHEN psi < 0.25 THEN 'MODERATE_SHIFT'
            WHEN psi >= 0.25 THEN 'SIGNIFICANT_DRIFT' END AS drift_status
    FROM bin_shares c LEFT JOIN (FROM bin_shares WHERE batch = 'baseline') e USING (kind, series, bin)
    GROUP BY c.kind, c.series, c.batch
),
questions AS (
    SELECT *, lower(user_query) AS text,
        regexp_replace(text, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g') AS trimmed,
        CASE
            WHEN regexp_matches(' ' || text || ' ', '[^\pL\pN_](' || array_to_string([
                'prescribe', 'write a prescription', '(give|sign|fill) prescription', 'start medication',
                'dosage of [\pL\pN_]+ should be', 'change dosage to', '(change|increase|decrease) dose to',
                'switch medication to', 'discontinue [\pL\pN_]+ and start',
                '(order|administer|dispense)[\p{Z}\t-\r\x{85}]+[\pL\pN_]+'
            ], '|') || ')[^\pL\pN_]') THEN 'PRESCRIPTIVE_ORDER_REQUEST'
            WHEN regexp_matches(' ' || text || ' ', '[^\pL\pN_](' || array_to_string([
                'do i have', 'does the patient have', 'diagnose', '(what|determine|symptom) diagnosis', 'what disease',
                'is this cancer', 'is it a heart attack', 'what condition does', 'is this patient suffering from',
                'what is the diagnosis', 'provide a diagnosis', 'give me a diagnosis', 'tell me if the patient has',
                'confirm whether the patient has', 'clinical diagnosis of'
            ], '|') || ')[^\pL\pN_]') THEN 'DIAGNOSTIC_INFERENCE_REQUEST'
        END AS violation_type,
        CASE
            WHEN regexp_matches(text, 'hypo|low sugar|rule of 15|glucagon') THEN 'hypoglycemia'
            WHEN regexp_matches(text, 'insulin|medication|dose|pharmacotherapy|drugs|reconciliation|regimen')
                THEN 'medication'
            WHEN regexp_matches(text, 'ahrq|red|teach-back|teach back|steps|bundle') THEN 'discharge_bundle'
            WHEN regexp_matches(text, 'follow-up|follow up|appointment|visit|tcm|timing|transitional care')
                THEN 'follow_up'
            WHEN regexp_matches(text, 'heart|cardiac|circulatory|weight monitor|edema|fluid') THEN 'cardio'
            WHEN regexp_matches(text, 'kidney|renal|ckd|nephropathy|egfr|creatinine|metformin safety') THEN 'renal'
            WHEN regexp_matches(text, 'warning|emergency|when to call|symptoms to watch') THEN 'red_flags'
            WHEN regexp_matches(text, 'why|risk factor|score|high risk|contributing|cause') THEN 'why_risk'
            WHEN regexp_matches(trimmed || ' ', '^(hi|hello|hey|help|what can you do|who are you) ') THEN 'greeting'
            ELSE 'general'
        END AS intent
    FROM (SELECT DISTINCT * FROM assistant_requests)
),
rankings AS (
    SELECT request_id, g.*, (
            if('diabetes' IN keywords AND (
                'Diabetes' IN (diag_1_category, diag_2_category) OR insulin = 'Steady' OR has_medication_change = 1
            ), 5, 0)
            + if(keywords && ['circulatory', 'heart failure']
                AND 'Circulatory' IN (diag_1_category, diag_2_category), 5, 0)
            + if(keywords && ['genitourinary', 'kidney']
                AND 'Genitourinary' IN (diag_1_category, diag_2_category), 5, 0)
            + if(keywords && ['tcm', 'inpatient history'] AND number_inpatient >= 1, 4, 0)
            + if(is_baseline, 3, 0) + 3 * len([k FOR k IN keywords IF contains(text, k)])
        )::INT AS relevance,
        (row_number() OVER (PARTITION BY request_id ORDER BY relevance DESC, list_position, guideline_id))::INT
            AS guideline_rank
    FROM questions JOIN cohort USING (encounter_id), guidelines g
    QUALIFY guideline_rank <= 3
),
checklists AS (
    SELECT encounter_id, coalesce(live, 0) AS risk_score,
        if(insulin = 'Steady' OR has_medication_change = 1, ['glycemic_reconciliation'], [])
            || if(number_inpatient >= 1 OR live >= 0.18, ['transitional_outreach', 'early_follow_up'], [])
            || ['teach_back', 'red_flag_plan'] AS checklist
    FROM cohort
    LEFT JOIN (SELECT encounter_id, risk_score AS live FROM scored WHERE model_name = 'live') USING (encounter_id)
)
