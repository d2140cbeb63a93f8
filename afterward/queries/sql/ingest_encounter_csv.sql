WITH split AS (
    SELECT *, [nullif(replace(if(f[1] = '"', f[2:-2], f), '""', '"'), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM encounter_csv_lines WHERE line_no <> 1 AND line_text <> ''
), assessed AS (
    SELECT file_id, line_no, coalesce(
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AND len(fields) = 49
        AND list_bool_and([
            fields[i] IS NOT NULL AND regexp_full_match(fields[i], '-?[0-9]+')
                AND try_cast(fields[i] AS BIGINT) IS NOT NULL
            FOR i IN [1, 2, 10]
        ])
        AND list_bool_and([
            fields[i] IS NULL OR regexp_full_match(fields[i], '-?[0-9]+') AND try_cast(fields[i] AS INT) IS NOT NULL
            FOR i IN [7, 8, 9, 10, 13, 14, 15, 16, 17, 18, 48]
        ])
        AND (fields[49] IS NULL OR strftime(try_cast(fields[49] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = fields[49]),
        false
    ) AS accepted, if(accepted, fields, NULL) AS f
    FROM split
)
SELECT file_id, line_no, accepted,
    f[1]::BIGINT AS encounter_id, f[2]::BIGINT AS patient_nbr, f[3] AS race, f[4] AS gender, f[5] AS age,
    f[6] AS weight, f[7]::INT AS admission_type_id, f[8]::INT AS discharge_disposition_id,
    f[9]::INT AS admission_source_id, f[10]::INT AS time_in_hospital, f[11] AS payer_code,
    f[12] AS medical_specialty, f[13]::INT AS num_lab_procedures, f[14]::INT AS num_procedures,
    f[15]::INT AS num_medications, f[16]::INT AS number_outpatient, f[17]::INT AS number_emergency,
    f[18]::INT AS number_inpatient, f[19] AS diag_1, f[20] AS diag_2, f[21] AS diag_3, f[22] AS max_glu_serum,
    f[23] AS a1cresult, f[24] AS metformin, f[25] AS repaglinide, f[26] AS nateglinide,
    f[27] AS chlorpropamide, f[28] AS glimepiride, f[29] AS acetohexamide, f[30] AS glipizide,
    f[31] AS glyburide, f[32] AS tolbutamide, f[33] AS pioglitazone, f[34] AS rosiglitazone,
    f[35] AS acarbose, f[36] AS miglitol, f[37] AS troglitazone, f[38] AS tolazamide, f[39] AS examide,
    f[40] AS citoglipton, f[41] AS insulin, f[42] AS glyburide_metformin, f[43] AS glipizide_metformin,
    f[44] AS glimepiride_pioglitazone, f[45] AS metformin_rosiglitazone, f[46] AS metformin_pioglitazone,
    f[47] AS readmitted, f[48]::INT AS followup_days, f[49]::TIMESTAMP AS discharged_at
FROM assessed
