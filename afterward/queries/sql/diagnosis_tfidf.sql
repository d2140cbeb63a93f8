WITH tokenized AS (
    SELECT encounter_id, [
        w FOR w IN regexp_extract_all(lower(clinical_diagnosis_text), '[\pL\pN_]{2,}')
        IF w NOT IN ('or', 'other', 'system')
    ] AS words
    FROM cohort
), counts AS (
    SELECT encounter_id, term, count(*)::INT AS term_count
    FROM (
        SELECT encounter_id, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
        FROM tokenized
    )
    GROUP BY encounter_id, term
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM cohort)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term ORDER BY sum(term_count) DESC, term LIMIT 50
)
SELECT encounter_id, term, term_count,
    term_count * idf / sqrt(sum((term_count * idf) ^ 2) OVER (PARTITION BY encounter_id)) AS tfidf
FROM counts JOIN vocabulary USING (term)
