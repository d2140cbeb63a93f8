WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(doc_id, 9223372036854775807) AS turn,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, turn, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words
), copies AS (
    SELECT *, place + 12 <= n_words AND min(turn) OVER (PARTITION BY passage) < turn AS is_copy
    FROM windows
), marked AS (
    SELECT *, bool_or(is_copy) OVER (PARTITION BY row_id ORDER BY place ROWS 12 PRECEDING) AS is_removed
    FROM copies
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (row_id)
GROUP BY row_id, doc_id
