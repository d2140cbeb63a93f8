WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT row_id, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words
), windows AS (
    SELECT id::VARCHAR AS item_id, word, passage FROM ahead WHERE is_item AND (len(passage) = 13 OR place = 1)
), hits AS (
    SELECT row_id, item_id, unnest(range(place, place + len(windows.passage))) AS place
    FROM ahead JOIN windows USING (word)
    WHERE NOT is_item AND ahead.passage[:len(windows.passage)] = windows.passage
)
SELECT id AS doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
GROUP BY row_id, id
