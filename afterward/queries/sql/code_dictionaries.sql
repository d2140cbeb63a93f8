WITH split AS (
    SELECT line_no, [nullif(replace(if(f[1] = '"', f[2:-2], f), '""', '"'), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM code_file_lines WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
), sectioned AS (
    SELECT *, last_value(if(fields[2] = 'description', coalesce(fields[1], ''), NULL) IGNORE NULLS)
        OVER (ORDER BY line_no) AS code_column
    FROM split WHERE len(fields) = 2
), entries AS (
    SELECT DISTINCT ON (code_column, code) code_column, try_cast(fields[1] AS INT) AS code,
        nullif(trim(fields[2], ' '), '') AS description
    FROM sectioned
    WHERE code_column IS NOT NULL AND regexp_full_match(fields[1], '[0-9]{1,9}')
        AND fields[2] IS DISTINCT FROM 'description'
    ORDER BY line_no
)
SELECT * FROM entries
