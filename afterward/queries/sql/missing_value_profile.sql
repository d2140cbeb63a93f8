SELECT column_name, count(cells.column_name) AS total_rows,
    count(cells.column_name) - count(cell) AS null_count,
    count(*) FILTER (cell = '?') AS placeholder_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    (null_count + placeholder_count + blank_count) / nullif(total_rows, 0) AS missing_share
FROM (SELECT column_name FROM (DESCRIBE raw_encounters))
LEFT JOIN (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stays) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
) cells USING (column_name)
GROUP BY ALL
