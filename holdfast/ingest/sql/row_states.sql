-- Each row after each step that wrote to it, as a map of its non-null values.
SELECT table_name, record_key, step, file_id, written_at,
       map_from_entries(list((column_name, value) ORDER BY column_name) FILTER (value IS NOT NULL)) AS v
FROM (
    SELECT s.*, column_name, last(value ORDER BY w.step) AS value
    FROM (SELECT DISTINCT table_name, record_key, step, file_id, written_at FROM cell_writes) s
    JOIN cell_writes w ON w.table_name = s.table_name AND w.record_key = s.record_key AND w.step <= s.step
    GROUP BY ALL
)
GROUP BY ALL
