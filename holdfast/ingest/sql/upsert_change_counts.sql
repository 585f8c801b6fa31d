SELECT
    file_id, table_name,
    count(v) - count(earlier) AS inserted,
    count(*) FILTER (v <> earlier) AS updated,
    count(*) FILTER (v = earlier) AS unchanged,
    ifnull(sum(len([name FOR name IN map_keys(earlier) IF NOT map_contains(v, name)])), 0)::BIGINT AS nulled_cells
FROM validate_exports
LEFT JOIN (
    SELECT *, lag(v) OVER (PARTITION BY table_name, record_key ORDER BY step) AS earlier FROM row_states
) USING (file_id, table_name)
WHERE accepted
GROUP BY file_id, table_name
