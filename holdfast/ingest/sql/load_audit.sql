SELECT
    file_id, table_name, delivered_at, if(accepted, 'ok', 'erro') AS status, if(accepted, row_count, 0) AS rows_loaded,
    (ifnull(stored, 0) + sum(ifnull(inserted, 0)) OVER (PARTITION BY table_name ORDER BY delivered_at, file_id))::BIGINT
        AS table_rows
FROM validate_exports
JOIN export_files USING (file_id, table_name)
LEFT JOIN upsert_change_counts USING (file_id, table_name)
LEFT JOIN (SELECT table_name, count(*) AS stored FROM row_states WHERE step = 0 GROUP BY table_name) USING (table_name)
