SELECT *, null_keys + duplicate_keys + required_nulls + invalid_rows + unknown_columns + orphan_rows = 0 AS accepted
FROM (
    SELECT
        f.file_id,
        f.table_name,
        (SELECT count(*) FROM export_records WHERE file_id = f.file_id) AS row_count,
        count(*) FILTER (reason = 'null_key') AS null_keys,
        count(*) FILTER (reason = 'duplicate_key') - count(DISTINCT record_key) FILTER (reason = 'duplicate_key')
            AS duplicate_keys,
        count(*) FILTER (reason = 'required_null') AS required_nulls,
        count(*) FILTER (reason = 'invalid_value') AS invalid_rows,
        (SELECT count(*) FROM unknown_headers WHERE file_id = f.file_id) AS unknown_columns,
        count(*) FILTER (reason = 'unknown_account') AS orphan_rows
    FROM (SELECT DISTINCT file_id, table_name FROM header_columns) f
    LEFT JOIN quarantine_export_rows q ON q.file_id = f.file_id
    GROUP BY f.file_id, f.table_name
)
