-- The faults that a record has within its own file, each with the first column at fault.
SELECT file_id, table_name, record_key, reason, arg_min(column_name, column_no) AS column_name
FROM (
    SELECT *, CASE
        WHEN column_no = 1 AND value IS NULL THEN 'null_key'
        WHEN column_no = 1 AND count(*) OVER (PARTITION BY file_id, column_no, value) > 1 THEN 'duplicate_key'
        WHEN lacking THEN 'required_null'
        WHEN invalid THEN 'invalid_value'
    END AS reason
    FROM record_values
)
WHERE reason IS NOT NULL
GROUP BY record_no, file_id, table_name, record_key, reason
