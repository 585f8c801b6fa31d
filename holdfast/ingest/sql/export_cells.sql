-- One row per record and header column: its text, whether that is missing or invalid, and its typed value as text.
WITH texts AS (
    SELECT record_no, h.*, ifnull(cell, '') AS cell
    FROM (SELECT record_no, file_id FROM export_records)
    JOIN header_columns h USING (file_id)
    LEFT JOIN (
        UNPIVOT (SELECT * EXCLUDE (file_id, table_name, delivered_at) FROM export_records)
        ON COLUMNS(* EXCLUDE (record_no)) INTO NAME column_name VALUE cell
    ) USING (record_no, column_name)
)
SELECT
    *,
    cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
             '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS missing,
    is_number AND regexp_full_match(cell, ' *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *') AS looks_numeric,
    CASE
        WHEN missing THEN NULL
        WHEN kind = 'text' THEN cell
        WHEN kind = 'boolean' AND cell IN ('True', 'true', 'False', 'false') THEN lower(cell)
        WHEN kind = 'date' AND length(cell) = 10 AND try_cast(cell AS DATE)::VARCHAR = cell THEN cell
        WHEN kind = 'time' AND regexp_full_match(cell, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]+)?') THEN cell
        WHEN kind = 'money' AND looks_numeric THEN try_cast(cell AS DECIMAL(10, 2))::VARCHAR
        WHEN kind = 'digits' AND looks_numeric THEN try_cast(cell AS DECIMAL(36, 0))::VARCHAR
        WHEN kind = 'int' AND looks_numeric THEN try_cast(try_cast(cell AS DECIMAL(36, 0)) AS INTEGER)::VARCHAR
        WHEN kind = 'bigint' AND looks_numeric THEN try_cast(try_cast(cell AS DECIMAL(36, 0)) AS BIGINT)::VARCHAR
    END AS value,
    (NOT missing AND value IS NULL AND (looks_numeric OR kind = 'time')) IS TRUE AS invalid
FROM texts LEFT JOIN bronze_columns USING (table_name, column_name)
