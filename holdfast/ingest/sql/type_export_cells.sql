SELECT
    file_id, column_name, count(value) AS typed_cells,
    count(*) FILTER (NOT missing AND NOT invalid AND value IS NULL) AS unparsed_cells,
    count(*) FILTER (invalid) AS invalid_cells,
    sum(if(b.is_number, value, NULL)::DECIMAL(38, 2)) AS value_sum
FROM header_columns
JOIN bronze_columns b USING (table_name, column_name)
LEFT JOIN export_cells USING (file_id, column_name)
WHERE b.kind <> 'text'
GROUP BY file_id, column_name
