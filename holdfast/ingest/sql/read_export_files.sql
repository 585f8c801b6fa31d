SELECT file_id, column_name, count(cell) AS row_count, count(*) FILTER (missing) AS missing_cells,
       ifnull(sum(length(cell)) FILTER (NOT missing), 0)::BIGINT AS total_chars
FROM header_columns LEFT JOIN export_cells USING (file_id, column_name)
GROUP BY file_id, column_name
