SELECT DISTINCT file_id, table_name, delivered_at, unnest(string_split(header_line, ',')) AS column_name
FROM export_files SEMI JOIN bronze_columns USING (table_name)
