-- Every column of every record, also those outside its file's header.
SELECT r.*, b.column_name, b.column_no, b.required, value, c.record_no IS NOT NULL AS supplied,
       c.invalid IS TRUE AS invalid, b.required AND value IS NULL AND c.invalid IS NOT TRUE AS lacking,
       max(if(b.column_no = 1, value, NULL)) OVER (PARTITION BY r.record_no) AS record_key
FROM (SELECT record_no, file_id, table_name, delivered_at FROM export_records) r
JOIN bronze_columns b USING (table_name)
LEFT JOIN export_cells c ON c.record_no = r.record_no AND c.column_name = b.column_name
