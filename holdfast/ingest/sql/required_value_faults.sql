SELECT file_id, column_name, count(*) FILTER (lacking) AS null_rows FROM record_values WHERE required GROUP BY ALL
