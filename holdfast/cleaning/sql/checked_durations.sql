SELECT *, if(raw >= 0, raw, NULL) AS result FROM raw_numbers WHERE column_name IN ('duration_sec', 'resolution_days')
