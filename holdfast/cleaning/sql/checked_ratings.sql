SELECT *, if(if(column_name = 'nps_score', raw BETWEEN 0 AND 10, raw BETWEEN 1 AND 5), raw, NULL) AS result
FROM raw_numbers
WHERE column_name IN ('nps_score', 'satisfaction')
