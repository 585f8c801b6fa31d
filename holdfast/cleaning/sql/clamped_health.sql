SELECT *, if(raw IS NULL, NULL, least(greatest(raw, 0), 100)) AS result
FROM raw_numbers
WHERE column_name = 'health_score'
