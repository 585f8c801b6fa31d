SELECT *, lower(trim(raw, ' ')) AS result FROM raw_texts WHERE column_name IN ('event_type', 'platform')
