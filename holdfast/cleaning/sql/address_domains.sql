SELECT r.*, raw_domain AS result FROM raw_texts r JOIN text_forms USING (raw) WHERE ends_with(column_name, '_email')
