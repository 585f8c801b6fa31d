SELECT * FROM raw_texts WHERE ends_with(column_name, '_email') AND contains(raw, '@')
