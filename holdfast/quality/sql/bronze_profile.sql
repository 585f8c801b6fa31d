SELECT
    table_name, column_name,
    sum(r.row_count)::BIGINT AS row_count,
    sum(if(raw IS NULL, r.row_count, 0))::BIGINT AS null_count,
    sum(if(word IS NULL, 0, r.row_count))::BIGINT AS junk_count,
    count(raw) AS distinct_raw,
    count(DISTINCT lower(trim(raw, ' '))) FILTER (word IS NULL) AS distinct_clean
FROM raw_texts r LEFT JOIN junk_words ON word = lower(trim(raw, ' '))
GROUP BY table_name, column_name
