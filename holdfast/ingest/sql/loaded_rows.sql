SELECT table_name, last(v ORDER BY step) AS v, arg_min(written_at, step) AS ingested_at
FROM row_states
GROUP BY table_name, record_key
