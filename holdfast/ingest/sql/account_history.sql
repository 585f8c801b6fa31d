SELECT
    record_key AS account_id, (row_number() OVER versions)::INTEGER AS version_no, v['status'] AS status,
    v['plan'] AS plan, v['mrr']::DECIMAL(10, 2) AS mrr, v['cs_owner'] AS cs_owner,
    v['health_score']::INTEGER AS health_score, written_at AS valid_from, lead(written_at) OVER versions AS valid_to
FROM (
    SELECT *, [v[name] FOR name IN ['status', 'plan', 'mrr', 'cs_owner', 'health_score']] AS tracked
    FROM row_states
    WHERE table_name = 'crm_accounts'
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY record_key ORDER BY step)
)
WINDOW versions AS (PARTITION BY record_key ORDER BY step)
