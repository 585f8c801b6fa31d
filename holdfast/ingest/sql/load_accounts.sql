SELECT
    v['account_id'] AS account_id, v['company_name'] AS company_name, v['billing_email'] AS billing_email,
    v['segment'] AS segment, v['industry'] AS industry, v['country'] AS country, v['employee_count'] AS employee_count,
    v['plan'] AS plan, v['mrr']::DECIMAL(10, 2) AS mrr, v['status'] AS status, v['cs_owner'] AS cs_owner,
    v['created_date']::DATE AS created_date, v['health_score']::INTEGER AS health_score,
    v['nps_score']::INTEGER AS nps_score, v['last_qbr_date']::DATE AS last_qbr_date, ingested_at
FROM loaded_rows
WHERE table_name = 'crm_accounts'
