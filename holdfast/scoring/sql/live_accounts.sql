SELECT account_id, company_name, segment, plan, mrr, status, cs_owner, health_score, nps_score
FROM silver_accounts
WHERE status IN ('Active', 'At Risk')
