SELECT
    cs_owner,
    (row_number() OVER (PARTITION BY cs_owner ORDER BY mrr DESC, churn_score DESC, account_id))::INTEGER AS place,
    account_id, company_name, mrr, churn_score, risk_level
FROM gold_scores
WHERE risk_level <> 'Baixo' AND cs_owner IS NOT NULL AND mrr > 0
QUALIFY place <= 10
