SELECT risk_rank, company_name, cs_owner, plan, mrr, risk_level, churn_score, COLUMNS('sinal_.*')
FROM gold_scores
WHERE churn_score >= 60
