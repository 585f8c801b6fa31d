SELECT risk_rank, account_id, company_name, cs_owner, plan, mrr_text, churn_score, risk_level, COLUMNS('sinal_.*')
FROM gold_scores JOIN displayed_revenue USING (account_id)
