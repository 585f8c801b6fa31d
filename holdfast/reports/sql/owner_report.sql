SELECT
    g.cs_owner, row_number() OVER (PARTITION BY g.cs_owner ORDER BY risk_rank, g.mrr DESC NULLS FIRST, account_id)
        AS line_no,
    risk_rank, account_id, company_name, plan, mrr_text, churn_score, risk_level, COLUMNS('sinal_.*'), actions
FROM gold_scores g JOIN displayed_revenue USING (account_id) JOIN suggested_actions USING (account_id)
WHERE g.cs_owner IS NOT NULL
