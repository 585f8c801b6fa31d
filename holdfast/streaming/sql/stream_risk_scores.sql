SELECT account_id, risk_level, churn_score, COLUMNS('sinal_.*'), events_last_30d, open_critical_tickets FROM gold_scores
