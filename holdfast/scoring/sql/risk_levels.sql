SELECT account_id, churn_score, risk_level
FROM capped_scores JOIN level_ranges ON churn_score BETWEEN lowest AND highest
