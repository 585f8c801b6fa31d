SELECT account_id, churn_score, mrr FROM gold_scores
