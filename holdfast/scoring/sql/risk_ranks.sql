SELECT account_id, churn_score,
       1 + (SELECT count(*) FROM capped_scores WHERE churn_score > own.churn_score) AS risk_rank
FROM capped_scores own
