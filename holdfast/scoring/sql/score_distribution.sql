SELECT
    churn_score,
    count(*) AS accounts,
    (accounts * 2000 // (SELECT count(*) FROM capped_scores) * 0.05)::DECIMAL(18, 1) AS pct_accounts
FROM capped_scores
GROUP BY churn_score
