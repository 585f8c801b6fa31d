SELECT
    risk_level,
    count(*) AS total_contas,
    (sum(COLUMNS('sinal_.*')) * 20 // count(*) * 0.05)::DECIMAL(18, 1) AS 'avg_\0',
    (sum(churn_score) * 20 // count(*) * 0.05)::DECIMAL(18, 1) AS avg_churn_score,
    (sum(COLUMNS('sinal_(.*)')) * 2000 // nullif(sum(churn_score), 0) * 0.05)::DECIMAL(18, 1) AS 'pct_\1'
FROM gold_scores
GROUP BY risk_level
