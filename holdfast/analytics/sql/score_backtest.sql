SELECT
    threshold,
    count(*) AS flagged,
    count_if(churned)::BIGINT AS caught,
    (caught * 2000 // flagged * 0.05)::DECIMAL(18, 1) AS precision_pct,
    (caught * 2000 // (SELECT nullif(count_if(churned), 0) FROM known_outcomes) * 0.05)::DECIMAL(18, 1) AS recall_pct,
    ifnull(sum(if(churned, mrr, NULL)), 0)::DECIMAL(20, 2) AS mrr_caught
FROM (SELECT DISTINCT churn_score AS threshold FROM known_outcomes)
JOIN known_outcomes ON churn_score >= threshold
GROUP BY threshold
