SELECT
    risk_level, feature_module, count(*) AS events, count(DISTINCT account_id) AS accounts,
    count(DISTINCT (account_id, user_id)) FILTER (user_id IS NOT NULL) AS users,
    ifnull(sum(duration_sec), 0)::BIGINT AS duration_sec,
    (accounts * 2000 // level_size * 0.05)::DECIMAL(18, 1) AS adoption_pct
FROM silver_events
JOIN (SELECT *, count(*) OVER (PARTITION BY risk_level) AS level_size FROM risk_levels) USING (account_id)
WHERE event_date >= DATE '2024-03-01' AND feature_module IS NOT NULL
GROUP BY risk_level, feature_module, level_size
