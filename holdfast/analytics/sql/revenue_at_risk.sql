SELECT
    risk_level,
    count(*) AS total_contas,
    sum(mrr)::DECIMAL(20, 2) AS mrr_total,
    (sum(cents) * 2000 // (SELECT nullif(sum(cents), 0) FROM level_flags) * 0.05)::DECIMAL(18, 1) AS pct_mrr
FROM level_flags
GROUP BY risk_level
