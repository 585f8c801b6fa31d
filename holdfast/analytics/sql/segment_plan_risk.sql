SELECT
    segment, plan, count(*) AS total_contas, count(high) AS alto, count(medium) AS medio, count(low) AS baixo,
    (count(high) * 2000 // count(*) * 0.05)::DECIMAL(18, 1) AS pct_alto
FROM level_flags
GROUP BY segment, plan
