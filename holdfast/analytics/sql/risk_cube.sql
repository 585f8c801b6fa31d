SELECT
    grouping(segment, plan, industry, country)::INTEGER AS rolled_up, segment, plan, industry, country,
    count(*) AS accounts, count(high) AS n_alto, count(medium) AS n_medio,
    ifnull(sum(mrr), 0)::DECIMAL(20, 2) AS mrr_total,
    ifnull(sum(coalesce(high, medium) * mrr), 0)::DECIMAL(20, 2) AS mrr_risco
FROM level_flags NATURAL JOIN (SELECT account_id, industry, country FROM silver_accounts)
GROUP BY CUBE (segment, plan, industry, country)
HAVING accounts > 0
